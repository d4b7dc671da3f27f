"""Left joins that handle skewed join keys.

Adaptive query execution cannot split the right side of a left join, or a join that reads directly
from an aggregate, so this module detects and salts hot keys. All other keys are joined normally
and no rows are lost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, IntegerType, LongType, StringType

from patronscope.functions.expressions import quote
from patronscope.operators.columns import find_columns, prefix_columns
from patronscope.operators.sizing import (
    broadcast_if_small,
    get_broadcast_limit,
    fits_broadcast,
    is_auto_broadcast,
    get_shuffle_partitions,
)
from patronscope.workspace import materialize

# Left and right suffixes for columns that exist on both sides of a join.
SUFFIXES = ("_x", "_y")

_SLICES_PER_PARTITION = 8
_MIN_ROWS_PER_SLICE = 1000
_BYTES_PER_BLOOM_WORD = 32
# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = (StringType(), IntegerType(), LongType())


def suffix_shared_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with :data:`SUFFIXES` appended to their shared non-key columns."""
    left_names, right_names = (
        {name.lower() for name in side.columns} for side in (left, right)
    )
    shared = left_names & right_names - {key.lower() for key in keys}
    if not shared:
        return left, right
    collisions = {name + suffix for name in shared for suffix in SUFFIXES} & (
        left_names ^ right_names
    )
    if collisions:
        raise ValueError(
            f"cannot suffix shared columns: {', '.join(sorted(collisions))} exists already"
        )
    return tuple(
        side.toDF(
            *(
                name + suffix if name.lower() in shared else name
                for name in side.columns
            )
        )
        for side, suffix in zip((left, right), SUFFIXES)
    )


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    how: str = "left",
) -> DataFrame:
    """Run a left (or ``inner``, ``left_semi``, ``left_anti``) join, keeping the left column order.

    With ``null_safe``, null keys match each other. As in every join in this module, non-key
    columns present on both sides appear twice, with :data:`SUFFIXES`.
    """
    if how in ("left", "inner"):
        left, right = suffix_shared_columns(left, right, keys)
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quote(key)} {operator} {quote(aliases[key])}" for key in keys
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other_df``, broadcasting the key set if it is small."""
    distinct_keys = broadcast_if_small(other_df.select(*map(quote, keys)).distinct())
    return left_join(df, distinct_keys, keys, how="left_semi")


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices to split a join into. A key that exceeds one slice is hot."""
    return _SLICES_PER_PARTITION * get_shuffle_partitions(spark)


def find_hot_keys(
    left: DataFrame, keys: Sequence[str], right: DataFrame | None = None
) -> DataFrame | None:
    """Return the join keys that would overload a single task, or ``None`` if there are none.

    Omit ``right`` if it has few rows per key. For each key, ``_salts`` is the number of slices it
    needs and ``_split_left`` indicates whether to split the left side. A hot key exceeds one of
    the :func:`get_slice_count` slices, which bounds the size of the result.
    """
    quoted_keys = [quote(key) for key in keys]
    keys_df = left.selectExpr(*quoted_keys, "true AS _on_left")
    if right is not None:
        keys_df = keys_df.unionAll(right.selectExpr(*quoted_keys, "false"))
    key_loads = (
        keys_df.groupBy(*quoted_keys)
        .agg(
            expr("count_if(_on_left) AS _left"),
            expr("count_if(NOT _on_left) AS _right"),
        )
        .withColumn("_load", expr("greatest(_left, 1D) * greatest(_right, 1D)"))
    )
    n_slices = get_slice_count(left.sparkSession)
    slice_size = key_loads.selectExpr(
        f"greatest(sum(_load) / {n_slices}, {_MIN_ROWS_PER_SLICE})"
    ).scalar()
    hot_keys = key_loads.select(
        *quoted_keys,
        ceil(col("_load") / slice_size).alias("_salts"),
        expr("_left >= _right AS _split_left"),
    ).filter("_salts > 1")
    arrow_table = hot_keys.toArrow()
    return (
        left.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Left join, salting each hot key's larger side and replicating the other side per salt.

    ``hot_keys`` must have the columns and size bound described in :func:`find_hot_keys`.
    """
    if hot_keys is None:
        return left_join(left, right, keys, null_safe=null_safe)
    left = _add_salt(left, keys, hot_keys, copy_when="NOT _split_left")
    right = _add_salt(right, keys, hot_keys, copy_when="_split_left")
    right = right.drop("_split_left").withColumn("_matched", lit(True))
    joined_df = left_join(left, right, [*keys, "_salt"], null_safe=null_safe)
    # A replicated left row matches on at least one salt, so drop its unmatched replicas.
    return joined_df.filter("_matched OR _split_left IS NOT FALSE").drop(
        "_salt", "_split_left", "_matched"
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, copy_when: str
) -> DataFrame:
    # The partition ID spreads identical rows and, unlike rand(), is stable across task retries.
    hash_columns = ", ".join(map(quote, find_columns(df, types=(AtomicType,))))
    salts_sql = f"""
        CASE WHEN _salts IS NULL THEN array(0L)
             WHEN {copy_when} THEN sequence(0L, _salts - 1)
             ELSE array(pmod(xxhash64(_partition, {hash_columns}), _salts)) END"""
    return (
        df.withColumn("_partition", spark_partition_id())
        .transform(left_join, broadcast(hot_keys), keys, null_safe=True)
        .withColumn("_salt", explode(expr(salts_sql)))
        .drop("_partition", "_salts")
    )


def bloom_filter_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys may occur in ``other_df``, without shuffling ``df``.

    Uses a fixed-size, broadcast Bloom filter in which each key sets two bits of one word. All
    matching rows are kept, along with a few false positives.
    """
    n_words = get_broadcast_limit(df.sparkSession) // _BYTES_PER_BLOOM_WORD
    quoted_keys = [*map(quote, keys)]
    key_types, other_types = (
        [key.dataType for key in side.select(quoted_keys).schema]
        for side in (df, other_df)
    )
    if (
        not n_words
        or key_types != other_types
        or any(dtype not in _HASHED_TYPES for dtype in key_types)
    ):
        return df
    key_hash = f"xxhash64({', '.join(quoted_keys)})"
    word_index = expr(f"pmod({key_hash} >> 12, {n_words})")
    bitmask = expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63))"
    )
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(
        broadcast(materialize(bloom_filter, "key-filter")), might_contain, "left_semi"
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Left join to a large table, allowing any number of duplicate keys on either side.

    Spark cannot broadcast the left side of a left join, so a small left side is handled as a
    broadcast inner join unioned with the unmatched left rows. For a large left side, the right
    side is prefiltered with :func:`bloom_filter_rows` before it is counted and shuffled.
    """
    left, right = suffix_shared_columns(left, right, keys)
    if fits_broadcast(left):
        matched_df = left_join(
            broadcast(left), right, keys, null_safe=null_safe, how="inner"
        )
        matched_keys = matched_df.select(*map(quote, keys)).distinct()
        unmatched_df = left_join(
            left, matched_keys, keys, null_safe=null_safe, how="left_anti"
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    if not null_safe:
        right = right.filter(" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys))
    right = bloom_filter_rows(right, left, keys)
    return salted_join(
        left, right, keys, find_hot_keys(left, keys, right), null_safe=null_safe
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Left join to a lookup table with few rows per key: broadcast if small, salted otherwise.

    Keys cannot be counted in advance for streaming input. In that case null keys are always
    salted, and the micro-batch size bounds the work per task for all other keys.
    """
    hot_keys = None
    if not is_auto_broadcast(lookup):
        if fits_broadcast(lookup):
            lookup = broadcast(lookup)
        elif facts.isStreaming:
            hot_keys = _build_null_hot_key(lookup, keys)
        else:
            hot_keys = find_hot_keys(facts, keys)
    return salted_join(facts, lookup, keys, hot_keys, null_safe=null_safe)


def _build_null_hot_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    null_keys = (lit(None).cast(df.schema[key].dataType).alias(key) for key in keys)
    n_salts = lit(get_slice_count(df.sparkSession)).alias("_salts")
    return df.sparkSession.range(1).select(
        *null_keys, n_salts, lit(True).alias("_split_left")
    )


def role_lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, roles: Mapping[str, str]
) -> DataFrame:
    """Join a role-playing dimension. ``roles`` maps each column prefix to its join column."""
    for prefix, column in roles.items():
        facts = lookup_join(
            facts, prefix_columns(lookup, prefix, {key: column}), [column]
        )
    return facts


def spine_join(
    spine: DataFrame, attributes: DataFrame, key: str, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Left join attributes to the spine. The join is null-safe, and duplicate keys fan out.

    If keys may be duplicated, pass the result of :func:`find_hot_keys` for the two tables.
    """
    return salted_join(spine, attributes, [key], hot_keys, null_safe=True)


def summary_join(
    spine: DataFrame, summary: DataFrame, key: str, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Left join a summary with one row per key to a spine that is skewed on ``hot_keys``."""
    if hot_keys is not None:
        hot_keys = hot_keys.withColumn("_split_left", lit(True))
    return salted_join(spine, summary, [key], hot_keys)


def anti_join(
    df: DataFrame, other_df: DataFrame, key: str, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Return rows whose key is null or not in ``other_df``. Both may be skewed on ``hot_keys``."""
    other_keys = other_df.select(quote(key)).distinct().withColumn("_known", lit(True))
    return (
        summary_join(df, other_keys, key, hot_keys)
        .filter("_known IS NULL")
        .drop("_known")
    )


def compare_versions(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Join each incoming record to its single stored version, flagging matches with ``is_stored``.

    ``n_changed`` counts the shared columns that differ under null-safe comparison. It is null if
    there is no stored row.
    """
    shared = find_columns(incoming_df, names=stored_df.columns, exclude=[key])
    comparisons = (
        " <=> ".join(quote(name + suffix) for suffix in SUFFIXES) for name in shared
    )
    n_changed_sql = " + ".join(
        ["0", *(f"IF({comparison}, 0, 1)" for comparison in comparisons)]
    )
    return lookup_join(
        incoming_df, stored_df.withColumn("_stored", lit(True)), [key]
    ).selectExpr(
        "* EXCEPT (_stored)",
        "IF(_stored, 1, 0) AS is_stored",
        f"IF(_stored, {n_changed_sql}, NULL) AS n_changed",
    )
