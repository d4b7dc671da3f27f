"""Randomized, balanced and reproducible cross-validation folds without a global sort."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from patronscope.functions.expressions import ColumnOrName, as_column, quote
from patronscope.operators.joins import lookup_join
from patronscope.workspace import materialize

FOLD = "fold"
ROW_KEY = "row_key"
DEFAULT_FOLDS = 5
DEFAULT_SEED = 42

_BUCKET_BITS = 12
_DUPLICATES_PER_CHUNK = 10_000


def with_row_keys(df: DataFrame, key: str) -> tuple[DataFrame, str]:
    """Return the table and the name of a unique key column that is independent of row order.

    If ``key`` is already unique, it is used as is. Otherwise a ``row_key`` column is added, in
    which each duplicate key is suffixed with a row hash and an index among identical rows.
    """
    key_counts = df.groupBy(quote(key)).agg(count("*").alias("_uses"))
    duplicate_keys = materialize(key_counts.filter("_uses > 1"), "repeated-keys")
    if duplicate_keys.isEmpty():
        return df, key
    columns = [*map(quote, df.columns)]
    key_sql = f"CAST({quote(key)} AS STRING)"
    flagged_df = lookup_join(df, duplicate_keys, [key], null_safe=True)
    unique_df = flagged_df.filter("_uses IS NULL").selectExpr(
        *columns, f"{key_sql} AS {ROW_KEY}"
    )
    # Count identical rows, then re-expand them in bounded chunks to spread the work across tasks.
    chunks_df = (
        flagged_df.filter("_uses > 1")
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_content", xxhash64(to_json(struct(*columns))))
        .withColumn(
            "_first",
            expr(f"explode(sequence(0, _copies - 1, {_DUPLICATES_PER_CHUNK}))"),
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_content", "_first"
        )
    )
    copy_index_sql = f"explode(sequence(_first, least(_first + {_DUPLICATES_PER_CHUNK}, _copies) - 1)) AS _copy"
    duplicates_df = chunks_df.selectExpr("*", copy_index_sql).selectExpr(
        *columns, f"concat_ws(':', {key_sql}, _content, _copy)"
    )
    return materialize(unique_df.unionAll(duplicates_df), "keyed-rows"), ROW_KEY


def assign_folds(
    df: DataFrame,
    key: ColumnOrName,
    k: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    unique_keys: bool = False,
) -> DataFrame:
    """Add a ``fold`` column with values from 1 to ``k``.

    With n keys, each fold gets ``n // k`` keys and the first ``n % k`` folds get one extra. Keys
    are ordered by a seeded hash, so the assignment depends only on the keys and the seed, and
    rows with the same key share a fold. Only the boundary hashes are looked up, so the table is
    not shuffled. If the keys are unique, set ``unique_keys`` to skip the deduplication shuffle too.
    """
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {k}")
    hashed_df = df.withColumn(
        "_hash", xxhash64(lit(seed).cast("bigint"), as_column(key))
    )
    hashes = hashed_df.selectExpr("_hash AS hash")
    boundaries = _find_fold_boundaries(hashes if unique_keys else hashes.distinct(), k)
    fold_index_sql = " + ".join(
        f"IF(_hash >= {boundary}L, 1, 0)" for boundary in boundaries
    )
    return hashed_df.withColumn(FOLD, expr(f"1 + {fold_index_sql}")).drop("_hash")


def _find_fold_boundaries(hashes: DataFrame, k: int) -> list[int]:
    """Return the minimum hash of each fold from 2 to ``k``.

    A histogram of the hashes' leading bits identifies the bucket containing each boundary, so
    only those buckets need sorting.
    """
    hashes = hashes.withColumn("bucket", shiftright("hash", 64 - _BUCKET_BITS))
    bucket_counts = sorted(hashes.groupBy("bucket").count().collect())
    offsets = [0, *accumulate(size for _, size in bucket_counts)]
    n_keys = offsets[-1]
    if n_keys < k:
        raise ValueError(f"cannot cut {k} folds from {n_keys} rows with distinct keys")

    positions = []
    for fold_index in range(1, k):
        rank = fold_index * (n_keys // k) + min(fold_index, n_keys % k)
        index = bisect_right(offsets, rank) - 1
        positions.append((bucket_counts[index].bucket, rank - offsets[index] + 1))
    boundaries_df = (
        hashes.filter(col("bucket").isin([bucket for bucket, _ in positions]))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("bucket").orderBy("hash"))
        )
        .filter(
            " OR ".join(
                f"(bucket = {bucket} AND rank = {rank})" for bucket, rank in positions
            )
        )
    )
    return [row.hash for row in boundaries_df.collect()]


def split_folds(df: DataFrame, k: int = DEFAULT_FOLDS) -> DataFrame:
    """Replicate each row once per fold, with its ``role`` in that fold: validation or training."""
    renamed_df = df.withColumnRenamed(FOLD, "_own_fold")
    return renamed_df.selectExpr(
        f"explode(sequence(1, {k})) AS {FOLD}", "*"
    ).selectExpr(
        "* EXCEPT (_own_fold)",
        f"IF({FOLD} = _own_fold, 'validation', 'training') AS role",
    )
