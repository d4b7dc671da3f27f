"""Frequency encoding: replace each category with its relative frequency.

Nulls are counted as ``unknown`` during fitting but are encoded as 0, as are unseen categories.
Frequency maps are kept as DataFrames because column cardinality is unbounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from patronscope.functions.expressions import quote, text_literal
from patronscope.functions.flags import safe_ratio
from patronscope.operators.aggregate import value_counts
from patronscope.operators.columns import (
    BOOLEAN,
    NUMERIC,
    TEMPORAL,
    TEXT,
    booleans_to_int,
    find_columns,
    select_model_columns,
    with_expressions,
)
from patronscope.operators.joins import salted_join, get_slice_count
from patronscope.operators.missing import UNKNOWN, fill_sentinel, fill_zero
from patronscope.operators.sizing import get_broadcast_limit, row_bytes_sql
from patronscope.sources.store import Store
from patronscope.workspace import materialize

SUFFIX = "_freq"
MAPS_TABLE = "frequency_maps"
_COLUMNS_PROPERTY = "encoded_columns"

_MAX_NARROW_TABLE_COLUMNS = 24
_JOINS_PER_CODEGEN_STAGE = 9
_MAX_PARTITIONS = 2**31 - 1


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per category in each column, treating nulls as ``unknown``."""
    fill_exprs = {
        name: f"coalesce(CAST({quote(name)} AS STRING), '{UNKNOWN}')"
        for name in columns
    }
    return value_counts(with_expressions(df, fill_exprs), columns, by)


@dataclass(frozen=True)
class FrequencyMaps:
    """Lookup table of ``frequency`` by ``column_name`` and ``value`` for the given ``columns``.

    If set, ``within`` names an additional integer column of the table, with separate maps for
    each of its values.
    """

    table: DataFrame
    columns: tuple[str, ...]
    within: str | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "FrequencyMaps":
        """Fit maps for all ``columns`` in one pass, materializing the counts to scratch storage."""
        counts = materialize(count_categories(df, columns), MAPS_TABLE)
        (total_rows,) = counts.selectExpr(
            f"sum(n_rows) DIV {max(len(columns), 1)}"
        ).first()
        return cls(
            counts.withColumn("frequency", col("n_rows") / total_rows), tuple(columns)
        )

    @classmethod
    def fit_out_of_fold(
        cls, df: DataFrame, columns: Sequence[str], fold_column: str
    ) -> "FrequencyMaps":
        """Fit each fold's maps on all other folds, counting categories in a single pass."""
        fold_sizes = dict(df.groupBy(quote(fold_column)).count().collect())
        when_clauses = " ".join(
            f"WHEN {fold} THEN {sum(fold_sizes.values()) - n}L"
            for fold, n in fold_sizes.items()
        )
        out_of_fold_size = expr(
            f"CASE {quote(fold_column)} {when_clauses} END" if fold_sizes else "0L"
        )
        category_total = F.sum("n_rows").over(
            Window.partitionBy("column_name", "value")
        )
        table = (
            count_categories(df, columns, by=[fold_column])
            .withColumn("n_rows", category_total - col("n_rows"))
            .withColumn("frequency", safe_ratio("n_rows", out_of_fold_size))
        )
        return cls(materialize(table, MAPS_TABLE), tuple(columns), fold_column)

    @classmethod
    def load(cls, store: Store) -> "FrequencyMaps":
        """Load the most recently saved maps from ``store``."""
        table = store.read(MAPS_TABLE)
        columns, within = store.properties[_COLUMNS_PROPERTY]
        return cls(table, tuple(columns), within)

    def save(self, store: Store) -> None:
        """Write the maps as part of the open commit on ``store``."""
        store.replace(MAPS_TABLE, self.table)
        store.properties[_COLUMNS_PROPERTY] = [self.columns, self.within]

    def encode(self, df: DataFrame, keep_categories: bool = False) -> DataFrame:
        """Replace each mapped column with ``<column>_freq``, appended after the other columns.

        Maps that fit within the broadcast limit share a single broadcast. Each larger map uses
        a shuffle join, salted on frequent values and nulls.
        """
        passthrough_columns = find_columns(
            df, exclude=() if keep_categories else self.columns
        )
        broadcast_maps = broadcast(self._entries(self._small_columns))
        encoded_exprs = []
        for index, name in enumerate(self.columns):
            if index % _JOINS_PER_CODEGEN_STAGE == 0:
                df = _break_codegen_stage(df)
            join_key = f"_key{index}"
            freq_column = f"_code{index}"
            key_sql = self._key_sql(text_literal(f"{len(name)}:{name}"), quote(name))
            if name in self._small_columns:
                df = df.join(
                    broadcast_maps.toDF(join_key, freq_column),
                    expr(f"{join_key} = {key_sql}"),
                    "left",
                )
            else:
                map_df = self._entries([name]).toDF(join_key, freq_column)
                df = df.withColumn(join_key, expr(key_sql))
                df = salted_join(
                    df,
                    map_df,
                    [join_key],
                    _get_hot_keys_from_map(map_df, join_key, freq_column),
                )
            encoded_exprs.append(
                f"coalesce({freq_column}, 0D) AS {quote(name + SUFFIX)}"
            )
        return _break_codegen_stage(
            df.selectExpr(*map(quote, passthrough_columns), *encoded_exprs)
        )

    @cached_property
    def _small_columns(self) -> list[str]:
        """Columns whose maps together fit within the broadcast limit, smallest map first."""
        size_expr = expr(f"sum({row_bytes_sql(self.table.schema)})")
        map_sizes = dict(self.table.groupBy("column_name").agg(size_expr).collect())
        remaining_bytes = get_broadcast_limit(self.table.sparkSession)
        broadcast_columns = []
        for name in sorted(self.columns, key=lambda name: map_sizes.get(name, 0)):
            remaining_bytes -= map_sizes.get(name, 0)
            if remaining_bytes >= 0:
                broadcast_columns.append(name)
        return broadcast_columns

    def _entries(self, columns: Sequence[str]) -> DataFrame:
        filtered_df = self.table.filter(col("column_name").isin(*columns))
        prefix = "concat(length(column_name), ':', column_name)"
        return filtered_df.selectExpr(self._key_sql(prefix, "value"), "frequency")

    def _key_sql(self, column_prefix: str, value: str) -> str:
        # Use one string join key: with the name as a second key, Spark would rebroadcast per column.
        scope = [quote(self.within), "':'"] if self.within else []
        return (
            f"concat({', '.join([column_prefix, *scope, f'CAST({value} AS STRING)'])})"
        )


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary on wide tables, preserving rows and partitions.

    Spark fuses a chain of joins into one Java method. On a wide table, that method quickly exceeds
    the JVM's 8,000-byte JIT compilation limit and runs several times slower.
    """
    return (
        df.coalesce(_MAX_PARTITIONS)
        if len(df.columns) > _MAX_NARROW_TABLE_COLUMNS
        else df
    )


def _get_hot_keys_from_map(map_df: DataFrame, key: str, freq_column: str) -> DataFrame:
    """Derive hot join keys from a frequency map. Frequencies sum to 1, bounding the key count."""
    spark = map_df.sparkSession
    n_slices = get_slice_count(spark)
    frequent_keys = map_df.selectExpr(
        key, f"ceil({freq_column} * {n_slices}) AS _salts"
    ).filter("_salts > 1")
    null_key = spark.sql(f"SELECT CAST(NULL AS STRING), {n_slices}L")
    return frequent_keys.unionAll(null_key).withColumn("_split_left", lit(True))


def get_categorical_columns(df: DataFrame, key: str, label: str = "label") -> list[str]:
    """Return the string columns, excluding the key and label."""
    return find_columns(df, types=TEXT, exclude=(key, label))


def fit_frequency_maps(df: DataFrame, key: str, label: str = "label") -> FrequencyMaps:
    """Fit the frequency maps used by :func:`encode_table`."""
    df = _temporal_to_categorical(df, key)
    return FrequencyMaps.fit(df, get_categorical_columns(df, key, label))


def _temporal_to_categorical(df: DataFrame, key: str) -> DataFrame:
    encodable = find_columns(df, types=NUMERIC + BOOLEAN + TEXT + TEMPORAL)
    unsupported = find_columns(df, exclude=[key, *encodable])
    if unsupported:
        raise ValueError(
            f"no number can stand for the type of: {', '.join(unsupported)}"
        )
    return fill_sentinel(df, find_columns(df, types=TEMPORAL, exclude=[key]))


def encode_table(
    df: DataFrame,
    key: str,
    maps: FrequencyMaps | None = None,
    label: str = "label",
    training: bool = True,
) -> tuple[DataFrame, FrequencyMaps]:
    """Encode a table as numeric features with no missing values, based only on column types.

    Strings, dates and timestamps are frequency-encoded; null dates and timestamps form their own
    category. Booleans become 0/1 and missing numbers become 0; the key is unchanged. Other types
    raise ``ValueError``. If ``maps`` is omitted, they are fitted on ``df``, which is then read
    twice. Returns the encoded table, ordered as key, label, features, and the maps used.
    """
    df = _temporal_to_categorical(df, key)
    maps = maps or fit_frequency_maps(df, key, label)
    filled_df = booleans_to_int(df, exclude=[key])
    filled_df = fill_zero(filled_df, find_columns(filled_df, exclude=[key]))
    return select_model_columns(maps.encode(filled_df), key, label, training), maps
