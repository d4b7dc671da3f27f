"""The document schema shared by all operators, and helpers for adding columns to it.

A document has an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. Any other column may have any name.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, struct, xxhash64

from patronscope.operators.joins import salted_join, get_slice_count
from patronscope.operators.sizing import fits_broadcast

# Normalized text used by every operator: null becomes empty and invalid UTF-8 becomes U+FFFD.
FULL_TEXT_SQL = "coalesce(make_valid_utf8(CAST(text AS STRING)), '')"
# Struct column that holds the input row during joins to avoid column name collisions.
DOCUMENT = "document"

_MIN_SLICE_SIZE = 1000
_SAMPLE_MARGIN = 1000


def with_struct_fields(
    docs: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields, replacing columns with the same names."""
    temp_name = "_" * (max(map(len, docs.columns)) + 1)
    fields = {name: col(temp_name)[name] for name in names}
    return docs.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)


def wrap_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a single struct column and add ``extra_cols`` alongside it."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(struct("*").alias(DOCUMENT), *aliased_cols)


def unwrap_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo :func:`wrap_rows`, keeping ``extra_cols`` in place of columns with the same names."""
    fields = [
        name
        for name in df.schema[DOCUMENT].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col(DOCUMENT)[name].alias(name) for name in fields), *extra_cols)


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: list[str], size_col: str
) -> DataFrame:
    """Left join ``df`` to a per-group summary whose ``size_col`` is the group's row count.

    The summary is broadcast if its measured size is small enough. Otherwise hot keys, whose rows
    would exceed one slice of the join, are salted. There are always fewer hot keys than slices.
    """
    if fits_broadcast(summary):
        return df.join(broadcast(summary), keys, "left")
    (n_rows,) = summary.agg(F.sum(size_col)).first()
    slice_rows = max((n_rows or 0) / get_slice_count(df.sparkSession), _MIN_SLICE_SIZE)
    hot_keys = summary.filter(col(size_col) > slice_rows).select(
        *keys,
        ceil(col(size_col) / slice_rows).alias("_salts"),
        lit(True).alias("_split_left")
    )
    return salted_join(df, summary, keys, hot_keys)


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest hash of ``key``, for model fitting."""
    key_hash = xxhash64(key)
    # Pre-filtering also bounds the number of rows that tasks send to the final top-k selection.
    fraction = (2 * max_rows + _SAMPLE_MARGIN) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )
