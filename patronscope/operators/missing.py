"""Flagging, filling and dropping missing values. Both null and NaN count as missing."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from patronscope.functions.expressions import quote, text_literal
from patronscope.operators.columns import (
    BOOLEAN,
    FLOATING,
    NUMERIC,
    TEMPORAL,
    TEXT,
    find_columns,
    with_expressions,
)

UNKNOWN = "unknown"
MISSING_DATE_SENTINEL = "0"


def is_missing_sql(field: StructField) -> str:
    """Return a SQL predicate that is true when the column is null or NaN."""
    name = quote(field.name)
    if isinstance(field.dataType, FLOATING):
        return f"({name} IS NULL OR isnan({name}))"
    return f"({name} IS NULL)"


def drop_missing(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.dropna(subset=[quote(name) for name in columns])


def add_presence_flags(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add a 0/1 ``has_<column>`` flag for each listed column that exists."""
    fields = (df.schema[name] for name in find_columns(df, names=columns))
    return with_expressions(
        df, {f"has_{f.name}": f"IF({is_missing_sql(f)}, 0, 1)" for f in fields}
    )


def fill_zero(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Fill missing numbers with 0 and missing booleans with false in ``columns`` (default: all)."""
    fill_exprs = {}
    for name in find_columns(df, names=columns, types=NUMERIC + BOOLEAN):
        dtype = df.schema[name].dataType
        zero = f"CAST(0 AS {dtype.simpleString()})"
        value_sql = (
            f"nanvl({quote(name)}, {zero})"
            if isinstance(dtype, FLOATING)
            else quote(name)
        )
        fill_exprs[name] = f"coalesce({value_sql}, {zero})"
    return with_expressions(df, fill_exprs)


def fill_sentinel(
    df: DataFrame, columns: Collection[str], sentinel: str = MISSING_DATE_SENTINEL
) -> DataFrame:
    """Cast ``columns`` to strings and fill nulls with ``sentinel``, making them categorical.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss``.
    """
    fill_exprs = {}
    for name in find_columns(df, names=columns):
        value_sql = f"CAST({quote(name)} AS STRING)"
        if isinstance(df.schema[name].dataType, TEMPORAL):
            # date_format would use the session time zone and shift times that fall in a DST gap.
            value_sql = f"substring_index({value_sql}, '.', 1)"
        fill_exprs[name] = f"coalesce({value_sql}, {text_literal(sentinel)})"
    return with_expressions(df, fill_exprs)


def fill_by_type(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with ``unknown``.

    Dates and timestamps are cast to strings, with ``0`` for nulls.
    """
    string_columns = find_columns(df, names=columns, types=TEXT)
    temporal_columns = find_columns(df, names=columns, types=TEMPORAL)
    return (
        df.transform(fill_zero, columns)
        .transform(fill_sentinel, string_columns, UNKNOWN)
        .transform(fill_sentinel, temporal_columns, MISSING_DATE_SENTINEL)
    )
