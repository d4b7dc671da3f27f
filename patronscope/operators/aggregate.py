"""Grouped aggregations, value counts and per-group rankings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, row_number

from patronscope.functions.expressions import (
    ColumnOrName,
    as_column,
    quote,
    text_literal,
)


def summarize(df: DataFrame, key: str, /, **aggregations: Column) -> DataFrame:
    """Return one row per non-null ``key``, with a column for each named aggregation.

    Accepts any aggregate expression: a helper from this module, a Spark built-in such as
    ``F.avg`` or ``F.max``, or a custom expression.
    """
    grouped = df.filter(f"{quote(key)} IS NOT NULL").groupBy(quote(key))
    return grouped.agg(*aggregations.values()).toDF(key, *aggregations)


def row_count() -> Column:
    """Return an aggregate that counts all rows, including those with nulls."""
    return count(lit(1))


def total(column: ColumnOrName) -> Column:
    """Return an aggregate that sums the non-null values, or yields 0 if there are none."""
    return coalesce(F.sum(as_column(column)), lit(0))


def flag_measures(column: ColumnOrName, name: str) -> dict[str, Column]:
    """Return the ``any_<name>``, ``share_<name>`` and ``n_<name>`` aggregates of a 0/1 flag."""
    flag = as_column(column)
    return {
        f"any_{name}": F.max(flag),
        f"share_{name}": avg(flag),
        f"n_{name}": total(flag),
    }


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so a huge group costs no more than
    a small one.
    """
    window = Window.partitionBy(*map(quote, keys)).orderBy(*map(as_column, order_by))
    return df.withColumn(rank_column, row_number().over(window)).filter(
        f"{quote(rank_column)} <= {n}"
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables with matching schemas, prepending the source table name as ``name_column``."""
    tagged_dfs = (
        table.selectExpr(f"{text_literal(name)} AS {quote(name_column)}", "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregations: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
    as_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` and aggregate per ``column_name``, in one scan and one shuffle.

    ``aggregations`` and ``by`` can reference the unpivoted values, cast to ``as_type``, as ``value``.
    """
    other_columns = (quote(name) for name in df.columns if name != "value")
    values = ", ".join(f"CAST({quote(name)} AS {as_type})" for name in columns)
    names = ", ".join(map(text_literal, columns))
    # Grouping by column index is much faster than by name.
    return (
        df.selectExpr(
            *other_columns,
            f"posexplode(array({values})::ARRAY<{as_type}>) AS (_index, value)",
        )
        .groupBy("_index", *map(quote, by))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .selectExpr(
            f"array({names})[_index]::STRING AS column_name", "* EXCEPT (_index)"
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``value``, counting null as a distinct value."""
    return summarize_columns(df, columns, {"n_rows": row_count()}, by=[*by, "value"])


def with_shares(counts_df: DataFrame, n_columns: int, share_column: str) -> DataFrame:
    """Add each value's share of all rows to the :func:`value_counts` of ``n_columns`` columns.

    The total is derived from the counts, so Spark reuses their shuffle.
    """
    total_rows = counts_df.selectExpr(f"sum(n_rows) DIV {max(n_columns, 1)}").scalar()
    return counts_df.withColumn(share_column, col("n_rows") / total_rows)


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` with each value's ``share`` of all rows."""
    return with_shares(value_counts(df, columns), len(columns), "share")
