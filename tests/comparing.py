"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from patronscope.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both are the same multiset of rows, comparing floats to nine digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _is_close(
            got, wanted
        ), f"\n     got {tuple(got)}\nexpected {tuple(wanted)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            df.dtypes == expected_dtypes
        ), f"\n     got {df.dtypes}\nexpected {expected_dtypes}"
        assert_same_rows(collect_rows(df), expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [
        repr(value) for value in row if not isinstance(value, (int, float, list))
    ]
    numeric = [value + 0.0 for value in row if isinstance(value, (int, float))]
    return (
        non_numeric,
        [f"{n:.7e}" for n in numeric],
        [value is None for value in row],
        numeric,
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
