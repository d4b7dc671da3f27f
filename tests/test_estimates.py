"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from patronscope.operators.sketches import (
    estimate_cardinalities,
    estimate_percentiles,
    fit_bounded_maps,
)
from patronscope.plans import estimates
from patronscope.plans.fragments_sql import frequency_encode_sql, year
from tests.comparing import connect_duckdb, physical_plan


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_cardinalities(spark, data_dir):
    rows = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert Counter(row[0] for row in rows) == {
        "accounts": 6,
        "subscriptions": 8,
        "tickets": 6,
    }
    for table, name, n_non_null, estimate in rows:
        (exact,) = fetch_rows(
            data_dir, f"SELECT count({name}), count(DISTINCT {name}) FROM {table}"
        )
        assert (n_non_null, estimate) == (exact[0], pytest.approx(exact[1], rel=0.05))


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "CAST(id AS STRING) AS a", "CAST(NULL AS STRING) AS b"
    )
    base = estimate_cardinalities(df, ["a", "b"]).collect()
    doubled = estimate_cardinalities(df.union(df).repartition(3), ["a", "b"]).collect()
    assert (
        doubled[0].approx_distinct
        == base[0].approx_distinct
        == pytest.approx(200_000, rel=0.03)
    )
    assert base[1] == ("b", 0, 0)


def test_audience_sizes(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        f"""SELECT ['year_location', 'year', 'location', 'all'][grouping(y, location) + 1],
                   y, location, count(*), count(DISTINCT account_id)
            FROM (SELECT *, {year()} AS y FROM tickets WHERE account_id IS NOT NULL)
            GROUP BY CUBE (y, location)""",
    )
    actual = estimates.approx_audience_size(spark, data_dir).collect()
    assert len(actual) == len(exact)
    assert {r[:4]: r[4] for r in actual} == pytest.approx(
        {r[:4]: r[4] for r in exact}, rel=0.05
    )


def test_percentiles(spark, data_dir):
    sources = {
        "no_seats": "tickets",
        "orders_per_account": """(SELECT count(*) AS orders_per_account FROM tickets
                                  WHERE account_id IS NOT NULL GROUP BY account_id)""",
    }
    rows = estimates.approx_measure_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 30
    for name, percentile, n, estimate in rows:
        sql = f"SELECT {name} AS x FROM {sources.get(name, 'accounts')} WHERE x IS NOT NULL"
        values = sorted(value for (value,) in fetch_rows(data_dir, sql))
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * n + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * n - 1


def test_percentile_of_empty_column_is_null(spark):
    assert estimate_percentiles(spark.range(0), ["id"], [50]).collect() == [
        ("id", 50, 0, None)
    ]


def test_heavy_hitter_accounts(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT account_id, count(*) AS n, sum(count(*)) OVER () AS total FROM tickets
           WHERE account_id IS NOT NULL GROUP BY 1 QUALIFY n >= 0.0015 * total""",
    )
    assert sorted(estimates.approx_heavy_accounts(spark, data_dir).collect()) == sorted(
        exact
    )


def test_approx_frequency_encoding_is_within_tolerance(spark, medium_dir, odd_dir):
    columns = ["shipping_zip_code", "billing_zip_code", "shipping_city", "billing_city"]
    for data_dir in (medium_dir, odd_dir):
        exact = sorted(
            fetch_rows(
                data_dir, frequency_encode_sql("accounts", ["account_id"], columns)
            )
        )
        actual = sorted(estimates.approx_frequency_encode(spark, data_dir).collect())
        assert [tuple(row) for row in actual] == [
            pytest.approx(row, abs=0.0005) for row in exact
        ]


def test_bounded_maps_keep_only_frequent_values(spark):
    df = spark.range(100_000).selectExpr(
        "IF(id % 50 = 0, 'common', CAST(id AS STRING)) AS x"
    )
    assert fit_bounded_maps(df, ["x"], 0.01).table.collect() == [
        ("x", "common", 2000, 0.02)
    ]


def test_sketches_meet_error_bounds_on_many_partitions_without_coalescing(spark):
    n = 1_000_000
    df = spark.range(0, n, 1, 1000).selectExpr("id", "IF(id % 500 = 0, -1, id) AS x")
    distinct_df = estimate_cardinalities(df, ["id"])
    percentiles_df = estimate_percentiles(df, ["id"], [1, 50])
    assert all(
        "Coalesce" not in physical_plan(result)
        for result in (distinct_df, percentiles_df)
    )
    assert distinct_df.collect() == [("id", n, pytest.approx(n, rel=0.03))]
    for _, percentile, n_values, estimate in percentiles_df.collect():
        assert (n_values, estimate) == (
            n,
            pytest.approx(n * percentile / 100, abs=0.001 * n),
        )
    assert fit_bounded_maps(df, ["x"], 0.002).table.collect() == [
        ("x", "-1", 2000, 0.002)
    ]


def test_empty_table_has_no_distinct_or_frequent_values(spark):
    empty_df = spark.range(3).filter("id < 0").selectExpr("string(id) AS x")
    assert estimate_cardinalities(empty_df, ["x"]).collect() == [("x", 0, 0)]
    assert fit_bounded_maps(empty_df, ["x"], 0.01).table.collect() == []
