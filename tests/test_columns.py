"""Test column selection, renaming, null filling and profiling, including dotted column names."""

import math
from datetime import datetime

import pytest

from patronscope.operators import columns, missing, profile


@pytest.fixture
def table(spark):
    rows = [
        ("a", "", 0.0, 0, False, datetime(2011, 3, 13, 2, 30, 0, 500), 1),
        ("b", None, math.nan, None, None, None, 0),
        ("B", "Oslo", None, 3, True, None, 0),
    ]
    schema = (
        "id string, `home.city` string, `home.size` double, visits int, member boolean,"
        " joined timestamp_ntz, label int"
    )
    return spark.createDataFrame(rows, schema)


def test_finds_columns_by_name_prefix_and_type(table):
    assert columns.find_columns(table, names=["visits", "absent", "id"]) == [
        "id",
        "visits",
    ]
    assert columns.find_columns(table, prefix="home.") == ["home.city", "home.size"]
    numeric_cols = columns.find_columns(table, types=columns.NUMERIC, exclude=["label"])
    assert columns.select_columns(table, numeric_cols).columns == [
        "home.size",
        "visits",
    ]


def test_normalizes_names_and_rejects_collisions(table):
    assert columns.normalized_names(["Account.ID", "SET"], {"set": "set_no"}) == [
        "account_id",
        "set_no",
    ]
    assert columns.normalize_names(table).columns[1] == "home_city"
    with pytest.raises(ValueError, match="no_seats"):
        columns.normalized_names(["no.seats", "No_Seats"])


def test_prefix_columns_renames_key(table):
    prefixed_df = columns.prefix_columns(
        table.select("id", "visits"), "host_", {"id": "host"}
    )
    assert prefixed_df.columns == ["host", "host_visits"]


def test_model_columns_include_label_only_for_training(table):
    df = table.select("visits", "label", "id")
    assert columns.select_model_columns(df, "id").columns == ["id", "label", "visits"]
    assert columns.select_model_columns(df, "id", training=False).columns == [
        "id",
        "visits",
    ]
    assert columns.select_model_columns(df.drop("label"), "id").columns == [
        "id",
        "visits",
    ]


def test_casts_booleans_to_int(table):
    assert [row.member for row in columns.booleans_to_int(table).collect()] == [0, 0, 1]


def test_fills_missing_values_by_type(table):
    assert missing.fill_by_type(table).collect() == [
        ("a", "", 0.0, 0, False, "2011-03-13 02:30:00", 1),
        ("b", "unknown", 0.0, 0, False, "0", 0),
        ("B", "Oslo", 0.0, 3, True, "0", 0),
    ]


def test_fill_zero_preserves_types_and_skips_missing_columns(table):
    filled_df = missing.fill_zero(table, ["visits", "absent"])
    assert filled_df.dtypes == table.dtypes
    assert filled_df.filter("id = 'B'").first()["home.size"] is None


def test_nan_counts_as_missing_but_empty_string_and_zero_do_not(table):
    flagged_df = missing.add_presence_flags(table, ["home.city", "home.size", "absent"])
    assert [row[-2:] for row in flagged_df.collect()] == [(1, 1), (0, 0), (1, 0)]
    assert [row.id for row in missing.drop_missing(table, ["home.size"]).collect()] == [
        "a"
    ]


def test_null_counts(table):
    counts = profile.count_nulls(table).collect()
    assert counts[2] == ("home.size", 3, 3, 7, 2)
    assert [row.n_missing for row in counts] == [0, 1, 2, 1, 1, 2, 0]


def test_profiling_empty_table_returns_zero_counts(table):
    empty_df = table.select("id").limit(0)
    assert profile.count_nulls(empty_df).collect() == [("id", 1, 0, 1, 0)]
    assert profile.get_table_shape(empty_df).collect() == [(0, 1, "id")]
    assert profile.profile_duplicates(empty_df).collect() == [(0, 0, 0, 0)]
    assert profile.preview(empty_df, "id").collect() == []


def test_preview_orders_by_code_point(table):
    preview_df = profile.preview(table.select("visits", "id").repartition(3), "id", n=2)
    assert preview_df.collect() == [(1, 3, "B"), (2, 0, "a")]


def test_counts_duplicates_with_bounded_partition_size(spark):
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "IF(id < 30000, id % 29000, NULL) AS `a.b`", "IF(id % 3 = 0, -0D, 0D) AS zero"
    )
    report_df = profile.profile_duplicates(df, rows_per_task=1000)
    assert report_df.collect() == [(40_000, 29_001, 1001, 10_000)]
    tasks_df = profile._count_row_occurrences(df, 1000).selectExpr(
        "spark_partition_id() AS task"
    )
    assert max(size for _, size in tasks_df.groupBy("task").count().collect()) <= 1000
