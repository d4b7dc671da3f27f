"""Test batch and incremental grouped aggregations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from patronscope.operators.aggregate import (
    flag_measures,
    keep_first,
    row_count,
    summarize,
    total,
)
from patronscope.operators.measures import PACKING_LIMIT_SETTING, Measures
from patronscope.operators.running_summary import RunningSummary
from patronscope.sources.store import Store
from tests.comparing import assert_same_rows, physical_plan, collect_rows

SCHEMA = "key string, amount int, colour string, size bigint"
MEASURES = Measures(
    sums=["amount"],
    distinct=["colour", "size"],
    outputs={"spent": "coalesce(amount, 0)", "colours": "colour", "sizes": "size"},
)


def generate_rows(seed: int, n_colours: int) -> list[tuple]:
    rng = random.Random(seed)
    colours = [None, "", *map(str, range(n_colours))]
    keys = [None, *["hot"] * 10, *map(str, range(seed, seed + 20))]
    column_values = (keys, [None, 1, -5], colours, [None, 0, 42])
    return [
        *(tuple(map(rng.choice, column_values)) for _ in range(600)),
        ("blank", None, None, None),
    ]


def reference_summary(rows) -> list[tuple]:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return [
        (
            key,
            sum(filter(None, amounts)),
            len({*colours} - {None}),
            len({*sizes} - {None}),
        )
        for key, (amounts, colours, sizes) in ((k, zip(*v)) for k, v in groups.items())
        if key is not None
    ]


def test_summarize_drops_null_keys_and_defaults_null_sums_to_zero(spark):
    rows = [("a", None, 1), ("a", None, 0), (None, 5.0, 1)]
    summary_df = summarize(
        spark.createDataFrame(rows, "key string, seats double, flag int"),
        "key",
        n=row_count(),
        seats=total("seats"),
        spread=F.max("flag") - F.min("flag"),
        **flag_measures("flag", "flagged"),
    )
    assert summary_df.columns[-3:] == ["any_flagged", "share_flagged", "n_flagged"]
    assert summary_df.collect() == [("a", 2, 0.0, 1, 1, 0.5, 1)]


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, None)], "key string, n int, v string"
    )
    assert keep_first(df, ["key"], ["n"]).collect() == [("a", 1, None)]


@pytest.mark.parametrize("limit, shuffles", [(2048, 1), (100, 3), (10, 3), (0, 3)])
def test_distinct_counts_are_exact_with_and_without_bit_packing(
    spark, settings, limit, shuffles
):
    rows = generate_rows(seed=0, n_colours=200)
    with settings({PACKING_LIMIT_SETTING: limit}):
        summary_df = MEASURES.summarize(spark.createDataFrame(rows, SCHEMA), "key")
    assert physical_plan(summary_df).count("Exchange") == shuffles
    assert_same_rows(collect_rows(summary_df), reference_summary(rows))


def test_streaming_aggregation_matches_reference(spark):
    rows = generate_rows(seed=0, n_colours=200)
    summary_df = MEASURES.summarize_stream(spark.createDataFrame(rows, SCHEMA), "key")
    assert_same_rows(collect_rows(summary_df), reference_summary(rows))


def test_only_least_frequent_values_overflow_bitmap(spark, settings):
    colours = ["red"] * 50 + ["blue"] * 30 + ["rde", "bleu"]
    df = spark.createDataFrame([("a", 1, colour, 42) for colour in colours], SCHEMA)
    with settings({PACKING_LIMIT_SETTING: 2}):
        measures = MEASURES.learn(df)
    assert measures.overflowed == ["colour"]
    partial_agg_df = measures.condense(measures.pack(df), ["key"])
    assert sorted(row.is_total for row in partial_agg_df.collect()) == [
        False,
        False,
        True,
    ]
    assert measures.totals(partial_agg_df, "key").collect() == [("a", 82, 4, 1)]


def test_summarize_handles_all_null_columns_and_empty_input(spark):
    df = spark.createDataFrame([("a", None, None, None)], SCHEMA)
    assert MEASURES.summarize(df, "key").collect() == [("a", 0, 0, 0)]
    assert MEASURES.summarize(df.limit(0), "key").collect() == []


def test_running_summary_handles_cardinality_growth_overflow_and_compaction(
    spark, settings, tmp_path
):
    all_rows = []
    with settings({PACKING_LIMIT_SETTING: 150}):
        for seed, n_colours in enumerate([5, 100, 300, 20, 300]):
            store = Store(spark, str(tmp_path), max_parts=2)
            summary, rows = RunningSummary(store, MEASURES, "key"), generate_rows(
                seed, n_colours
            )
            with store.commit():
                summary.merge(spark.createDataFrame(rows, SCHEMA))
            all_rows += rows
            assert bool(summary.measures.overflowed) == (seed >= 2)
            assert_same_rows(collect_rows(summary.read()), reference_summary(all_rows))
