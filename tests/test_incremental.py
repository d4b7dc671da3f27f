"""Test that incremental merges produce correct results without shuffling stored data."""

import re

import pyarrow.parquet as pq
import pytest

from patronscope.jobs import loading
from patronscope.jobs.feature_refresh import (
    FEATURES,
    refresh_features,
    init_feature_table,
)
from patronscope.jobs.scoring import train_model
from patronscope.models.logistic import LogisticRegression
from patronscope.operators.encoding import FrequencyMaps
from patronscope.operators.measures import PACKING_LIMIT_SETTING, Measures
from patronscope.operators.running_summary import RunningSummary
from patronscope.patrons.concerts import (
    CONCERT_MEASURES,
    PURCHASE_MEASURES,
    build_order_concert_facts,
)
from patronscope.patrons.features import FeatureBuilder
from patronscope.patrons.tickets import TICKET_MEASURES, build_ticket_facts
from patronscope.plans import features_sql
from patronscope.session import CLUSTER_DEFAULTS
from patronscope.sources.schemas import ACCOUNT_ID, FEED_SCHEMAS
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables, read_table, stream_table
from patronscope.streaming import accounts, summaries
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)
from tests.odd_tables import write_tables
from tests.plain_csv import get_latest_accounts, read_files


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def build_updated_tables(spark, data_dir: str, output_dir) -> str:
    """Apply all export files to the six tables in memory, write them and return the directory."""
    tables = {
        name: collect_rows(read_table(spark, data_dir, name)) for name in FEED_SCHEMAS
    }
    for feed in ("tickets", "subscriptions"):
        files = {
            file.export: file
            for file in read_files(data_dir, "export_files", feed=feed)
        }
        tables[feed] += [row for file in files.values() for row in file.rows]
    for feed in ("accounts", "train"):
        latest = get_latest_accounts(read_files(data_dir, "export_files", feed=feed))
        rows = {row[0]: row for row in tables[feed]} | {
            key: new[0] for key, new in latest.items()
        }
        tables[feed] = list(rows.values())
    tables["train"] = [(key, label or 0) for key, label in tables["train"]]
    return write_tables(output_dir, **tables)


def get_scan_shuffle_flags(plans, batch_version: int | None = None) -> list[bool]:
    """Return, for each bucketed scan, whether its rows are shuffled before reaching a join.

    Scans of only the ``batch_version`` commit are skipped because they read the batch itself.
    """
    shuffle_flags = []
    for plan in plans:
        ancestors = {}
        for line in plan.splitlines():
            depth = re.search(r"[A-Z]|$", line).start()
            ancestors = {
                level: text for level, text in ancestors.items() if level < depth
            }
            versions = {*map(int, re.findall(r"stored_part=(\d+)", line))}
            if "Bucketed: " in line and versions != {batch_version}:
                downstream_ops = re.findall(
                    r"Exchange|Join", " ".join(ancestors.values())
                )
                shuffle_flags.append(downstream_ops[-1:] == ["Exchange"])
            ancestors[depth] = line
    return shuffle_flags


def test_refresh_is_atomic_idempotent_and_commutative(
    spark, odd_dir, store, tmp_path, monkeypatch
):
    def fail_publish(*args):
        raise OSError("stopped")

    files_df = read_table(spark, odd_dir, "export_files")
    init_feature_table(PatronTables.read(spark, odd_dir), store)
    assert_matches_sql(store.read(FEATURES), odd_dir, features_sql.MODEL_READY_FEATURES)
    snapshot = collect_rows(
        refresh_features(files_df.filter("file_id % 20 >= 10"), store.reopened())
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("patronscope.sources.store.publish_text", fail_publish)
        refresh_features(files_df, store.reopened())
    assert_same_rows(collect_rows(store.reopened().read(FEATURES)), snapshot)

    expected_dir = build_updated_tables(spark, odd_dir, tmp_path)
    for _ in range(2):
        features_df = refresh_features(files_df, store.reopened())
        assert_matches_sql(features_df, expected_dir, features_sql.MODEL_READY_FEATURES)
    maps = FrequencyMaps.load(store.reopened())
    assert_matches_sql(maps.table, expected_dir, features_sql.FREQUENCY_MAPS)
    reasons_df = store.reopened().read(loading.QUARANTINE).select("reason").distinct()
    assert sorted(reasons_df.collect()) == [
        ("missing_account_id",),
        ("too_many_fields",),
    ]
    with pytest.raises(ValueError, match="target year 2014, not 2013"):
        refresh_features(files_df, store.reopened(), 2013)


def test_feature_init_aggregates_orders_once(
    spark, odd_dir, store, settings, written_plans
):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        init_feature_table(PatronTables.read(spark, odd_dir), store)
    assert sum("tickets.parquet" in plan for plan in written_plans) == 1


def test_refresh_migrates_separate_ticket_and_concert_summaries(
    spark, odd_dir, store, tmp_path, settings
):
    tables = PatronTables.read(spark, odd_dir)
    with settings({PACKING_LIMIT_SETTING: 2}):
        init_feature_table(tables, store)
        with store.commit():
            RunningSummary(
                store, PURCHASE_MEASURES, ACCOUNT_ID, "purchase_summary"
            ).forget()
            ticket_summary = RunningSummary(
                store, TICKET_MEASURES, ACCOUNT_ID, "ticket_summary"
            )
            ticket_summary.merge(build_ticket_facts(tables.tickets))
            concert_summary = RunningSummary(
                store, CONCERT_MEASURES, ACCOUNT_ID, "concert_summary"
            )
            concert_summary.merge(
                build_order_concert_facts(tables.tickets, tables.concerts)
            )
        features_df = refresh_features(
            read_table(spark, odd_dir, "export_files"), store.reopened()
        )
    expected_dir = build_updated_tables(spark, odd_dir, tmp_path)
    assert_matches_sql(features_df, expected_dir, features_sql.MODEL_READY_FEATURES)
    assert "ticket_summary" not in store.reopened()
    assert any(
        "/ticket_summary/" in folder for folder in store.reopened().unused_folders()
    )


def test_sum_on_read_summary_merges_without_scanning_stored_rows(
    spark, store, written_plans
):
    measures = Measures(
        {"seats": "seats", "venues": "venue"}, sums=["seats"], distinct=["venue"]
    )
    summary = RunningSummary(store, measures, "id", sum_on_read=True)
    for batch in (
        [(1, 2, "a"), (2, 1, None), (None, 9, "a")],
        [(1, 3, "a"), (1, None, "b")],
    ):
        with store.commit():
            summary.merge(
                spark.createDataFrame(batch, "id int, seats int, venue string")
            )
    assert len(written_plans) == 2 and not get_scan_shuffle_flags(written_plans)
    assert sorted(summary.read().collect()) == [(1, 5, 2), (2, 1, 0)]


def test_merging_files_does_not_shuffle_stored_rows(
    spark, odd_dir, tmp_path, as_if_huge, settings, written_plans
):
    files_df = read_table(spark, odd_dir, "export_files")
    ticket_store, account_store = (Store(spark, str(tmp_path / name)) for name in "ab")
    loading.init_ticket_summary(read_table(spark, odd_dir, "tickets"), ticket_store)
    loading.init_account_table(read_table(spark, odd_dir, "accounts"), account_store)
    for version, batch_df in enumerate(
        [files_df.filter("file_id % 2 = 0"), files_df], start=2
    ):
        written_plans.clear()
        with settings({"spark.sql.maxMetadataStringLength": 1000}):
            summary_df = loading.merge_ticket_files(batch_df, ticket_store)
            merged_df = loading.merge_account_files(batch_df, account_store)
        assert set(get_scan_shuffle_flags(written_plans, version)) == {False}
    assert "Exchange" not in physical_plan(summary_df) + physical_plan(merged_df)


def test_scoring_batch_does_not_shuffle_history(
    spark, odd_dir, store, settings, written_plans
):
    builder = FeatureBuilder(PatronTables.read(spark, odd_dir))
    model_store = Store.scratch(spark, "model")
    train_model(builder, LogisticRegression(), model_store)
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        stream_df = stream_table(spark, odd_dir, "accounts")
        accounts.start_scoring_stream(
            stream_df, builder, model_store, store
        ).awaitTermination()
    assert get_scan_shuffle_flags(written_plans[-1:]) == [False]


def test_micro_batch_updates_state_only_for_affected_accounts(
    spark, odd_dir, store, tmp_path, settings, written_plans
):
    orders = pq.read_table(f"{odd_dir}/tickets.parquet")
    source_dir = tmp_path / "tickets.parquet"
    source_dir.mkdir()
    for name, batch in (("many", orders[10:]), ("few", orders[:10])):
        pq.write_table(batch, source_dir / f"{name}.parquet")
        with settings(CLUSTER_DEFAULTS):
            stream_df = stream_table(spark, str(tmp_path), "tickets")
            query = summaries.keep_ticket_summary(stream_df, store)
            query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert 0 < state.numRowsUpdated <= 10 < 50 < state.numRowsTotal
    assert not get_scan_shuffle_flags(written_plans)
    assert_matches_sql(store.read("summary"), odd_dir, features_sql.TICKET_SUMMARY)
