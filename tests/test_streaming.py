"""Streams give their batch results, whatever the batching and wherever they are stopped."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronscope.filesystem import publish_text
from patronscope.jobs.scoring import score_unlabelled, train_model
from patronscope.models.logistic import LogisticRegression
from patronscope.operators.encoding import get_categorical_columns
from patronscope.patrons.features import FeatureBuilder
from patronscope.plans import encoding_sql, features_sql, streams
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables, read_table, stream_table
from patronscope.streaming import accounts, deliveries, frequencies, summaries
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.plain_csv import get_latest_accounts, read_files

EXPECTED_SQL = {
    streams.stream_subscription_summary: features_sql.SUBSCRIPTION_SUMMARY,
    streams.stream_ticket_summary: features_sql.TICKET_SUMMARY,
    streams.stream_concert_summary: features_sql.CONCERT_SUMMARY,
    streams.stream_zip_enrichment: features_sql.ACCOUNT_PLACES,
    streams.stream_frequency_maps: encoding_sql.SUBSCRIPTION_MAPS,
}


def expected_accounts(data_dir: str) -> list[tuple]:
    newest = get_latest_accounts(read_files(data_dir, "export_files", feed="accounts"))
    return [(*row, file.exported_at, file.file_id) for row, file in newest.values()]


def expected_feed_quality(data_dir: str) -> list[tuple]:
    files = read_files(data_dir, "export_files")
    days = defaultdict(list)
    copies = Counter(file.export for file in files)
    for export, file in {file.export: file for file in files}.items():
        records = len(file.records)
        no_id = sum(row[0] is None for row in file.rows)
        counts = (
            copies[export],
            copies[export] - 1,
            records,
            records - len(file.rows),
            no_id,
        )
        days[file.feed, file.exported_at.date()].append(counts)
    return [(*day, *map(sum, zip(*counts))) for day, counts in days.items()]


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_final_result_equals_sql(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, EXPECTED_SQL[query])


def test_final_accounts(spark, small_dir):
    stored = streams.stream_account_upsert(spark, small_dir)
    assert_same_rows(collect_rows(stored), expected_accounts(small_dir))


def test_final_feed_quality(spark, small_dir):
    stored = streams.stream_feed_quality(spark, small_dir)
    assert_same_rows(collect_rows(stored), expected_feed_quality(small_dir))


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path, monkeypatch):
    """Feeds a table to a job in two files, the later rows first, and stops the job twice.

    The first stop comes just after the store's commit, so that Spark replays a batch that is
    already stored. The second comes just before it.
    """

    def stop(*arguments):
        raise OSError("stopped")

    def publish_and_stop(*arguments):
        stop(publish_text(*arguments))

    def run(table: str, start) -> Store:
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        source = tmp_path / f"{table}.parquet"
        source.mkdir()
        store = Store(spark, str(tmp_path / "store"))
        half = len(rows) // 2

        def drain() -> None:
            start(
                stream_table(spark, str(tmp_path), table), store.reopened()
            ).awaitTermination()

        for part, failure in ((rows[half:], publish_and_stop), (rows[:half], stop)):
            pq.write_table(part, source / f"{failure.__name__}.parquet")
            with monkeypatch.context() as patch:
                patch.setattr("patronscope.sources.store.publish_text", failure)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    drain()
        drain()
        return store.reopened()

    return run


def test_subscription_summary_resumes(odd_dir, interrupted):
    store = interrupted("subscriptions", summaries.keep_subscription_summary)
    assert_matches_sql(
        store.read("summary"), odd_dir, features_sql.SUBSCRIPTION_SUMMARY
    )


def test_ticket_summary_resumes(odd_dir, interrupted):
    store = interrupted("tickets", summaries.keep_ticket_summary)
    assert_matches_sql(store.read("summary"), odd_dir, features_sql.TICKET_SUMMARY)


def test_concert_summary_resumes(spark, odd_dir, interrupted):
    concerts = read_table(spark, odd_dir, "concerts")
    store = interrupted(
        "tickets", lambda t, s: summaries.start_concert_summary_stream(t, concerts, s)
    )
    assert_matches_sql(store.read("summary"), odd_dir, features_sql.CONCERT_SUMMARY)


def test_frequency_maps_resume(odd_dir, interrupted):
    def start(rows, store):
        return frequencies.start_frequency_maps_stream(
            rows, get_categorical_columns(rows, "account_id"), store
        )

    maps = frequencies.read_frequency_maps(interrupted("subscriptions", start))
    assert_matches_sql(maps, odd_dir, encoding_sql.SUBSCRIPTION_MAPS)


def test_accounts_resume(odd_dir, interrupted):
    stored = interrupted("export_files", deliveries.keep_accounts).read("accounts")
    assert_same_rows(
        collect_rows(stored.drop("source_position", "outcome")),
        expected_accounts(odd_dir),
    )


def test_feed_quality_resumes(odd_dir, interrupted):
    stored = interrupted("export_files", deliveries.keep_feed_quality).read(
        "feed_quality"
    )
    assert_same_rows(collect_rows(stored), expected_feed_quality(odd_dir))


def test_scoring_resumes_with_the_batch_scores(spark, odd_dir, interrupted):
    builder = FeatureBuilder(PatronTables.read(spark, odd_dir))
    saved = Store.scratch(spark, "model")
    train_model(builder, LogisticRegression(), saved)
    store = interrupted(
        "accounts", lambda a, s: accounts.start_scoring_stream(a, builder, saved, s)
    )
    at_once = score_unlabelled(builder, saved)
    assert sorted(collect_rows(store.read("scores"))) == sorted(collect_rows(at_once))


def test_places_are_appended_once_across_restarts(spark, odd_dir, tmp_path):
    rows = pq.read_table(f"{odd_dir}/accounts.parquet")
    source = tmp_path / "accounts.parquet"
    source.mkdir()
    zipcodes = read_table(spark, odd_dir, "zipcodes")
    folder = str(tmp_path / "located")
    for number, part in enumerate([rows[50:], rows[:50], rows[:0]]):
        pq.write_table(part, source / f"{number}.parquet")
        arriving = stream_table(spark, str(tmp_path), "accounts")
        accounts.start_locations_stream(arriving, zipcodes, folder).awaitTermination()
    assert_matches_sql(spark.read.parquet(folder), odd_dir, features_sql.ACCOUNT_PLACES)


def test_a_stream_meets_a_lookup_too_large_to_broadcast(spark, odd_dir, as_if_huge):
    for query in (streams.stream_zip_enrichment, streams.stream_concert_summary):
        assert_matches_sql(query(spark, odd_dir), odd_dir, EXPECTED_SQL[query])


def test_a_file_that_was_written_years_before_it_arrives_counts(
    spark, odd_dir, tmp_path
):
    rows = pq.read_table(f"{odd_dir}/subscriptions.parquet")
    source = tmp_path / "subscriptions.parquet"
    store = Store(spark, str(tmp_path / "store"))
    source.mkdir()
    for written_at, part in ((1_700_000_000, rows[:100]), (1_000_000_000, rows[100:])):
        path = source / f"{written_at}.parquet"
        pq.write_table(part, path)
        os.utime(path, (written_at, written_at))
        arriving = stream_table(spark, str(tmp_path), "subscriptions")
        summaries.keep_subscription_summary(arriving, store).awaitTermination()
    assert_matches_sql(
        store.read("summary"), odd_dir, features_sql.SUBSCRIPTION_SUMMARY
    )
