"""Test file ingestion against reference results parsed with Python's ``csv`` module."""

import os
import re
from datetime import datetime

import pytest

from patronscope.jobs import loading
from patronscope.plans import features_sql
from patronscope.plans import loading as queries
from patronscope.sources.deliveries import infer_feed_types, read_feed
from patronscope.sources.records import select_accepted
from patronscope.sources.schemas import DELIVERY_TABLES, FEED_SCHEMAS, table_schema
from patronscope.sources.store import Store
from patronscope.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.odd_tables import write_tables
from tests.plain_csv import get_latest_accounts, parse, read_files


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def exports(spark, odd_dir):
    return read_table(spark, odd_dir, "export_files")


def create_export_files_df(spark, *contents: bytes):
    rows = [
        (n, "train", datetime(2014, 3, 1), content)
        for n, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, table_schema("export_files"))


def test_account_files(spark, data_dir):
    files = read_files(data_dir, "export_files", feed="accounts")
    expected = [(file.file_id, *row) for file in files for row in file.rows]
    assert_same_rows(collect_rows(queries.account_csv_scan(spark, data_dir)), expected)


def test_ticket_files(spark, data_dir):
    expected = [
        (file.file_id, *row, parse(row[4] and row[4][:4], "int"))
        for file in read_files(data_dir, "export_files", feed="tickets")
        for row in file.rows
    ]
    assert_same_rows(collect_rows(queries.ticket_csv_load(spark, data_dir)), expected)


def test_inferred_types(spark, data_dir):
    expected = []
    for feed, schema in FEED_SCHEMAS.items():
        files = read_files(data_dir, *DELIVERY_TABLES, feed=feed)
        records = [record for file in files for record in file.texts]
        for index, name in enumerate(schema):
            values = [record[index] for record in records if record[index] is not None]
            dtypes = (
                ("bigint", "double", "boolean", "string") if values else ("double",)
            )
            dtype = next(
                t
                for t in dtypes
                if all(parse(value, t) is not None for value in values)
            )
            expected.append(
                (feed, index + 1, name, dtype, len(values), len(records) - len(values))
            )
    assert_same_rows(
        collect_rows(queries.csv_type_inference(spark, data_dir)), expected
    )


def test_file_report(spark, data_dir):
    expected = []
    for table in DELIVERY_TABLES:
        first_seen = {}
        for file in read_files(data_dir, table):
            field_counts = [len(record) for record in file.records]
            value_pairs = [
                pair for rows in zip(file.texts, file.rows) for pair in zip(*rows)
            ]
            counts = (
                len(field_counts),
                sum(n_fields > file.width for n_fields in field_counts),
                sum(n_fields < file.width for n_fields in field_counts),
                sum(raw is not None and parsed is None for raw, parsed in value_pairs),
            )
            expected.append(
                (table, file.file_id, file.feed, *counts, first_seen.get(file.export))
            )
            first_seen.setdefault(file.export, file.file_id)
    assert_same_rows(collect_rows(queries.csv_load_report(spark, data_dir)), expected)


def test_account_upsert(spark, data_dir):
    existing = {
        row[0]: row for row in collect_rows(read_table(spark, data_dir, "accounts"))
    }
    latest = get_latest_accounts(read_files(data_dir, "export_files", feed="accounts"))
    expected = {key: (*row, None, "kept") for key, row in existing.items()} | {
        key: (*row, file.file_id, "updated" if key in existing else "inserted")
        for key, (row, file) in latest.items()
    }
    assert_same_rows(
        collect_rows(queries.account_upsert(spark, data_dir)), expected.values()
    )


def test_refreshed_summary_matches_full_recompute(spark, data_dir, tmp_path):
    files = {
        file.export: file
        for file in read_files(data_dir, "export_files", feed="tickets")
    }
    orders = collect_rows(read_table(spark, data_dir, "tickets"))
    orders += [row for file in files.values() for row in file.rows]
    refreshed_df = queries.ticket_summary_refresh(spark, data_dir)
    expected_dir = write_tables(tmp_path, tickets=orders)
    assert_matches_sql(refreshed_df, expected_dir, features_sql.TICKET_SUMMARY)


def test_account_change_review(spark, data_dir):
    existing = {
        key: row for key, *row in collect_rows(read_table(spark, data_dir, "accounts"))
    }
    expected = []
    for file in read_files(data_dir, "export_files", feed="accounts"):
        for key, *new in file.rows:
            old = existing.get(key)
            counts = (1, sum(a != b for a, b in zip(new, old))) if old else (0, None)
            expected.append((file.file_id, key, *new, *(old or [None] * 9), *counts))
    review_df = queries.account_change_review(spark, data_dir)
    _, *columns = FEED_SCHEMAS["accounts"]
    assert review_df.columns[2:-2] == [
        name + suffix for suffix in ("_x", "_y") for name in columns
    ]
    assert_same_rows(collect_rows(review_df), expected)


def test_ticket_load_is_idempotent_across_overlapping_batches(
    spark, odd_dir, exports, store
):
    for batch_df in (exports.filter("file_id % 2 = 0"), exports, exports):
        stored_df = loading.load_ticket_files(batch_df, store.reopened())
    assert_same_rows(
        collect_rows(stored_df), collect_rows(queries.ticket_csv_load(spark, odd_dir))
    )
    assert any("season_start_year=2013" in path for path in stored_df.inputFiles())
    expected_quarantined = [
        (file.file_id, position)
        for file in read_files(odd_dir, "export_files", feed="tickets")
        for position, record in enumerate(file.records)
        if len(record) > file.width
    ]
    quarantined_df = (
        store.reopened().read(loading.QUARANTINE).select("file_id", "position")
    )
    assert sorted(quarantined_df.collect()) == expected_quarantined


def test_account_merge_is_order_independent_and_idempotent(
    spark, odd_dir, exports, store
):
    loading.init_account_table(read_table(spark, odd_dir, "accounts"), store)
    files = read_files(odd_dir, "export_files", feed="accounts")
    for batch_df in (exports.filter(f"file_id > {files[2].file_id}"), exports, exports):
        merged_df = loading.merge_account_files(batch_df, store)
    expected_df = queries.account_upsert(spark, odd_dir)
    assert_same_rows(
        collect_rows(merged_df.select(expected_df.columns)), collect_rows(expected_df)
    )
    assert dict(store.read(loading.QUARANTINE).groupBy("reason").count().collect()) == {
        "too_many_fields": sum(len(file.records) - len(file.rows) for file in files),
        "missing_account_id": sum(
            row[0] is None for file in files for row in file.rows
        ),
    }


def test_interrupted_merge_leaves_accounts_unchanged(spark, odd_dir, exports, store):
    accounts_df = read_table(spark, odd_dir, "accounts")
    loading.init_account_table(accounts_df, store)
    with pytest.raises(KeyboardInterrupt), store.commit():
        loading.upsert_accounts(exports, store)
        raise KeyboardInterrupt
    stored_df = store.reopened().read(loading.ACCOUNTS).select(accounts_df.columns)
    assert_same_rows(collect_rows(stored_df), collect_rows(accounts_df))


def test_summary_merges_each_export_exactly_once(spark, odd_dir, exports, store):
    for batch_df in (exports.filter("file_id % 2 = 1"), exports, exports):
        loading.init_ticket_summary(
            read_table(spark, odd_dir, "tickets"), store.reopened()
        )
        summary_df = loading.merge_ticket_files(batch_df, store.reopened())
    assert_same_rows(
        collect_rows(summary_df),
        collect_rows(queries.ticket_summary_refresh(spark, odd_dir)),
    )


def test_maps_columns_by_header_and_quarantines_unexpected_headers(spark, store):
    files_df = create_export_files_df(
        spark, b"LABEL,Account.Id\n1,a\n1,b,c\n", b"account.id,score\nd,1\n", b""
    )
    labels_df = select_accepted(read_feed(files_df, "train")).select(
        "account_id", "label"
    )
    assert labels_df.collect() == [("a", 1)]
    report_df = loading.validate_files(files_df, store)
    assert dict(report_df.select("file_id", "header_ok").collect()) == {
        0: True,
        1: False,
        2: False,
    }
    quarantined_df = store.read(loading.QUARANTINE).select(
        "file_id", "reason", "record"
    )
    assert sorted(quarantined_df.collect()) == [
        (0, "too_many_fields", "1,b,c"),
        (1, "unexpected_header", "d,1"),
        (2, "unexpected_header", None),
    ]


def test_type_inference_fails_on_duplicate_normalized_column_names(spark):
    with pytest.raises(Exception, match="get the same name"):
        infer_feed_types(
            create_export_files_df(spark, b"account.id,ACCOUNT_ID\n")
        ).collect()
