"""Load delivered CSV files into stored tables.

Each job writes its rows, quarantined records and processed-file log in a single commit. Loads are
therefore idempotent: rerunning on the same or additional files, even after an interruption, never
loses or duplicates rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from patronscope.operators.aggregate import keep_first
from patronscope.operators.joins import left_join, semi_join
from patronscope.operators.running_summary import RunningSummary
from patronscope.patrons.seasons import YEAR, resolve_target_year, with_season_year
from patronscope.patrons.tickets import TICKET_MEASURES, build_ticket_facts
from patronscope.sources.deliveries import (
    EXPORT_KEY,
    count_defects,
    filter_by_feed,
    deduplicate_exports,
    mark_resent,
    get_rejected_records,
    read_feed,
    with_digest,
)
from patronscope.sources.records import select_accepted, select_rejected
from patronscope.sources.schemas import ACCOUNT_ID, FEED_SCHEMAS, SOURCE_ORDER
from patronscope.sources.store import Store
from patronscope.workspace import materialize, run_concurrently

ACCOUNTS = "accounts"
TICKETS = "tickets"
QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"
FILE_REPORT = "file_report"
_FIRST_IDS = "first_account_ids"

# Sort key for the versions of an account record; the highest value is the latest.
RECORD_VERSION_COLUMNS = ("exported_at", "source_file_id", "source_position")


def validate_files(files: DataFrame, store: Store) -> DataFrame:
    """Store and return a report with one row per file, and quarantine the rejected records."""
    with store.commit():
        defect_counts = materialize(count_defects(files), "file-defects")
        invalid_files = defect_counts.filter("n_rejected > 0 OR NOT header_ok").select(
            "file_id"
        )
        run_concurrently(
            store.spark,
            lambda: store.replace(FILE_REPORT, mark_resent(defect_counts)),
            lambda: store.replace(
                QUARANTINE, get_rejected_records(_filter_files(files, invalid_files))
            ),
        )
    return store.read(FILE_REPORT)


def load_ticket_files(files: DataFrame, store: Store) -> DataFrame:
    """Append new ticket files to a table partitioned by season year."""
    files = filter_by_feed(files, "tickets")
    with store.commit():
        new_files = register_new_files(store, files.select("file_id"), ["file_id"])
        with _parse_and_quarantine(
            store, read_feed(_filter_files(files, new_files), "tickets")
        ) as records:
            orders = with_season_year(records.drop("exported_at", SOURCE_ORDER))
            store.append(TICKETS, orders, partition_by=[YEAR])
    return store.read(TICKETS)


def init_ticket_summary(
    tickets: DataFrame, store: Store, target_year: int | None = None
) -> None:
    """Initialize the stored ticket summary from a table of orders, if it does not exist."""
    target_year = resolve_target_year(store, target_year)
    summary = RunningSummary(store, TICKET_MEASURES, ACCOUNT_ID)
    if not summary.exists():
        with store.commit():
            summary.merge(build_ticket_facts(tickets, target_year))


def merge_ticket_files(
    files: DataFrame, store: Store, target_year: int | None = None
) -> DataFrame:
    """Merge ticket files into the stored summary and return it. Re-sent files are deduplicated.

    The target year is fixed at initialization; passing a different one raises an error.
    """
    target_year = resolve_target_year(store, target_year)
    files = filter_by_feed(files, "tickets")
    summary = RunningSummary(store, TICKET_MEASURES, ACCOUNT_ID)
    with store.commit():
        new_files = register_new_files(
            store, deduplicate_exports(with_digest(files)), EXPORT_KEY
        )
        with _parse_and_quarantine(
            store, read_feed(_filter_files(files, new_files), "tickets")
        ) as orders:
            summary.merge(build_ticket_facts(orders, target_year))
    return summary.read()


def init_account_table(accounts: DataFrame, store: Store) -> None:
    """Initialize the account table if it does not exist. Any export supersedes the initial rows."""
    if ACCOUNTS not in store:
        with store.commit():
            stored = start_records(accounts, ACCOUNTS, store)
            store.replace(_FIRST_IDS, stored.select(ACCOUNT_ID), bucket_by=[ACCOUNT_ID])


def merge_account_files(files: DataFrame, store: Store) -> DataFrame:
    """Run :func:`upsert_accounts` on new files in one commit and return :func:`read_accounts`."""
    files = filter_by_feed(files, "accounts")
    with store.commit():
        new_files = register_new_files(store, files.select("file_id"), ["file_id"])
        upsert_accounts(_filter_files(files, new_files), store)
    return read_accounts(store)


def read_accounts(store: Store) -> DataFrame:
    """Return the stored accounts with their cumulative merge ``outcome``.

    The outcome is ``kept`` for an untouched initial row, ``updated`` for an initial row that was
    replaced, and ``inserted`` for an account that only appears in delivered files.
    """
    accounts = store.read(ACCOUNTS)
    if _FIRST_IDS not in store:
        return accounts.withColumn("outcome", lit("inserted"))
    initial_ids = store.read(_FIRST_IDS).withColumn("outcome", lit("updated"))
    outcome = "IF(source_file_id IS NULL, 'kept', coalesce(outcome, 'inserted'))"
    return left_join(accounts, initial_ids, [ACCOUNT_ID]).withColumn(
        "outcome", expr(outcome)
    )


def upsert_accounts(files: DataFrame, store: Store) -> None:
    """Upsert the latest exported record for each account. Requires an open commit."""
    with _parse_and_quarantine(
        store, read_feed(files, ACCOUNTS, require_id=True)
    ) as records:
        upsert_records(records, ACCOUNTS, store)


def start_records(rows: DataFrame, feed: str, store: Store) -> DataFrame:
    """Seed one unversioned row per account, superseded by any export. Requires an open commit."""
    unversioned = rows.selectExpr(
        *FEED_SCHEMAS[feed],
        "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at",
        "CAST(NULL AS BIGINT) AS source_file_id",
        "CAST(NULL AS INT) AS source_position",
    )
    return store.upsert(
        feed, unversioned, [ACCOUNT_ID], newest_by=RECORD_VERSION_COLUMNS
    )


def upsert_records(records: DataFrame, feed: str, store: Store) -> None:
    """Upsert the latest record for each account into the feed's table. Requires an open commit.

    Each row carries its source version and the latest version takes precedence, so a late or
    duplicate file never overwrites a newer export, even though no existing rows are read.
    """
    versioned = records.selectExpr(
        *FEED_SCHEMAS[feed],
        "exported_at",
        "file_id AS source_file_id",
        f"{SOURCE_ORDER}.position AS source_position",
    )
    latest = keep_first(
        versioned, [ACCOUNT_ID], [desc(name) for name in RECORD_VERSION_COLUMNS]
    )
    store.upsert(feed, latest, [ACCOUNT_ID], newest_by=RECORD_VERSION_COLUMNS)


def register_new_files(
    store: Store, files: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append previously unseen files to the store's processed-file log and return them."""
    if LOADED_FILES in store:
        loaded_files = store.matching(LOADED_FILES, files, key_columns)
        files = left_join(files, loaded_files, key_columns, how="left_anti")
    return store.append(LOADED_FILES, files, bucket_by=key_columns)


def _filter_files(files: DataFrame, file_ids: DataFrame) -> DataFrame:
    return semi_join(files, file_ids, ["file_id"])


@contextmanager
def _parse_and_quarantine(store: Store, records: DataFrame) -> Iterator[DataFrame]:
    """Quarantine rejected records and yield accepted ones, caching to avoid parsing twice."""
    records.persist()
    try:
        store.append(QUARANTINE, select_rejected(records))
        yield select_accepted(records, keep_order=True)
    finally:
        records.unpersist()
