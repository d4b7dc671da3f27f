"""Incremental refresh of the stored feature table as new files arrive.

The store holds the labels, the accounts and running summaries of the histories, all bucketed by
account. A refresh merges only new files into those tables and then rebuilds the features, because
one changed account affects the frequency encodings of all accounts. Historical orders and
subscriptions are never reread. Each refresh is a single commit, so it is safe to retry.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from patronscope.jobs.loading import (
    QUARANTINE,
    RECORD_VERSION_COLUMNS,
    register_new_files,
    start_records,
    upsert_records,
)
from patronscope.operators.aggregate import union_tables
from patronscope.operators.joins import left_join, semi_join
from patronscope.operators.running_summary import RunningSummary
from patronscope.patrons.concerts import (
    CONCERT_MEASURES,
    PURCHASE_MEASURES,
    pack_purchases,
)
from patronscope.patrons.features import build_features
from patronscope.patrons.postal import build_place_lookup
from patronscope.patrons.seasons import resolve_target_year
from patronscope.patrons.subscriptions import (
    SUBSCRIPTION_MEASURES,
    build_subscription_facts,
)
from patronscope.patrons.tickets import TICKET_MEASURES
from patronscope.sources.deliveries import EXPORT_KEY, read_feed, with_digest
from patronscope.sources.records import select_accepted, select_rejected
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables
from patronscope.workspace import materialize, run_concurrently, scratch_scope

FEATURES = "features"

# Upsert feeds keep the latest record per account; append feeds accumulate into summaries.
_UPSERT_FEEDS = ("train", "accounts")
_APPEND_FEEDS = ("subscriptions", "tickets")


def init_feature_table(
    tables: PatronTables, store: Store, target_year: int | None = None
) -> None:
    """Initialize the feature table and frequency maps from the six tables, if not yet stored."""
    target_year = resolve_target_year(store, target_year)
    if FEATURES in store:
        return
    if not tables.unique_ids:
        raise ValueError(
            "a stored feature table needs unique ids in train and accounts"
        )
    with store.commit(), scratch_scope():
        store.replace("concerts", tables.concerts)
        run_concurrently(
            store.spark,
            lambda: store.replace("places", build_place_lookup(tables.zipcodes)),
            *(
                partial(start_records, getattr(tables, feed), feed, store)
                for feed in _UPSERT_FEEDS
            ),
            lambda: _merge_subscriptions(tables.subscriptions, store),
            lambda: _merge_orders(tables.tickets, store, target_year),
        )
        _rebuild_features(store)


def refresh_features(
    files: DataFrame, store: Store, target_year: int | None = None
) -> DataFrame:
    """Merge newly delivered files and return the stored feature table.

    Rejected records and records without an id are quarantined in the store. The target year is
    fixed when the table is initialized; passing a different one raises an error.
    """
    target_year = resolve_target_year(store, target_year)
    if FEATURES not in store:
        raise FileNotFoundError(f"{store.folder} holds no feature table to refresh")
    # Deduplicate re-sent append files to avoid double counting. Keep re-sent upsert files,
    # because their records can win a version tie-break.
    resend_key = when(col("feed").isin(*_UPSERT_FEEDS), col("file_id")).otherwise(0)
    exports = with_digest(files).groupBy(*EXPORT_KEY, resend_key.alias("resend"))
    with store.commit(), scratch_scope():
        candidate_files = exports.agg(F.min("file_id").alias("file_id"))
        new_files = register_new_files(store, candidate_files, [*EXPORT_KEY, "resend"])
        if not new_files.isEmpty():
            _migrate_purchase_summaries(store)
            _merge_files(semi_join(files, new_files, ["file_id"]), store, target_year)
            _rebuild_features(store)
    return store.read(FEATURES)


def _merge_files(files: DataFrame, store: Store, target_year: int) -> None:
    def merge_feed(feed: str) -> DataFrame:
        records = materialize(read_feed(files, feed, require_id=True), "records")
        accepted = select_accepted(records, keep_order=True)
        if feed in _UPSERT_FEEDS:
            upsert_records(accepted, feed, store)
        elif feed == "subscriptions":
            _merge_subscriptions(accepted, store)
        else:
            _merge_orders(accepted, store, target_year)
        return select_rejected(records)

    feeds = [*_APPEND_FEEDS, *_UPSERT_FEEDS]
    rejections = run_concurrently(
        store.spark, *(partial(merge_feed, feed) for feed in feeds)
    )
    store.append(QUARANTINE, union_tables(dict(zip(feeds, rejections)), "feed"))


def _subscription_summary(store: Store) -> RunningSummary:
    table = "subscription_summary"
    return RunningSummary(
        store, SUBSCRIPTION_MEASURES, ACCOUNT_ID, table, sum_on_read=True
    )


def _purchase_summary(store: Store) -> RunningSummary:
    table = "purchase_summary"
    return RunningSummary(store, PURCHASE_MEASURES, ACCOUNT_ID, table, sum_on_read=True)


def _merge_subscriptions(subscriptions: DataFrame, store: Store) -> None:
    _subscription_summary(store).merge(build_subscription_facts(subscriptions))


def _merge_orders(tickets: DataFrame, store: Store, target_year: int) -> None:
    summary = _purchase_summary(store)
    concerts = store.read("concerts")
    summary.merge_packed(
        *pack_purchases(tickets, concerts, summary.measures, target_year)
    )


def _migrate_purchase_summaries(store: Store) -> None:
    """Migrate separate legacy ticket and concert summaries into one purchase summary."""
    if _purchase_summary(store).exists():
        return
    tickets = RunningSummary(store, TICKET_MEASURES, ACCOUNT_ID, "ticket_summary")
    concerts = RunningSummary(store, CONCERT_MEASURES, ACCOUNT_ID, "concert_summary")
    combined = tickets.condensed().unionByName(
        concerts.condensed(), allowMissingColumns=True
    )
    _purchase_summary(store).merge_packed(
        combined, tickets.measures + concerts.measures
    )
    tickets.forget()
    concerts.forget()


def _rebuild_features(store: Store) -> None:
    labels, accounts = (
        store.read(feed).drop(*RECORD_VERSION_COLUMNS) for feed in _UPSERT_FEEDS
    )
    labelled = left_join(labels, accounts, [ACCOUNT_ID])
    # Force sort-merge joins: the summaries compress so well that Spark would otherwise broadcast
    # millions of rows.
    build = build_features(
        left_join(
            labelled, _subscription_summary(store).read().hint("merge"), [ACCOUNT_ID]
        ),
        places=lambda: store.read("places"),
        purchases=lambda: _purchase_summary(store).read().hint("merge"),
    )
    store.replace(FEATURES, build.features)
    build.maps.save(store)
