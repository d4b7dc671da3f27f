"""Streaming per-account aggregations, written to the store's ``summary`` table.

Running totals are kept in Spark's state store. Each micro-batch is partially aggregated within
each task, and only the affected accounts are updated and written. There is no watermark, so late
data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patronscope.operators.measures import Measures
from patronscope.operators.running_summary import SUMMARY_TABLE, RunningSummary
from patronscope.patrons.concerts import CONCERT_MEASURES, build_order_concert_facts
from patronscope.patrons.seasons import resolve_target_year
from patronscope.patrons.subscriptions import (
    SUBSCRIPTION_MEASURES,
    build_subscription_facts,
)
from patronscope.patrons.tickets import TICKET_MEASURES, build_ticket_facts
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.store import Store
from patronscope.streaming.runner import write_stream_to_store


def keep_subscription_summary(
    subscriptions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the seat count, season count and latest season for each account."""
    return _start_summary_stream(
        SUBSCRIPTION_MEASURES, build_subscription_facts(subscriptions), store, every
    )


def keep_ticket_summary(
    tickets: DataFrame,
    store: Store,
    every: str | None = None,
    target_year: int | None = None,
) -> StreamingQuery:
    """Maintain purchase-history measures per account. The target year persists across restarts."""
    facts = build_ticket_facts(tickets, resolve_target_year(store, target_year))
    return _start_summary_stream(TICKET_MEASURES, facts, store, every)


def start_concert_summary_stream(
    tickets: DataFrame,
    concerts: DataFrame,
    store: Store,
    every: str | None = None,
    target_year: int | None = None,
) -> StreamingQuery:
    """Join incoming orders to the static concerts and maintain concert measures per account."""
    facts = build_order_concert_facts(
        tickets, concerts, resolve_target_year(store, target_year)
    )
    return _start_summary_stream(CONCERT_MEASURES, facts, store, every)


def _start_summary_stream(
    measures: Measures, facts: DataFrame, store: Store, every: str | None
) -> StreamingQuery:
    if RunningSummary(store, measures, ACCOUNT_ID).exists():
        raise ValueError(
            f"{store.folder} holds a summary that loads keep; a stream needs its own"
        )
    upsert = partial(store.upsert, SUMMARY_TABLE, keys=[ACCOUNT_ID])
    return write_stream_to_store(
        store, measures.summarize_stream(facts, ACCOUNT_ID), upsert, every
    )
