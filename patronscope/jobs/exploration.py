"""Exploration job that profiles the inputs and the labelled accounts' histories."""

from pyspark.sql import DataFrame

from patronscope.jobs.reporting import report
from patronscope.operators.joins import summary_join
from patronscope.operators.profile import build_null_report, preview
from patronscope.patrons.accounts import fill_missing_history, get_labelled_accounts
from patronscope.patrons.subscriptions import summarize_subscriptions
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables
from patronscope.workspace import materialize, run_concurrently


def explore(tables: PatronTables, store: Store) -> DataFrame:
    """Return labelled accounts with donation and subscription history, nulls flagged and filled.

    Writes three reports to ``store``: ``input_gaps`` for the six inputs, ``stage_profile`` for
    the subscription summary, the joined table and the result, and a ``preview`` of the result.
    """
    summary = materialize(
        summarize_subscriptions(tables.subscriptions), "subscription-summary"
    )
    accounts = get_labelled_accounts(tables)
    joined = summary_join(accounts, summary, ACCOUNT_ID, tables.hot_ids)
    joined = materialize(joined, "account-base")
    histories = fill_missing_history(joined)
    stages = {
        "subscription_summary": summary,
        "account_base": joined,
        "histories": histories,
    }
    with store.commit():
        run_concurrently(
            store.spark,
            lambda: report(store, "input_gaps", build_null_report(tables.by_name())),
            lambda: report(store, "stage_profile", build_null_report(stages, "stage")),
            lambda: report(store, "preview", preview(histories, ACCOUNT_ID)),
        )
    return histories
