"""Streaming ingestion of delivered CSV files, which may be late or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from patronscope.jobs.loading import upsert_accounts
from patronscope.sources.deliveries import EXPORT_KEY, count_defects, filter_by_feed
from patronscope.sources.store import Store
from patronscope.streaming.runner import write_stream_to_store

FEED_QUALITY_TABLE = "feed_quality"
_FILES_TABLE = "files"
_FEED_DATE_KEY = ["feed", "export_date"]
_RECORD_COUNTS = ("n_records", "n_rejected", "n_missing_ids")


def keep_accounts(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each account's latest exported record into ``accounts``."""
    exports = filter_by_feed(files, "accounts")
    return write_stream_to_store(
        store, exports, lambda batch_df: upsert_accounts(batch_df, store), every
    )


def keep_feed_quality(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain volume and defect counts per feed and export date in the ``feed_quality`` table.

    One row of counts is stored per file, partitioned by export date, and only the partitions
    affected by a micro-batch are re-read. A late file therefore corrects the totals for its date,
    and a re-sent file is counted in ``n_resent`` without inflating the record counts.
    """

    def upsert_daily_metrics(batch_df: DataFrame) -> None:
        file_counts = count_defects(batch_df).withColumn(
            "export_date", col("exported_at").cast("date")
        )
        appended = store.append(_FILES_TABLE, file_counts, partition_by=["export_date"])
        affected_dates = [
            day for (day,) in appended.select("export_date").distinct().collect()
        ]
        exports = (
            store.read(_FILES_TABLE)
            .filter(col("export_date").isin(affected_dates))
            .groupBy(*EXPORT_KEY, "export_date", *_RECORD_COUNTS)
            .agg(expr("count(1) AS copies"))
        )
        daily_metrics = exports.groupBy(*_FEED_DATE_KEY).agg(
            expr("sum(copies) AS n_files"),
            expr("sum(copies - 1) AS n_resent"),
            *(F.sum(name).alias(name) for name in _RECORD_COUNTS),
        )
        store.upsert(FEED_QUALITY_TABLE, daily_metrics, _FEED_DATE_KEY)

    return write_stream_to_store(store, files, upsert_daily_metrics, every)
