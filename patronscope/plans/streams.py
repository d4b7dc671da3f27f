"""Run streaming jobs over all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.jobs.loading import ACCOUNTS
from patronscope.jobs.scoring import train_model
from patronscope.models.logistic import LogisticRegression
from patronscope.operators.encoding import get_categorical_columns
from patronscope.operators.running_summary import SUMMARY_TABLE
from patronscope.patrons.features import FeatureBuilder
from patronscope.sources.schemas import ACCOUNT_ID, FEED_SCHEMAS
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables, read_table, stream_table
from patronscope.streaming.accounts import (
    SCORES_TABLE,
    start_locations_stream,
    start_scoring_stream,
)
from patronscope.streaming.deliveries import (
    FEED_QUALITY_TABLE,
    keep_accounts,
    keep_feed_quality,
)
from patronscope.streaming.frequencies import (
    start_frequency_maps_stream,
    read_frequency_maps,
)
from patronscope.streaming.summaries import (
    start_concert_summary_stream,
    keep_subscription_summary,
    keep_ticket_summary,
)
from patronscope.workspace import create_scratch_dir


def stream_subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's subscription summary from a subscription stream."""
    store = Store.scratch(spark, "subscription-summary")
    subscriptions = stream_table(spark, data_dir, "subscriptions")
    keep_subscription_summary(subscriptions, store).awaitTermination()
    return store.read(SUMMARY_TABLE)


def stream_ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's purchase summary from an order stream."""
    store = Store.scratch(spark, "ticket-summary")
    keep_ticket_summary(
        stream_table(spark, data_dir, "tickets"), store
    ).awaitTermination()
    return store.read(SUMMARY_TABLE)


def stream_concert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's concert summary from an order stream."""
    store = Store.scratch(spark, "concert-summary")
    tickets = stream_table(spark, data_dir, "tickets")
    start_concert_summary_stream(
        tickets, read_table(spark, data_dir, "concerts"), store
    ).awaitTermination()
    return store.read(SUMMARY_TABLE)


def stream_frequency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update frequency maps for the categorical columns of a subscription stream."""
    store = Store.scratch(spark, "subscription-maps")
    subscriptions = stream_table(spark, data_dir, "subscriptions")
    categorical_columns = get_categorical_columns(subscriptions, ACCOUNT_ID)
    start_frequency_maps_stream(
        subscriptions, categorical_columns, store
    ).awaitTermination()
    return read_frequency_maps(store)


def stream_zip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich an account stream with cleaned ZIP codes and shipping and billing locations."""
    output_dir = create_scratch_dir(spark, "located-accounts")
    accounts = stream_table(spark, data_dir, "accounts")
    start_locations_stream(
        accounts, read_table(spark, data_dir, "zipcodes"), output_dir
    ).awaitTermination()
    return spark.read.parquet(output_dir)


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts from a stream of CSV exports and return the latest version of each."""
    store = Store.scratch(spark, "accounts")
    keep_accounts(
        stream_table(spark, data_dir, "export_files"), store
    ).awaitTermination()
    return store.read(ACCOUNTS).select(
        *FEED_SCHEMAS["accounts"], "exported_at", "source_file_id"
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume, rejected records and missing IDs per feed and export day from a file stream."""
    store = Store.scratch(spark, "feed-quality")
    keep_feed_quality(
        stream_table(spark, data_dir, "export_files"), store
    ).awaitTermination()
    return store.read(FEED_QUALITY_TABLE)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, then score incoming unlabelled accounts."""
    builder = FeatureBuilder(PatronTables.read(spark, data_dir))
    model_store = Store.scratch(spark, "model")
    score_store = Store.scratch(spark, "scores")
    train_model(builder, LogisticRegression(), model_store)
    accounts = stream_table(spark, data_dir, "accounts")
    start_scoring_stream(
        accounts, builder, model_store.reopened(), score_store
    ).awaitTermination()
    return score_store.read(SCORES_TABLE)
