"""Queries for the feature table and its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.models.matrix import FeatureMatrix
from patronscope.operators.encoding import FrequencyMaps, encode_table
from patronscope.patrons.accounts import (
    clean_base,
    fill_missing_history,
    get_labelled_accounts,
    get_unlabelled_accounts,
    with_subscription_summary,
)
from patronscope.patrons.concerts import summarize_concerts
from patronscope.patrons.features import (
    FeatureBuilder,
    add_purchases,
    drop_early_renewals,
)
from patronscope.patrons.postal import add_places, build_place_lookup
from patronscope.patrons.subscriptions import summarize_subscriptions
from patronscope.patrons.tickets import summarize_tickets
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables, read_table
from patronscope.workspace import materialize, run_concurrently


def subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats, season count and last season for each account that ever subscribed."""
    return summarize_subscriptions(read_table(spark, data_dir, "subscriptions"))


def account_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled accounts to their attributes and subscription summary, preserving nulls."""
    tables = PatronTables.read(spark, data_dir)
    return with_subscription_summary(get_labelled_accounts(tables), tables)


def account_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop free-text columns from the account base, and flag and fill missing history values."""
    return fill_missing_history(account_base(spark, data_dir))


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account histories with cleaned postal codes and their flags."""
    return clean_base(account_base(spark, data_dir))


def zip_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with one row per cleaned postal code."""
    return build_place_lookup(read_table(spark, data_dir, "zipcodes"))


def zip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned accounts with location and income attributes for both addresses."""
    return add_places(clean_accounts(spark, data_dir), zip_dimension(spark, data_dir))


def ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eleven purchase-history features per labelled account."""
    summary = summarize_tickets(read_table(spark, data_dir, "tickets"))
    return add_purchases(
        read_table(spark, data_dir, "train").select(ACCOUNT_ID), summary
    )


def concert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six concert features per labelled account from its ticket orders."""
    tables = PatronTables.read(spark, data_dir)
    summary = summarize_concerts(tables.tickets, tables.concerts)
    return add_purchases(tables.train.select(ACCOUNT_ID), summary)


def encoded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model-ready table from accounts and subscriptions only, for use without lookups."""
    return encode_table(
        materialize(clean_accounts(spark, data_dir), "accounts"), ACCOUNT_ID
    )[0]


def model_ready_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one numeric, null-free training row per labelled account: ID, label and 56 features."""
    return FeatureBuilder(PatronTables.read(spark, data_dir)).build().features


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training rows with early renewals excluded to prevent label leakage."""
    tables = drop_early_renewals(PatronTables.read(spark, data_dir))
    return FeatureBuilder(tables).build().features


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the features of each training row into a single vector."""
    return FeatureMatrix.assemble(
        model_ready_features(spark, data_dir), ACCOUNT_ID
    ).vectors()


def frequency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit frequency maps on the labelled accounts and return them after a save/load round trip."""
    return _save_and_reload_maps(
        spark, FeatureBuilder(PatronTables.read(spark, data_dir))
    ).table


def unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for unlabelled accounts, fitting the frequency maps on those same accounts."""
    tables = PatronTables.read(spark, data_dir)
    return FeatureBuilder(tables).build(get_unlabelled_accounts(tables)).features


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for unlabelled accounts using the frequency maps saved during training."""
    builder = FeatureBuilder(PatronTables.read(spark, data_dir))
    maps, _ = run_concurrently(
        spark, lambda: _save_and_reload_maps(spark, builder), lambda: builder.purchases
    )
    return builder.build(get_unlabelled_accounts(builder.tables), maps).features


def _save_and_reload_maps(
    spark: SparkSession, builder: FeatureBuilder
) -> FrequencyMaps:
    store = Store.scratch(spark, "account-maps")
    with store.commit():
        builder.fit_maps().save(store)
    return FrequencyMaps.load(store.reopened())
