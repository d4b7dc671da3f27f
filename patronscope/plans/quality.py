"""Data profiling and quality audits for the input tables and features."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators import profile
from patronscope.operators.correlation import correlate
from patronscope.operators.joins import left_join, semi_join
from patronscope.patrons import audits
from patronscope.patrons.accounts import get_unlabelled_accounts
from patronscope.patrons.features import FeatureBuilder
from patronscope.plans.features import model_ready_features, subscription_summary
from patronscope.sources.schemas import ACCOUNT_ID, LABEL
from patronscope.sources.tables import PatronTables, read_table
from patronscope.workspace import materialize


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and per-column missing value counts of the six input tables."""
    return profile.build_null_report(PatronTables.read(spark, data_dir).by_name())


def ticket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the tickets table."""
    return profile.count_nulls(read_table(spark, data_dir, "tickets"))


def ticket_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names of the tickets table."""
    return profile.get_table_shape(read_table(spark, data_dir, "tickets"))


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, column and null counts after each stage of the feature pipeline."""
    return (
        FeatureBuilder(PatronTables.read(spark, data_dir))
        .build()
        .with_gap_trail()
        .report()
    )


def account_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five labelled accounts by ID, with their attributes."""
    preview_rows = profile.preview(read_table(spark, data_dir, "train"), ACCOUNT_ID)
    accounts = semi_join(
        read_table(spark, data_dir, "accounts"), preview_rows, [ACCOUNT_ID]
    )
    return left_join(preview_rows, accounts, [ACCOUNT_ID])


def subscriber_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the subscription summary."""
    return profile.preview(subscription_summary(spark, data_dir), ACCOUNT_ID)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null join key, no match or multiple matches for each input table join."""
    return audits.audit_join_keys(PatronTables.read(spark, data_dir))


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the input tables that have no primary key."""
    return audits.audit_duplicates(PatronTables.read(spark, data_dir))


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ZIP codes, seasons and price levels that fail to parse and become null."""
    return audits.audit_parsing(PatronTables.read(spark, data_dir))


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled accounts with records that could leak their label."""
    return audits.audit_leakage(PatronTables.read(spark, data_dir))


def label_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subscription rates by relationship, billing state and last subscribed season."""
    return audits.compare_label_rates(PatronTables.read(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and correlation with the label."""
    features = model_ready_features(spark, data_dir)
    return profile.describe_features(
        features, features.drop(ACCOUNT_ID, LABEL).columns, LABEL
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    features = model_ready_features(spark, data_dir).drop(ACCOUNT_ID, LABEL)
    return correlate(materialize(features, "features"), features.columns)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training and scoring accounts.

    Extra zeros in a frequency-encoded feature indicate categories unseen during training.
    """
    builder = FeatureBuilder(PatronTables.read(spark, data_dir))
    training = builder.build()
    scoring = builder.build(
        get_unlabelled_accounts(builder.tables), training.maps
    ).features
    return profile.compute_feature_drift(
        training.features, scoring, scoring.drop(ACCOUNT_ID).columns
    )
