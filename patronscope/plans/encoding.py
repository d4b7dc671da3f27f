"""Missing-value imputation and categorical encoding for tables other than the feature table."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators import aggregate
from patronscope.operators.columns import find_columns
from patronscope.operators.encoding import (
    FrequencyMaps,
    get_categorical_columns,
    encode_table,
)
from patronscope.operators.folds import FOLD, assign_folds
from patronscope.operators.missing import add_presence_flags, fill_by_type
from patronscope.patrons.postal import clean_zip_codes
from patronscope.plans.features import account_base
from patronscope.sources.schemas import ACCOUNT_ID, SOURCE_ORDER
from patronscope.sources.tables import read_table
from patronscope.workspace import materialize


def flag_and_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a presence flag for each account attribute and fill missing values by data type."""
    accounts = read_table(spark, data_dir, "accounts")
    attributes = find_columns(accounts, exclude=[ACCOUNT_ID])
    return fill_by_type(add_presence_flags(accounts, attributes), attributes)


def encoded_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the postal code table for modelling, based only on its column types."""
    return encode_table(read_table(spark, data_dir, "zipcodes"), SOURCE_ORDER)[0]


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and shares for each categorical ticket column, including nulls."""
    tickets = read_table(spark, data_dir, "tickets")
    return aggregate.value_frequencies(
        tickets, get_categorical_columns(tickets, ACCOUNT_ID)
    )


def frequency_encode_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the categorical columns of the tickets table."""
    tickets = read_table(spark, data_dir, "tickets")
    return _fit_categories(tickets).encode(tickets)


def subscription_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency maps for the categorical subscription columns."""
    return _fit_categories(read_table(spark, data_dir, "subscriptions")).table


def encoded_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the categorical columns of the subscriptions table."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return _fit_categories(subscriptions).encode(subscriptions)


def fold_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-fold frequency encoding to three categorical columns of labelled accounts."""
    categorical_columns = ["primary_zip", "billing_city", "last_season"]
    accounts = clean_zip_codes(account_base(spark, data_dir)).select(
        ACCOUNT_ID, *categorical_columns
    )
    accounts = assign_folds(materialize(accounts, "categories"), ACCOUNT_ID)
    maps = FrequencyMaps.fit_out_of_fold(accounts, categorical_columns, FOLD)
    return maps.encode(
        accounts.select(ACCOUNT_ID, FOLD, *categorical_columns), keep_categories=True
    )


def _fit_categories(table: DataFrame) -> FrequencyMaps:
    return FrequencyMaps.fit(table, get_categorical_columns(table, ACCOUNT_ID))
