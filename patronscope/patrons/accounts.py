"""Account attributes with their subscription and donation history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from patronscope.functions.flags import flag, presence_flag, safe_ratio, threshold_flag
from patronscope.operators.joins import left_join, spine_join, summary_join, anti_join
from patronscope.operators.missing import fill_sentinel, fill_zero
from patronscope.patrons.postal import clean_zip_codes
from patronscope.patrons.seasons import TARGET_YEAR
from patronscope.patrons.subscriptions import (
    get_first_subscription_years,
    summarize_subscriptions,
)
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.tables import PatronTables

# Manually entered, mostly empty columns that are unusable as model features in raw form.
FREE_TEXT_COLUMNS = (
    "shipping_zip_code",
    "billing_zip_code",
    "shipping_city",
    "billing_city",
    "relationship",
)


def get_labelled_accounts(tables: PatronTables) -> DataFrame:
    """Left join ``train`` to the account attributes, which are null for unmatched rows."""
    if tables.unique_ids:
        # A plain equi-join keeps the rows partitioned by account id for downstream joins.
        return left_join(tables.train, tables.accounts, [ACCOUNT_ID])
    return spine_join(tables.train, tables.accounts, ACCOUNT_ID, tables.hot_ids)


def get_unlabelled_accounts(tables: PatronTables) -> DataFrame:
    """Return the accounts that are not in ``train``."""
    if tables.unique_ids:
        return tables.accounts.join(tables.train, ACCOUNT_ID, "left_anti")
    return anti_join(tables.accounts, tables.train, ACCOUNT_ID, tables.hot_ids)


def with_subscription_summary(accounts: DataFrame, tables: PatronTables) -> DataFrame:
    """Add the subscription summary, which is null for an account that never subscribed."""
    summary = summarize_subscriptions(tables.subscriptions)
    return summary_join(accounts, summary, ACCOUNT_ID, tables.hot_ids)


def fill_missing_history(base: DataFrame) -> DataFrame:
    """Drop free-text columns, add subscriber and donor flags, then fill missing history values."""
    flagged = base.drop(*FREE_TEXT_COLUMNS).withColumns(
        {
            "has_subscription_history": presence_flag("total_seats"),
            "has_donated": presence_flag("first_donated"),
        }
    )
    filled = fill_zero(flagged, ["total_seats", "num_seasons"])
    return fill_sentinel(filled, ["last_season", "first_donated"])


def clean_base(base: DataFrame) -> DataFrame:
    """Extract clean ZIP codes from the free text, then apply :func:`fill_missing_history`."""
    return fill_missing_history(clean_zip_codes(base))


def build_donor_features(
    accounts: DataFrame, subscriptions: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Compute average gift, recent giving, donor tenure and whether giving preceded subscribing."""
    first_gift_year = year("first_donated")
    return accounts.join(
        get_first_subscription_years(subscriptions), ACCOUNT_ID, "left"
    ).select(
        ACCOUNT_ID,
        safe_ratio("amount_donated_lifetime", "no_donations_lifetime").alias(
            "avg_gift"
        ),
        safe_ratio("amount_donated_2013", "amount_donated_lifetime").alias(
            "share_donated_2013"
        ),
        threshold_flag("amount_donated_2013").alias("donated_2013"),
        (target_year - first_gift_year).alias("years_since_first_gift"),
        flag(first_gift_year < col("first_subscription_year")).alias(
            "gave_before_subscribing"
        ),
    )
