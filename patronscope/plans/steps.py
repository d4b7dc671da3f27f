"""Standalone steps of the feature pipeline, for inspecting each transformation in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count_distinct, when

from patronscope.functions import flags, parsing
from patronscope.operators import columns, joins, missing
from patronscope.operators.aggregate import (
    flag_measures,
    keep_first,
    row_count,
    summarize,
    total,
)
from patronscope.patrons.accounts import FREE_TEXT_COLUMNS, get_labelled_accounts
from patronscope.patrons.concerts import CONCERT_KEY
from patronscope.patrons.postal import build_place_lookup
from patronscope.patrons.seasons import YEAR, filter_before_season, with_season_year
from patronscope.plans.features import zip_enrichment
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.tables import PatronTables, read_table


def order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the account and concert join keys of each order."""
    tickets = read_table(spark, data_dir, "tickets")
    return columns.select_columns(tickets, [ACCOUNT_ID, *CONCERT_KEY])


def donation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text account columns, leaving the ID and donation columns."""
    return read_table(spark, data_dir, "accounts").drop(*FREE_TEXT_COLUMNS)


def donor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the donation columns with ``donor_`` to disambiguate them in joins."""
    donations = donation_records(spark, data_dir)
    return columns.prefix_columns(donations, "donor_", {ACCOUNT_ID: "donor_id"})


def billing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all billing address columns for each labelled account."""
    enriched = zip_enrichment(spark, data_dir)
    return enriched.select(
        ACCOUNT_ID, *columns.find_columns(enriched, prefix="billing_")
    )


def numeric_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric account attributes, which a model can use without encoding."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select(
        ACCOUNT_ID, *columns.find_columns(accounts, types=columns.NUMERIC)
    )


def identified_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop subscriptions with a missing account ID."""
    return missing.drop_missing(
        read_table(spark, data_dir, "subscriptions"), [ACCOUNT_ID]
    )


def past_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to subscriptions before the target season to prevent label leakage."""
    return filter_before_season(read_table(spark, data_dir, "subscriptions"))


def labelled_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the numeric account attributes to the labels and select the training columns."""
    train = read_table(spark, data_dir, "train")
    joined = numeric_attributes(spark, data_dir).join(train, ACCOUNT_ID)
    return columns.select_model_columns(joined, ACCOUNT_ID)


def subscription_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add non-null flags for each subscription's seat count and section."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return missing.add_presence_flags(subscriptions, ["no_seats", "section"])


def zero_filled_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the donation records with 0."""
    return missing.fill_zero(donation_records(spark, data_dir))


def donation_date_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the first donation date to a categorical column, with ``0`` for non-donors."""
    return missing.fill_sentinel(donation_records(spark, data_dir), ["first_donated"])


def filled_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with per-type defaults in the subscriptions that have an account ID."""
    return missing.fill_by_type(identified_subscriptions(spark, data_dir))


def home_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's shipping city, falling back to its billing city."""
    city = flags.first_non_null("shipping_city", "billing_city")
    return read_table(spark, data_dir, "accounts").select(
        ACCOUNT_ID, city.alias("city")
    )


def billing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's raw and cleaned billing ZIP code."""
    accounts = read_table(spark, data_dir, "accounts").select(
        ACCOUNT_ID, "billing_zip_code"
    )
    return accounts.withColumn(
        "billing_zip_clean", parsing.clean_zip("billing_zip_code")
    )


def order_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's season label and the start year parsed from it."""
    return with_season_year(
        read_table(spark, data_dir, "tickets").select(ACCOUNT_ID, "season")
    )


def subscription_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's raw and numeric price level."""
    prices = read_table(spark, data_dir, "subscriptions").select(
        ACCOUNT_ID, "price_level"
    )
    return prices.withColumn("price_level_numeric", parsing.to_number("price_level"))


def multiple_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's raw ``multiple_subs`` value and its 0/1 flag."""
    subscriptions = read_table(spark, data_dir, "subscriptions").select(
        ACCOUNT_ID, "multiple_subs"
    )
    return subscriptions.withColumn("is_multiple", flags.yes_flag("multiple_subs"))


def matching_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts whose shipping and billing cities match."""
    same_city = flags.match_flag("shipping_city", "billing_city")
    return read_table(spark, data_dir, "accounts").select(
        ACCOUNT_ID, same_city.alias("same_city")
    )


def average_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's average donation, or 0 if it has no donations."""
    average = flags.safe_ratio("amount_donated_lifetime", "no_donations_lifetime")
    return read_table(spark, data_dir, "accounts").select(
        ACCOUNT_ID, average.alias("avg_gift")
    )


def repeat_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that donated more than once."""
    is_repeat = flags.threshold_flag("no_donations_lifetime", 1)
    return read_table(spark, data_dir, "accounts").select(
        ACCOUNT_ID, is_repeat.alias("gave_again")
    )


def retired_billing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag billing ZIP codes that the ZIP lookup marks as decommissioned."""
    zip_lookup = build_place_lookup(read_table(spark, data_dir, "zipcodes"))
    zip_status = zip_lookup.selectExpr("zipcode AS billing_zip_clean", "decommisioned")
    joined = joins.lookup_join(
        billing_codes(spark, data_dir), zip_status, ["billing_zip_clean"]
    )
    return columns.booleans_to_int(joined)


def labelled_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled account with its attributes."""
    return get_labelled_accounts(PatronTables.read(spark, data_dir))


def labelled_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled account with its order count, or null if it has no orders."""
    train = read_table(spark, data_dir, "train")
    counts = order_counts(spark, data_dir)
    return joins.summary_join(train, counts, ACCOUNT_ID)


def account_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each account's shipping and billing state in a role-playing ZIP dimension."""
    tables = PatronTables.read(spark, data_dir)
    roles = {"shipping_": "shipping_zip", "billing_": "billing_zip"}
    zip_columns = (
        parsing.clean_zip(f"{key}_code").alias(key) for key in roles.values()
    )
    states = build_place_lookup(tables.zipcodes).select("zipcode", "state")
    accounts = tables.accounts.select(ACCOUNT_ID, *zip_columns)
    return joins.role_lookup_join(accounts, states, "zipcode", roles)


def order_concert_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders from all seasons to each matching concert name, using a null-safe join."""
    names = read_table(spark, data_dir, "concerts").select(*CONCERT_KEY, "concert_name")
    return joins.lookup_join(
        order_keys(spark, data_dir), names, CONCERT_KEY, null_safe=True
    )


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per account."""
    return summarize(
        read_table(spark, data_dir, "tickets"), ACCOUNT_ID, n_orders=row_count()
    )


def seats_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the seats sold per venue."""
    return summarize(
        read_table(spark, data_dir, "tickets"), "location", n_seats=total("no_seats")
    )


def party_size_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of seats per order in each season."""
    return summarize(
        read_table(spark, data_dir, "tickets"), "season", avg_seats=avg("no_seats")
    )


def package_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum seat count and maximum season label per subscription package."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return summarize(
        subscriptions,
        "package",
        max_seats=F.max("no_seats"),
        last_season=F.max("season"),
    )


def buyers_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count of distinct buyers per venue."""
    tickets = read_table(spark, data_dir, "tickets")
    return summarize(tickets, "location", n_buyers=count_distinct(ACCOUNT_ID))


def multiple_subscription_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the multiple-subscription flag into an indicator, count and share per account."""
    flagged = multiple_subscriptions(spark, data_dir)
    return summarize(flagged, ACCOUNT_ID, **flag_measures("is_multiple", "multiple"))


def seat_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seat-weighted mean price level per account, which has no built-in aggregate."""
    price = parsing.to_number("price_level")
    seats = when(price.isNotNull() & (col("no_seats") > 0), col("no_seats"))
    weighted_mean = flags.safe_ratio(F.sum(price * seats), F.sum(seats))
    return summarize(
        read_table(spark, data_dir, "tickets"), ACCOUNT_ID, avg_price=weighted_mean
    )


def first_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's earliest dated subscription, breaking ties by season and package."""
    subscriptions = identified_subscriptions(spark, data_dir).select(
        ACCOUNT_ID, "season", "package"
    )
    with_year = missing.drop_missing(with_season_year(subscriptions), [YEAR])
    return keep_first(
        with_year, [ACCOUNT_ID], [YEAR, "season", asc_nulls_last("package")]
    )
