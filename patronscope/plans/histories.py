"""Ticket, subscription, donation and concert history queries, by account and over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct

from patronscope.operators.aggregate import row_count, summarize, total
from patronscope.patrons import (
    accounts,
    backtest,
    concerts,
    postal,
    subscriptions,
    tickets,
)
from patronscope.sources.tables import PatronTables, read_table


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders before the target season, with parsed year, price level and multi-ticket flag."""
    return tickets.get_past_orders(read_table(spark, data_dir, "tickets"))


def labelled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join labelled accounts to their orders, keeping accounts with no orders."""
    tables = PatronTables.read(spark, data_dir)
    return tickets.join_orders(tables.train, tables.tickets)


def ticket_concert_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join past orders to concerts on season, set and venue."""
    tables = PatronTables.read(spark, data_dir)
    return concerts.join_orders_to_concerts(tables.tickets, tables.concerts)


def marketing_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, seats, buyers and venues by marketing source."""

    def distinct_count(column: str) -> Column:
        return count_distinct(column)

    orders = read_table(spark, data_dir, "tickets")
    source_col = "marketing_source"
    metrics = summarize(
        orders,
        source_col,
        n_orders=row_count(),
        total_seats=total("no_seats"),
        avg_seats=avg("no_seats"),
        max_seats=F.max("no_seats"),
        n_buyers=distinct_count("account_id"),
        n_locations=distinct_count("location"),
    )
    # Aggregate separately: a string max would sort all orders, plus once more per distinct count.
    seasons = orders.select(source_col, "season").distinct()
    summary = metrics.join(
        summarize(seasons, source_col, last_season=F.max("season")), source_col
    )
    return summary.select(
        *metrics.columns[:-2], "last_season", "n_buyers", "n_locations"
    )


def marketing_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's marketing source count, top source and that source's order share."""
    return tickets.summarize_marketing(read_table(spark, data_dir, "tickets"))


def ticket_buyer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription conversion rate and time to convert by first-purchase year."""
    tables = PatronTables.read(spark, data_dir)
    return tickets.summarize_conversion(tables.tickets, tables.subscriptions)


def subscription_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's packages, sections, latest package, max tier and multi-sub share."""
    return subscriptions.profile_subscriptions(
        read_table(spark, data_dir, "subscriptions")
    )


def subscription_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's first and last subscription year and consecutive-year streaks."""
    return subscriptions.compute_streaks(read_table(spark, data_dir, "subscriptions"))


def renewal_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new, continuing and returning subscriber counts and the renewal rate by season."""
    return subscriptions.summarize_renewals(
        read_table(spark, data_dir, "subscriptions")
    )


def subscriber_concerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the concerts offered for each subscriber's venues and seasons."""
    tables = PatronTables.read(spark, data_dir)
    return concerts.summarize_offered_concerts(tables.subscriptions, tables.concerts)


def performer_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three performers by ticket order count."""
    tables = PatronTables.read(spark, data_dir)
    return concerts.get_top_performers(tables.tickets, tables.concerts)


def concert_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, seats, buyers and subscribing buyers by concert set and venue."""
    tables = PatronTables.read(spark, data_dir)
    return concerts.summarize_attendance(
        tables.concerts, tables.tickets, tables.subscriptions
    )


def donor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build donation history features for each account."""
    tables = PatronTables.read(spark, data_dir)
    return accounts.build_donor_features(tables.accounts, tables.subscriptions)


def neighbourhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build patron, renewal, population and wage features for each account's ZIP code."""
    tables = PatronTables.read(spark, data_dir)
    return postal.build_neighbourhood_features(
        tables.accounts, tables.subscriptions, tables.zipcodes
    )


def history_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features and subscription labels per account for four past seasons."""
    tables = PatronTables.read(spark, data_dir)
    return backtest.build_point_in_time_features(
        tables.accounts, tables.subscriptions, tables.tickets
    )
