"""Per-account aggregates of single-ticket orders.

Orders are heavily skewed towards box office and agency accounts. Every summary here uses partial
aggregation before the shuffle, so these hot keys cost no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from patronscope.functions.flags import presence_flag, safe_ratio, yes_flag
from patronscope.functions.parsing import to_number
from patronscope.operators.aggregate import row_count, summarize, total
from patronscope.operators.joins import fan_out_join
from patronscope.operators.measures import Measures
from patronscope.patrons.seasons import (
    TARGET_YEAR,
    YEAR,
    get_account_years,
    filter_before_season,
)
from patronscope.patrons.subscriptions import get_first_subscription_years
from patronscope.sources.schemas import ACCOUNT_ID

TICKET_MEASURES = Measures(
    sums=["orders", "seats", "orders_with_seats", "multiple_orders"],
    maxima=["year", "price"],
    distinct=["season", "location", "set_no"],
    outputs={
        "total_ticket_orders": "orders",
        "total_seats_ticket": "coalesce(seats, 0)",
        "avg_seats_per_order": "coalesce(try_divide(seats, orders_with_seats), 0)",
        "ticket_season_count": "season",
        "locations_visited": "location",
        "sets_attended": "set_no",
        "last_ticket_season": "coalesce(year, 0)",
        "max_price_level": "coalesce(price, 0)",
        "any_multiple_tickets": "IF(multiple_orders > 0, 1, 0)",
        "share_multiple_tickets": "multiple_orders / orders",
    },
)


def get_past_orders(tickets: DataFrame, target_year: int = TARGET_YEAR) -> DataFrame:
    """Return orders before the target season, parsing year, price level and multi-ticket flag."""
    return filter_before_season(tickets, target_year).withColumns(
        {
            "price_level_numeric": to_number("price_level"),
            "is_multiple_ticket": yes_flag("multiple_tickets"),
        }
    )


def build_ticket_facts(tickets: DataFrame, target_year: int = TARGET_YEAR) -> DataFrame:
    """Return one row per past order with the input columns for ``TICKET_MEASURES``."""
    return get_past_orders(tickets, target_year).selectExpr(
        ACCOUNT_ID,
        *TICKET_MEASURES.distinct,
        "1 AS orders",
        "no_seats AS seats",
        "IF(no_seats IS NULL, 0, 1) AS orders_with_seats",
        "is_multiple_ticket AS multiple_orders",
        f"{YEAR} AS year",
        "price_level_numeric AS price",
    )


def summarize_tickets(tickets: DataFrame, target_year: int = TARGET_YEAR) -> DataFrame:
    """Compute ten purchase-history measures for each account with past orders."""
    return TICKET_MEASURES.summarize(
        build_ticket_facts(tickets, target_year), ACCOUNT_ID
    )


def join_orders(accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Left join accounts to their orders, with ``has_ticket`` 0 for accounts that have none."""
    joined = fan_out_join(
        accounts, tickets.withColumn("has_ticket", lit(1)), [ACCOUNT_ID]
    )
    return joined.withColumn("has_ticket", presence_flag("has_ticket"))


def summarize_marketing(
    tickets: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Summarize marketing sources per account, breaking ties for the main source alphabetically."""
    source_counts = (
        filter_before_season(tickets, target_year)
        .groupBy(ACCOUNT_ID, "marketing_source")
        .agg(row_count().alias("orders"), count("marketing_source").alias("sourced"))
    )
    return summarize(
        source_counts,
        ACCOUNT_ID,
        n_orders=F.sum("orders"),
        n_sourced_orders=total("sourced"),
        n_sources=count("marketing_source"),
        main_source=expr("min(struct(-sourced, marketing_source)).marketing_source"),
        main_source_share=safe_ratio(F.max("sourced"), F.sum("orders")),
    )


def summarize_conversion(tickets: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute conversion metrics for yearly cohorts of first-time buyers who had not subscribed."""
    buyers = summarize(
        get_account_years(tickets), ACCOUNT_ID, first_ticket_year=F.min("year")
    )
    prospects = (
        buyers.join(get_first_subscription_years(subscriptions), ACCOUNT_ID, "left")
        .withColumn("wait", expr("first_subscription_year - first_ticket_year"))
        .filter("wait IS NULL OR wait > 0")
    )
    return summarize(
        prospects,
        "first_ticket_year",
        n_prospects=row_count(),
        n_converted=count("wait"),
        conversion_rate=count("wait") / row_count(),
        avg_years_to_convert=avg("wait"),
    )
