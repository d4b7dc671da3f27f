"""Per-account subscription aggregates and season-over-season renewal metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, row_number, when

from patronscope.functions.flags import yes_flag
from patronscope.functions.parsing import to_number
from patronscope.operators.aggregate import row_count, summarize, total
from patronscope.operators.measures import Measures
from patronscope.patrons.seasons import (
    TARGET_YEAR,
    YEAR,
    get_account_years,
    filter_before_season,
)
from patronscope.sources.schemas import ACCOUNT_ID

SUBSCRIPTION_MEASURES = Measures(
    sums=["no_seats"],
    maxima=["last_season"],
    distinct=["season"],
    outputs={
        "total_seats": "coalesce(no_seats, 0)",
        "num_seasons": "season",
        "last_season": "last_season",
    },
)

_PROFILE_MEASURES = Measures(
    sums=["subscriptions", "multiples"],
    maxima=["tier"],
    minima=["latest"],
    distinct=["package", "section"],
    outputs={
        "n_subscriptions": "subscriptions",
        "n_packages": "package",
        "n_sections": "section",
        "latest_package": "latest.package",
        "max_tier": "tier",
        "share_multiple_subs": "multiples / subscriptions",
    },
)


def build_subscription_facts(subscriptions: DataFrame) -> DataFrame:
    """Select the input columns for ``SUBSCRIPTION_MEASURES``."""
    return subscriptions.selectExpr(
        ACCOUNT_ID, "no_seats", "season", "season AS last_season"
    )


def summarize_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Compute total seats, season count and max season label per account, across all seasons."""
    return SUBSCRIPTION_MEASURES.summarize(
        build_subscription_facts(subscriptions), ACCOUNT_ID
    )


def get_subscribers_for_year(subscriptions: DataFrame, year: int) -> DataFrame:
    """Return distinct account IDs with a subscription whose season label starts with ``year``."""
    return (
        subscriptions.filter(col("season").startswith(str(year)))
        .select(ACCOUNT_ID)
        .distinct()
    )


def get_first_subscription_years(subscriptions: DataFrame) -> DataFrame:
    """Return ``first_subscription_year`` for each account with a parseable subscription season."""
    years = get_account_years(subscriptions)
    return summarize(years, ACCOUNT_ID, first_subscription_year=F.min("year"))


def profile_subscriptions(
    subscriptions: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Summarize the subscription types each account held before the target season.

    Ties for the latest package go to the first in alphabetical order.
    """
    facts = filter_before_season(subscriptions, target_year).withColumns(
        {
            "subscriptions": lit(1),
            "multiples": yes_flag("multiple_subs"),
            "tier": to_number("subscription_tier"),
            "latest": expr(
                f"IF(package IS NULL OR {YEAR} IS NULL, NULL, struct(-{YEAR} AS age, package))"
            ),
        }
    )
    return _PROFILE_MEASURES.summarize(facts, ACCOUNT_ID)


def compute_streaks(
    subscriptions: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Summarize each account's streaks of consecutive subscription years before the target season.

    ``current_run`` is the length of the streak ending in ``target_year - 1``.
    """
    years = get_account_years(subscriptions).filter(f"year < {target_year}").distinct()
    # Gaps and islands: year minus row number is constant within a streak, so it serves as its ID.
    streak_id = col("year") - row_number().over(
        Window.partitionBy(ACCOUNT_ID).orderBy("year")
    )
    streaks = (
        years.withColumn("run", streak_id)
        .groupBy(ACCOUNT_ID, "run")
        .agg(
            F.min("year").alias("start"),
            F.max("year").alias("end"),
            row_count().alias("length"),
        )
    )
    return summarize(
        streaks,
        ACCOUNT_ID,
        first_year=F.min("start"),
        last_year=F.max("end"),
        n_years=F.sum("length"),
        n_runs=row_count(),
        longest_run=F.max("length"),
        current_run=total(when(col("end") == target_year - 1, col("length"))),
    )


def summarize_renewals(subscriptions: DataFrame) -> DataFrame:
    """Count new, continuing and returning subscribers per season year, and next-year renewals."""
    account_window = Window.partitionBy(ACCOUNT_ID).orderBy("year")
    year_diffs = (
        get_account_years(subscriptions)
        .distinct()
        .select(
            col("year").alias("season_year"),
            (col("year") - lag("year").over(account_window)).alias("since_previous"),
            (lead("year").over(account_window) - col("year")).alias("until_next"),
        )
    )
    return summarize(
        year_diffs,
        "season_year",
        n_subscribers=row_count(),
        n_new=expr("count_if(since_previous IS NULL)"),
        n_continuing=expr("count_if(since_previous = 1)"),
        n_returning=expr("count_if(since_previous > 1)"),
        n_renewed=expr("count_if(until_next = 1)"),
        renewal_rate=expr("count_if(until_next = 1) / count(1)"),
    )
