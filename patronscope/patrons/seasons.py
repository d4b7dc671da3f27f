"""Helpers for parsing season labels such as ``2013-2014`` and filtering by their start year."""

from pyspark.sql import DataFrame

from patronscope.functions.parsing import season_start_year
from patronscope.sources.store import Store

# Start year of the season for which subscriptions are predicted.
TARGET_YEAR = 2014
YEAR = "season_start_year"
TARGET_YEAR_PROPERTY = "target_year"


def resolve_target_year(store: Store, requested_year: int | None = None) -> int:
    """Return the store's target year. A new store persists it with its first commit.

    Histories with different cutoffs must not be mixed, so requesting a different year raises
    ``ValueError``.
    """
    year = store.properties.setdefault(
        TARGET_YEAR_PROPERTY, requested_year or TARGET_YEAR
    )
    if requested_year not in (None, year):
        raise ValueError(
            f"{store.folder} was built for the target year {year}, not {requested_year}"
        )
    return year


def with_season_year(df: DataFrame) -> DataFrame:
    """Add ``season_start_year``, which is null if the season cannot be parsed."""
    return df.withColumn(YEAR, season_start_year("season"))


def filter_before_season(df: DataFrame, target_year: int = TARGET_YEAR) -> DataFrame:
    """Add the season start year and keep rows where it is null or before ``target_year``."""
    # Labels that sort before the target year cannot start with a later one, so most skip parsing.
    is_past = f"season < '{target_year:04d}' OR coalesce({YEAR} < {target_year}, true)"
    return with_season_year(df).filter(is_past)


def get_account_years(df: DataFrame) -> DataFrame:
    """Select ``account_id`` and the season start ``year``, dropping rows where either is null."""
    return df.select("account_id", season_start_year("season").alias("year")).dropna()
