"""Postal code cleaning and account enrichment from the postal code lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from patronscope.functions.flags import (
    first_non_null,
    match_flag,
    presence_flag,
    safe_ratio,
)
from patronscope.functions.parsing import clean_zip
from patronscope.operators.aggregate import keep_first, row_count, summarize
from patronscope.operators.columns import BOOLEAN, find_columns, select_columns
from patronscope.operators.joins import lookup_join, role_lookup_join
from patronscope.operators.missing import (
    UNKNOWN,
    drop_missing,
    fill_by_type,
    fill_sentinel,
)
from patronscope.patrons.seasons import TARGET_YEAR
from patronscope.patrons.subscriptions import get_subscribers_for_year
from patronscope.sources.schemas import ACCOUNT_ID, SOURCE_ORDER
from patronscope.workspace import materialize

# Maps the column prefix of each account address to its cleaned postal code column.
_ADDRESS_ROLES = {"shipping_": "shipping_zip_clean", "billing_": "billing_zip_clean"}


def clean_zip_codes(accounts: DataFrame) -> DataFrame:
    """Add cleaned postal codes, ``primary_zip`` (shipping preferred), presence and match flags."""
    shipping_col, billing_col = _ADDRESS_ROLES.values()
    cleaned = accounts.withColumns(
        {
            shipping_col: clean_zip("shipping_zip_code"),
            billing_col: clean_zip("billing_zip_code"),
        }
    )
    return cleaned.withColumns(
        {
            "primary_zip": first_non_null(shipping_col, billing_col),
            "has_shipping_zip": presence_flag(shipping_col),
            "has_billing_zip": presence_flag(billing_col),
            "shipping_matches_billing": match_flag(shipping_col, billing_col),
        }
    )


def build_place_lookup(zipcodes: DataFrame) -> DataFrame:
    """Deduplicate on cleaned postal code, keeping the first row by ``source_order``, nulls intact."""
    cleaned = drop_missing(
        zipcodes.withColumn("zipcode", clean_zip("zipcode")), ["zipcode"]
    )
    places = keep_first(cleaned, ["zipcode"], [SOURCE_ORDER])
    return select_columns(
        places, ["zipcode", *find_columns(places, exclude=["zipcode"])]
    )


def add_places(accounts: DataFrame, places: DataFrame) -> DataFrame:
    """Join ``places`` on the cleaned shipping and billing postal codes and fill missing values.

    ``has_*_zip_info`` indicates whether the postal code type is known. Booleans are cast to
    strings so that an unmatched lookup becomes a third category alongside true and false.
    """
    joined = role_lookup_join(
        accounts, places.drop(SOURCE_ORDER), "zipcode", _ADDRESS_ROLES
    )
    flagged = joined.withColumns(
        {
            f"has_{prefix}zip_info": presence_flag(f"{prefix}zipcodetype")
            for prefix in _ADDRESS_ROLES
        }
    )
    prefixes = tuple(_ADDRESS_ROLES)
    filled = fill_sentinel(
        flagged, find_columns(flagged, prefix=prefixes, types=BOOLEAN), UNKNOWN
    )
    return fill_by_type(filled, find_columns(filled, prefix=prefixes))


def add_billing_state(accounts: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Add ``billing_state`` from the billing postal code, defaulting to ``unknown``."""
    states = build_place_lookup(zipcodes).selectExpr(
        "zipcode AS billing_zip", "state AS billing_state"
    )
    with_zip = accounts.withColumn("billing_zip", clean_zip("billing_zip_code"))
    with_state = lookup_join(with_zip, states, ["billing_zip"]).drop("billing_zip")
    return with_state.fillna(UNKNOWN, "billing_state")


def build_neighbourhood_features(
    accounts: DataFrame,
    subscriptions: DataFrame,
    zipcodes: DataFrame,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Compute neighbour count, subscriber share, patron density and wages for each account's area.

    Each account's contribution is subtracted from its postal area's totals. This avoids a
    self-join and keeps the account's own subscription from leaking into its features.
    """
    subscribers = get_subscribers_for_year(subscriptions, target_year - 1).withColumn(
        "subscribed", lit(1)
    )
    residents = materialize(
        clean_zip_codes(accounts)
        .join(subscribers, ACCOUNT_ID, "left")
        .select(
            ACCOUNT_ID, "primary_zip", presence_flag("subscribed").alias("subscribed")
        ),
        "residents",
    )
    zip_totals = summarize(
        residents, "primary_zip", patrons=row_count(), subscribers=F.sum("subscribed")
    )
    demographics = build_place_lookup(zipcodes).select(
        col("zipcode").alias("primary_zip"),
        "estimatedpopulation",
        safe_ratio("totalwages", "taxreturnfiled").alias("wages_per_return"),
    )
    enriched = lookup_join(
        residents, zip_totals.join(demographics, "primary_zip", "left"), ["primary_zip"]
    )
    neighbour_count = expr("coalesce(patrons - 1, 0)")
    return enriched.select(
        ACCOUNT_ID,
        "primary_zip",
        neighbour_count.alias("n_neighbours"),
        safe_ratio(expr("subscribers - subscribed"), neighbour_count).alias(
            "neighbour_subscriber_share"
        ),
        safe_ratio("patrons", "estimatedpopulation").alias("patrons_per_resident"),
        expr("coalesce(wages_per_return, 0) AS wages_per_return"),
    )
