"""DuckDB SQL equivalents of the queries in :mod:`patronscope.plans.steps`."""

from patronscope.plans.features_sql import ZIP_DIMENSION, ZIP_ENRICHMENT
from patronscope.plans.fragments_sql import (
    DONATION_DATE,
    flag,
    number,
    history_subquery,
    safe_divide,
    null_safe_equals,
    year,
    coalesce_to_zero,
    zip_code,
)
from patronscope.sources.schemas import FEED_SCHEMAS

_DONATION_COLUMNS = [
    "amount_donated_2013",
    "amount_donated_lifetime",
    "no_donations_lifetime",
]

ORDER_KEYS = "SELECT account_id, season, set_no, location FROM tickets"

DONATION_RECORDS = (
    f"SELECT account_id, {', '.join(_DONATION_COLUMNS)}, first_donated FROM accounts"
)

DONOR_COLUMNS = f"""
SELECT account_id AS donor_id,
       {", ".join(f"{name} AS donor_{name}" for name in [*_DONATION_COLUMNS, "first_donated"])}
FROM accounts
"""

BILLING_PLACES = f"SELECT account_id, COLUMNS('^billing_') FROM ({ZIP_ENRICHMENT})"

NUMERIC_ATTRIBUTES = f"SELECT account_id, {', '.join(_DONATION_COLUMNS)} FROM accounts"

IDENTIFIED_SUBSCRIPTIONS = "SELECT * FROM subscriptions WHERE account_id IS NOT NULL"

PAST_SUBSCRIPTIONS = f"SELECT * EXCLUDE (y), y AS season_start_year FROM {history_subquery('subscriptions')}"

LABELLED_DONATIONS = f"""
SELECT account_id, label, {", ".join(_DONATION_COLUMNS)} FROM train JOIN accounts USING (account_id)
"""

SUBSCRIPTION_PRESENCE = f"""
SELECT *, {flag("no_seats IS NOT NULL")} AS has_no_seats,
       {flag("section IS NOT NULL")} AS has_section
FROM subscriptions
"""

ZERO_FILLED_DONATIONS = f"""
SELECT account_id, {", ".join(coalesce_to_zero(_DONATION_COLUMNS))}, first_donated FROM accounts
"""

DONATION_DATE_CATEGORIES = f"""
SELECT account_id, {", ".join(_DONATION_COLUMNS)}, {DONATION_DATE} AS first_donated FROM accounts
"""

_FILL_EXPRS = (
    f"coalesce({name}, {0 if dtype == 'double' else repr('unknown')}) AS {name}"
    for name, dtype in FEED_SCHEMAS["subscriptions"].items()
)
FILLED_SUBSCRIPTIONS = (
    f"SELECT {', '.join(_FILL_EXPRS)} FROM ({IDENTIFIED_SUBSCRIPTIONS})"
)

HOME_CITIES = (
    "SELECT account_id, coalesce(shipping_city, billing_city) AS city FROM accounts"
)

BILLING_CODES = f"""
SELECT account_id, billing_zip_code, {zip_code("billing_zip_code")} AS billing_zip_clean
FROM accounts
"""

ORDER_YEARS = f"SELECT account_id, season, {year()} AS season_start_year FROM tickets"

SUBSCRIPTION_PRICES = f"""
SELECT account_id, price_level, {number("price_level")} AS price_level_numeric FROM subscriptions
"""

MULTIPLE_SUBSCRIPTIONS = f"""
SELECT account_id, multiple_subs, {flag("lower(multiple_subs) = 'yes'")} AS is_multiple
FROM subscriptions
"""

MATCHING_CITIES = f"""
SELECT account_id, {flag("shipping_city = billing_city")} AS same_city FROM accounts
"""

AVERAGE_GIFTS = f"""
SELECT account_id, {safe_divide("amount_donated_lifetime", "no_donations_lifetime")} AS avg_gift
FROM accounts
"""

REPEAT_DONORS = f"""
SELECT account_id, {flag("no_donations_lifetime > 1")} AS gave_again FROM accounts
"""

RETIRED_BILLING_CODES = f"""
SELECT a.*, {flag("decommisioned")} AS decommisioned
FROM ({BILLING_CODES}) a LEFT JOIN ({ZIP_DIMENSION}) ON zipcode = billing_zip_clean
"""

LABELLED_ATTRIBUTES = "SELECT * FROM train LEFT JOIN accounts USING (account_id)"

ORDER_COUNTS = """
SELECT account_id, count(*) AS n_orders FROM tickets WHERE account_id IS NOT NULL GROUP BY 1
"""

LABELLED_ORDER_COUNTS = (
    f"SELECT * FROM train LEFT JOIN ({ORDER_COUNTS}) USING (account_id)"
)

ACCOUNT_STATES = f"""
SELECT a.*, shipping.state AS shipping_state, billing.state AS billing_state
FROM (SELECT account_id, {zip_code("shipping_zip_code")} AS shipping_zip,
             {zip_code("billing_zip_code")} AS billing_zip FROM accounts) a
LEFT JOIN ({ZIP_DIMENSION}) shipping ON shipping.zipcode = shipping_zip
LEFT JOIN ({ZIP_DIMENSION}) billing ON billing.zipcode = billing_zip
"""

ORDER_CONCERT_NAMES = f"""
SELECT t.*, concert_name FROM ({ORDER_KEYS}) t LEFT JOIN concerts c ON {null_safe_equals("t", "c")}
"""

SEATS_BY_VENUE = """
SELECT location, coalesce(sum(no_seats), 0) AS n_seats
FROM tickets WHERE location IS NOT NULL GROUP BY 1
"""

PARTY_SIZE_BY_SEASON = """
SELECT season, avg(no_seats) AS avg_seats FROM tickets WHERE season IS NOT NULL GROUP BY 1
"""

PACKAGE_EXTREMES = """
SELECT package, max(no_seats) AS max_seats, max(season) AS last_season
FROM subscriptions WHERE package IS NOT NULL GROUP BY 1
"""

BUYERS_BY_VENUE = """
SELECT location, count(DISTINCT account_id) AS n_buyers
FROM tickets WHERE location IS NOT NULL GROUP BY 1
"""

MULTIPLE_SUBSCRIPTION_RATES = f"""
SELECT account_id, max(is_multiple) AS any_multiple, avg(is_multiple) AS share_multiple,
       sum(is_multiple)::BIGINT AS n_multiple
FROM ({MULTIPLE_SUBSCRIPTIONS}) WHERE account_id IS NOT NULL GROUP BY 1
"""

SEAT_WEIGHTED_PRICES = f"""
SELECT account_id,
       coalesce(sum(price * no_seats) FILTER (no_seats > 0)
                / sum(no_seats) FILTER (no_seats > 0 AND price IS NOT NULL), 0) AS avg_price
FROM (SELECT *, {number("price_level")} AS price FROM tickets)
WHERE account_id IS NOT NULL GROUP BY 1
"""

FIRST_SUBSCRIPTIONS = f"""
SELECT * FROM (SELECT account_id, season, package, {year()} AS season_start_year
               FROM ({IDENTIFIED_SUBSCRIPTIONS}))
WHERE season_start_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id
                           ORDER BY season_start_year, season, package NULLS LAST) = 1
"""
