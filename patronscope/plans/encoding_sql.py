"""DuckDB reference SQL for the queries in :mod:`patronscope.plans.encoding`."""

from patronscope.plans.fragments_sql import (
    DONATION_DATE,
    value_counts_sql,
    frequency_encode_sql,
    flag,
    coalesce_to_zero,
)

_ACCOUNT_STRING_COLUMNS = (
    "shipping_zip_code billing_zip_code shipping_city billing_city relationship"
).split()
_ACCOUNT_NUMERIC_COLUMNS = (
    "amount_donated_2013 amount_donated_lifetime no_donations_lifetime".split()
)
_TICKET_STRING_COLUMNS = (
    "price_level marketing_source season location multiple_tickets".split()
)
_SUBSCRIPTION_STRING_COLUMNS = (
    "season package location section price_level subscription_tier multiple_subs"
).split()

_FLAG_AND_FILL_EXPRS = [
    *(f"coalesce({name}, 'unknown') AS {name}" for name in _ACCOUNT_STRING_COLUMNS),
    *coalesce_to_zero(_ACCOUNT_NUMERIC_COLUMNS),
    f"{DONATION_DATE} AS first_donated",
    *(
        f"{flag(f'a.{name} IS NOT NULL')} AS has_{name}"
        for name in (
            *_ACCOUNT_STRING_COLUMNS,
            *_ACCOUNT_NUMERIC_COLUMNS,
            "first_donated",
        )
    ),
]
FLAG_AND_FILL_MISSING = (
    f"SELECT account_id, {', '.join(_FLAG_AND_FILL_EXPRS)} FROM accounts a"
)

ENCODED_ZIPCODES = frequency_encode_sql(
    "zipcodes",
    [
        "source_order",
        *coalesce_to_zero(["lat", "lon"]),
        f"{flag('decommisioned')} AS decommisioned",
        *coalesce_to_zero(["taxreturnfiled", "estimatedpopulation", "totalwages"]),
    ],
    ["zipcode", "zipcodetype", "city", "state", "locationtype", "location"],
)

VALUE_FREQUENCIES = f"""
SELECT column_name, value, n_rows, frequency AS share
FROM ({value_counts_sql("tickets", _TICKET_STRING_COLUMNS, value="{}")})
"""

FREQUENCY_ENCODE_TICKETS = frequency_encode_sql(
    "tickets", ["account_id", "no_seats", "set_no"], _TICKET_STRING_COLUMNS
)

SUBSCRIPTION_MAPS = value_counts_sql("subscriptions", _SUBSCRIPTION_STRING_COLUMNS)

ENCODED_SUBSCRIPTIONS = frequency_encode_sql(
    "subscriptions", ["account_id", "no_seats"], _SUBSCRIPTION_STRING_COLUMNS
)
