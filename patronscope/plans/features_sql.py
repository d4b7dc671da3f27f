"""DuckDB reference SQL for the queries in :mod:`patronscope.plans.features`."""

from patronscope.plans.fragments_sql import (
    DONATION_DATE,
    value_counts_sql,
    frequency_encode_sql,
    flag,
    number,
    history_subquery,
    null_safe_equals,
    coalesce_to_zero,
    zip_code,
)

ROLES = ("shipping", "billing")
_PLACE_ATTRIBUTES = (
    "zipcodetype city state locationtype lat lon location decommisioned "
    "taxreturnfiled estimatedpopulation totalwages"
).split()
_PLACE_NUMERIC_COLUMNS = "lat lon taxreturnfiled estimatedpopulation totalwages".split()

TICKET_COLUMNS = (
    "total_ticket_orders total_seats_ticket avg_seats_per_order ticket_season_count "
    "locations_visited sets_attended last_ticket_season max_price_level any_multiple_tickets "
    "share_multiple_tickets"
).split()
CONCERT_COLUMNS = (
    "known_concert_orders unique_concert_names unique_performers unique_programs "
    "share_known_concerts has_concert_metadata"
).split()
_ACCOUNT_NUMERIC_COLUMNS = (
    "amount_donated_2013 amount_donated_lifetime no_donations_lifetime total_seats num_seasons "
    "has_shipping_zip has_billing_zip shipping_matches_billing has_subscription_history has_donated"
).split()
_ACCOUNT_CATEGORICAL_COLUMNS = (
    "first_donated last_season shipping_zip_clean billing_zip_clean primary_zip"
).split()
_NUMERIC_COLUMNS = [
    *_ACCOUNT_NUMERIC_COLUMNS,
    *(f"{role}_{name}" for role in ROLES for name in _PLACE_NUMERIC_COLUMNS),
    *(f"has_{role}_zip_info" for role in ROLES),
    *TICKET_COLUMNS,
    "has_ticket_history",
    *CONCERT_COLUMNS,
]
_CATEGORICAL_COLUMNS = [
    *_ACCOUNT_CATEGORICAL_COLUMNS,
    *(
        f"{role}_{name}"
        for role in ROLES
        for name in _PLACE_ATTRIBUTES
        if name not in _PLACE_NUMERIC_COLUMNS
    ),
]
FEATURE_COLUMNS = [
    *_NUMERIC_COLUMNS,
    *(f"{name}_freq" for name in _CATEGORICAL_COLUMNS),
]

SUBSCRIPTION_SUMMARY = """
SELECT account_id, coalesce(sum(no_seats), 0) AS total_seats,
       count(DISTINCT season) AS num_seasons, max(season) AS last_season
FROM subscriptions WHERE account_id IS NOT NULL GROUP BY account_id
"""

ZIP_DIMENSION = f"""
SELECT code AS zipcode, source_order, {", ".join(_PLACE_ATTRIBUTES)}
FROM (SELECT *, {zip_code("zipcode")} AS code FROM zipcodes) WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY source_order) = 1
"""

TICKET_SUMMARY = f"""
SELECT account_id, count(*) AS total_ticket_orders,
       coalesce(sum(no_seats), 0) AS total_seats_ticket,
       coalesce(avg(no_seats), 0) AS avg_seats_per_order,
       count(DISTINCT season) AS ticket_season_count,
       count(DISTINCT location) AS locations_visited, count(DISTINCT set_no) AS sets_attended,
       coalesce(max(y), 0) AS last_ticket_season,
       coalesce(max({number("price_level")}), 0) AS max_price_level,
       max({flag("lower(multiple_tickets) = 'yes'")}) AS any_multiple_tickets,
       avg({flag("lower(multiple_tickets) = 'yes'")}) AS share_multiple_tickets
FROM {history_subquery("tickets")} WHERE account_id IS NOT NULL GROUP BY account_id
"""

CONCERT_SUMMARY = f"""
SELECT account_id, count(concert_name) AS known_concert_orders,
       count(DISTINCT concert_name) AS unique_concert_names,
       count(DISTINCT who) AS unique_performers, count(DISTINCT what) AS unique_programs,
       count(concert_name) / count(*) AS share_known_concerts,
       {flag("count(concert_name) > 0")} AS has_concert_metadata
FROM {history_subquery("tickets")} t LEFT JOIN concerts c ON {null_safe_equals("t", "c")}
WHERE account_id IS NOT NULL GROUP BY account_id
"""

_UNLABELLED = (
    "(SELECT account_id, 0 AS label FROM accounts ANTI JOIN train USING (account_id))"
)


def _base(spine: str) -> str:
    return f"""SELECT * FROM {spine} LEFT JOIN accounts USING (account_id)
               LEFT JOIN ({SUBSCRIPTION_SUMMARY}) USING (account_id)"""


def _clean_accounts_sql(spine: str) -> str:
    return f"""
    SELECT account_id, label, amount_donated_2013, amount_donated_lifetime, no_donations_lifetime,
           {DONATION_DATE} AS first_donated, coalesce(total_seats, 0) AS total_seats,
           coalesce(num_seasons, 0) AS num_seasons, coalesce(last_season, '0') AS last_season,
           {zip_code("shipping_zip_code")} AS shipping_zip_clean,
           {zip_code("billing_zip_code")} AS billing_zip_clean,
           coalesce(shipping_zip_clean, billing_zip_clean) AS primary_zip,
           {flag("shipping_zip_clean IS NOT NULL")} AS has_shipping_zip,
           {flag("billing_zip_clean IS NOT NULL")} AS has_billing_zip,
           {flag("shipping_zip_clean = billing_zip_clean")} AS shipping_matches_billing,
           {flag("base.total_seats IS NOT NULL")} AS has_subscription_history,
           {flag("base.first_donated IS NOT NULL")} AS has_donated
    FROM ({_base(spine)}) base"""


def _zip_enrichment_sql(spine: str) -> str:
    attribute_exprs = (
        (
            f"coalesce({role}.{name}, 0) AS {role}_{name}"
            if name in _PLACE_NUMERIC_COLUMNS
            else f"coalesce({role}.{name}::VARCHAR, 'unknown') AS {role}_{name}"
        )
        for role in ROLES
        for name in _PLACE_ATTRIBUTES
    )
    return f"""
    SELECT a.* REPLACE (coalesce(shipping_zip_clean, 'unknown') AS shipping_zip_clean,
                        coalesce(billing_zip_clean, 'unknown') AS billing_zip_clean),
           {", ".join(attribute_exprs)},
           {flag("shipping.zipcodetype IS NOT NULL")} AS has_shipping_zip_info,
           {flag("billing.zipcodetype IS NOT NULL")} AS has_billing_zip_info
    FROM ({_clean_accounts_sql(spine)}) a
    LEFT JOIN ({ZIP_DIMENSION}) shipping ON shipping.zipcode = a.shipping_zip_clean
    LEFT JOIN ({ZIP_DIMENSION}) billing ON billing.zipcode = a.billing_zip_clean"""


def _ticket_features_sql(spine: str) -> str:
    return f"""SELECT account_id, {", ".join(coalesce_to_zero(TICKET_COLUMNS))},
                      {flag("summary.total_ticket_orders IS NOT NULL")} AS has_ticket_history
               FROM {spine} LEFT JOIN ({TICKET_SUMMARY}) summary USING (account_id)"""


def _concert_features_sql(spine: str) -> str:
    return f"""SELECT account_id, {", ".join(coalesce_to_zero(CONCERT_COLUMNS))}
               FROM {spine} LEFT JOIN ({CONCERT_SUMMARY}) USING (account_id)"""


def _complete(spine: str) -> str:
    return f"""SELECT * FROM ({_zip_enrichment_sql(spine)})
               JOIN ({_ticket_features_sql(spine)}) USING (account_id)
               JOIN ({_concert_features_sql(spine)}) USING (account_id)"""


ACCOUNT_BASE = _base("train")
CLEAN_ACCOUNTS = _clean_accounts_sql("train")
ZIP_ENRICHMENT = _zip_enrichment_sql("train")
TICKET_FEATURES = _ticket_features_sql("train")
CONCERT_FEATURES = _concert_features_sql("train")
UNENCODED_FEATURES = _complete("train")

ACCOUNT_HISTORIES = f"""
SELECT * EXCLUDE (shipping_zip_clean, billing_zip_clean, primary_zip, has_shipping_zip,
                  has_billing_zip, shipping_matches_billing)
FROM ({CLEAN_ACCOUNTS})
"""

ENCODED_ACCOUNTS = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_ACCOUNTS})
{frequency_encode_sql("cleaned", ["account_id", "label", *coalesce_to_zero(_ACCOUNT_NUMERIC_COLUMNS)], _ACCOUNT_CATEGORICAL_COLUMNS)}
"""

MODEL_READY_FEATURES = f"""
WITH complete AS MATERIALIZED ({UNENCODED_FEATURES})
{frequency_encode_sql("complete", ["account_id", "label", *coalesce_to_zero(_NUMERIC_COLUMNS)], _CATEGORICAL_COLUMNS)}
"""

LEAK_FREE_FEATURES = f"""
WITH earlier AS {history_subquery("subscriptions")}
FROM (WITH subscriptions AS (FROM earlier) FROM ({MODEL_READY_FEATURES}))
"""

FEATURE_MATRIX = f"""
SELECT account_id, label, [{", ".join(FEATURE_COLUMNS)}]::DOUBLE[] AS features
FROM ({MODEL_READY_FEATURES})
"""

FREQUENCY_MAPS = f"""
WITH located AS MATERIALIZED ({ZIP_ENRICHMENT}) {value_counts_sql("located", _CATEGORICAL_COLUMNS)}
"""

UNLABELLED_FEATURES = f"""
WITH complete AS MATERIALIZED ({_complete(_UNLABELLED)})
{frequency_encode_sql("complete", ["account_id", *coalesce_to_zero(_NUMERIC_COLUMNS)], _CATEGORICAL_COLUMNS)}
"""

SCORING_FEATURES = f"""
WITH complete AS MATERIALIZED ({_complete(_UNLABELLED)}), located AS MATERIALIZED ({ZIP_ENRICHMENT})
{frequency_encode_sql("complete", ["account_id", *coalesce_to_zero(_NUMERIC_COLUMNS)], _CATEGORICAL_COLUMNS, fitted_on="located")}
"""

ACCOUNT_PLACES = f"""
SELECT account_id, primary_zip, shipping_matches_billing, shipping_state, billing_state,
       shipping_totalwages, billing_totalwages, has_shipping_zip_info, has_billing_zip_info
FROM ({_zip_enrichment_sql("(SELECT account_id, 0 AS label FROM accounts)")})
"""
