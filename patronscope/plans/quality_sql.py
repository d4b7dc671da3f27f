"""DuckDB SQL for the queries of :mod:`patronscope.plans.quality`."""

from patronscope.plans import features_sql as features
from patronscope.plans.fragments_sql import number, null_safe_equals, year, zip_code
from patronscope.sources.schemas import FEED_SCHEMAS, TABLE_SCHEMAS


def _null_counts_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {position} AS position, count(*) AS n_rows,
                   {len(TABLE_SCHEMAS[table])} AS n_columns,
                   count(*) FILTER ({name} IS NULL {f"OR isnan({name})" * (dtype == "double")})
                       AS n_missing
            FROM {table}"""
        for position, (name, dtype) in enumerate(TABLE_SCHEMAS[table].items(), start=1)
    )


TICKET_GAPS = _null_counts_sql("tickets")

NULL_REPORT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({_null_counts_sql(table)})"
    for table in FEED_SCHEMAS
)

TICKET_SHAPE = f"""
SELECT count(*) AS n_rows, 8 AS n_columns, '{",".join(TABLE_SCHEMAS["tickets"])}' AS column_names
FROM tickets
"""

_STAGES = {
    "account_base": features.ACCOUNT_BASE,
    "clean_accounts": features.CLEAN_ACCOUNTS,
    "zip_enrichment": features.ZIP_ENRICHMENT,
    "with_tickets": f"""SELECT * FROM ({features.ZIP_ENRICHMENT})
                        JOIN ({features.TICKET_FEATURES}) USING (account_id)""",
    "with_concerts": features.UNENCODED_FEATURES,
    "model_ready_features": features.MODEL_READY_FEATURES,
}

STAGE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, column_name, n_rows, (count(*) OVER ())::INT AS n_columns,
               n_rows - n_present AS n_missing
        FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({query}))
        UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))"""
    for stage, query in _STAGES.items()
)


def _preview_sql(query: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY account_id))::INT AS position, *
               FROM ({query}) ORDER BY account_id LIMIT 5"""


ACCOUNT_PREVIEW = _preview_sql(
    "SELECT * FROM train LEFT JOIN accounts USING (account_id)"
)
SUBSCRIBER_PREVIEW = _preview_sql(features.SUBSCRIPTION_SUMMARY)

_KNOWN_ZIP_CODES = f"(SELECT {zip_code('zipcode')} AS zip FROM zipcodes)"
# Join name -> (left table, right table, join condition, null check on the left join key).
_AUDITED_JOINS = {
    **{
        f"{table}_accounts": (
            table,
            "accounts",
            "l.account_id = r.account_id",
            "account_id IS NULL",
        )
        for table in ("train", "subscriptions", "tickets")
    },
    "tickets_concerts": (
        "tickets",
        "concerts",
        null_safe_equals("l", "r"),
        "season IS NULL OR set_no IS NULL OR location IS NULL",
    ),
    **{
        f"{address_type}_zipcodes": (
            f"(SELECT {zip_code(f'{address_type}_zip_code')} AS zip FROM accounts)",
            _KNOWN_ZIP_CODES,
            "l.zip = r.zip",
            "zip IS NULL",
        )
        for address_type in features.ROLES
    },
}

JOIN_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{join_name}' AS link, count(*) AS n_rows, count(*) FILTER ({key_is_null}) AS n_null_key,
               count(*) FILTER (matches = 0) AS n_unmatched,
               count(*) FILTER (matches > 1) AS n_multiple,
               coalesce(sum(greatest(matches, 1)), 0)::BIGINT AS n_merged_rows
        FROM (SELECT *, (SELECT count(*) FROM {right} r WHERE {join_condition}) AS matches FROM {left} l)"""
    for join_name, (left, right, join_condition, key_is_null) in _AUDITED_JOINS.items()
)

REPEATED_ROW_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows,
               count(*) AS n_distinct, count(*) FILTER (copies > 1) AS n_repeated,
               coalesce(max(copies), 0) AS max_copies
        FROM (SELECT count(*) AS copies FROM {table} GROUP BY {", ".join(FEED_SCHEMAS[table])})"""
    for table in ("subscriptions", "tickets", "concerts", "zipcodes")
)

UNPARSED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS value, count(*) AS n_rows
        FROM {table} WHERE {name} IS NOT NULL AND {parser(name)} IS NULL GROUP BY {name}"""
    for table, name, parser in (
        ("accounts", "shipping_zip_code", zip_code),
        ("accounts", "billing_zip_code", zip_code),
        ("zipcodes", "zipcode", zip_code),
        ("tickets", "season", year),
        ("subscriptions", "season", year),
        ("tickets", "price_level", number),
    )
)

LABEL_LEAKAGE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, label, count(*) AS n_accounts,
               count(*) FILTER (leaking > 0) AS n_leaking_accounts,
               count(*) FILTER (leaking > 0 AND others = 0) AS n_only_leaking,
               sum(leaking)::BIGINT AS n_leaking_rows,
               n_leaking_accounts / n_accounts AS leaking_share
        FROM (SELECT label, count(*) FILTER (leaks) AS leaking,
                     count(*) FILTER (NOT leaks) AS others
              FROM train
              LEFT JOIN (SELECT account_id, coalesce({year()} >= 2014, false) AS leaks FROM {table})
                  USING (account_id)
              GROUP BY account_id, label)
        GROUP BY label""" for table in ("subscriptions", "tickets")
)

LABEL_RATE_BY_CATEGORY = f"""
WITH described AS (
    SELECT label, relationship, last_season, state AS billing_state
    FROM ({features.ACCOUNT_BASE})
    LEFT JOIN ({features.ZIP_DIMENSION}) ON zipcode = {zip_code("billing_zip_code")})
SELECT attribute, coalesce(category, 'unknown') AS value, count(*) AS n_accounts,
       count(*) FILTER (label = 1) AS n_positive, n_positive / n_accounts AS label_rate
FROM described
UNPIVOT INCLUDE NULLS (category FOR attribute IN (relationship, last_season, billing_state))
GROUP BY 1, 2
"""

FEATURE_SUMMARY = f"""
SELECT feature, count(*) FILTER (x = 0) AS n_zero, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 0 END AS std_dev,
       CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END
           AS label_correlation
FROM (SELECT label, unnest({features.FEATURE_COLUMNS}) AS feature, unnest(features) AS x
      FROM ({features.FEATURE_MATRIX}))
GROUP BY feature
"""

_VECTOR = f"[{', '.join(features.FEATURE_COLUMNS)}]::DOUBLE[]"

FEATURE_DRIFT = f"""
WITH vectors AS (
    SELECT true AS training, {_VECTOR} AS features FROM ({features.MODEL_READY_FEATURES})
    UNION ALL SELECT false, {_VECTOR} FROM ({features.SCORING_FEATURES}))
SELECT feature,
       avg(x) FILTER (training) AS mean_before, avg(x) FILTER (NOT training) AS mean_after,
       avg((x = 0)::INT) FILTER (training) AS zero_share_before,
       avg((x = 0)::INT) FILTER (NOT training) AS zero_share_after,
       CASE WHEN count(DISTINCT x) FILTER (training) > 1
            THEN (mean_after - mean_before) / stddev_pop(x) FILTER (training) END AS shift
FROM (SELECT training, unnest({features.FEATURE_COLUMNS}) AS feature, unnest(features) AS x
      FROM vectors)
GROUP BY feature
"""
