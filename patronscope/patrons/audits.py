"""Data quality audits that show how cleaning and joins will affect the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, when

from patronscope.functions.parsing import clean_zip, season_start_year, to_number
from patronscope.operators.aggregate import (
    row_count,
    union_tables,
    summarize,
    summarize_columns,
    total,
    value_counts,
)
from patronscope.operators.missing import UNKNOWN
from patronscope.operators.profile import profile_join, profile_duplicates
from patronscope.patrons.accounts import (
    get_labelled_accounts,
    with_subscription_summary,
)
from patronscope.patrons.concerts import CONCERT_KEY
from patronscope.patrons.postal import add_billing_state
from patronscope.patrons.seasons import TARGET_YEAR
from patronscope.sources.schemas import ACCOUNT_ID, LABEL, SOURCE_ORDER
from patronscope.sources.tables import PatronTables

# Leniently parsed columns and their parsers, by table.
_LENIENT_COLUMNS = {
    "accounts": {"shipping_zip_code": clean_zip, "billing_zip_code": clean_zip},
    "zipcodes": {"zipcode": clean_zip},
    "tickets": {"season": season_start_year, "price_level": to_number},
    "subscriptions": {"season": season_start_year},
}
_KEYLESS_TABLES = ("subscriptions", "tickets", "concerts", "zipcodes")


def audit_join_keys(tables: PatronTables) -> DataFrame:
    """Count rows with a null key, no match or multiple matches for each join between inputs."""
    known_zips = tables.zipcodes.select(clean_zip("zipcode").alias("zip"))
    reports = {
        f"{name}_accounts": profile_join(
            getattr(tables, name), tables.accounts, [ACCOUNT_ID]
        )
        for name in ("train", "subscriptions", "tickets")
    }
    reports["tickets_concerts"] = profile_join(
        tables.tickets, tables.concerts, CONCERT_KEY, null_safe=True
    )
    for address_type in ("shipping", "billing"):
        account_zips = tables.accounts.select(
            clean_zip(f"{address_type}_zip_code").alias("zip")
        )
        reports[f"{address_type}_zipcodes"] = profile_join(
            account_zips, known_zips, ["zip"]
        )
    return union_tables(reports, "link")


def audit_duplicates(tables: PatronTables) -> DataFrame:
    """Count duplicate rows in each input without a primary key. Duplicates inflate the features."""
    inputs = tables.by_name()
    reports = {
        name: profile_duplicates(inputs[name].drop(SOURCE_ORDER))
        for name in _KEYLESS_TABLES
    }
    return union_tables(reports, "table_name")


def audit_parsing(tables: PatronTables) -> DataFrame:
    """Return the raw values that lenient parsing silently converts to null, with row counts."""
    reports = {}
    for name, parsers in _LENIENT_COLUMNS.items():
        failures = [
            when(parse(column).isNull(), col(column)).alias(column)
            for column, parse in parsers.items()
        ]
        counts = value_counts(getattr(tables, name).select(failures), list(parsers))
        reports[name] = counts.filter("value IS NOT NULL")
    return union_tables(reports, "table_name")


def audit_leakage(tables: PatronTables, target_year: int = TARGET_YEAR) -> DataFrame:
    """Count accounts with rows from the target season or later, per table and label."""
    reports = {}
    for name in ("subscriptions", "tickets"):
        per_account = summarize(
            getattr(tables, name),
            ACCOUNT_ID,
            all_rows=row_count(),
            leaking=count_if(season_start_year("season") >= target_year),
        )
        reports[name] = summarize(
            tables.train.join(per_account, ACCOUNT_ID, "left"),
            LABEL,
            n_accounts=row_count(),
            n_leaking_accounts=expr("count_if(leaking > 0)"),
            n_only_leaking=expr("count_if(leaking = all_rows)"),
            n_leaking_rows=total("leaking"),
            leaking_share=expr("count_if(leaking > 0) / count(1)"),
        )
    return union_tables(reports, "table_name")


def compare_label_rates(tables: PatronTables) -> DataFrame:
    """Return the subscription rate by relationship, billing state and last subscribed season."""
    attributes = ["relationship", "billing_state", "last_season"]
    accounts = with_subscription_summary(get_labelled_accounts(tables), tables)
    accounts = add_billing_state(accounts, tables.zipcodes).fillna(UNKNOWN, attributes)
    measures = {
        "n_accounts": row_count(),
        "n_positive": F.sum(LABEL),
        "label_rate": avg(LABEL),
    }
    rates = summarize_columns(accounts, attributes, measures, by=["value"])
    return rates.withColumnRenamed("column_name", "attribute")
