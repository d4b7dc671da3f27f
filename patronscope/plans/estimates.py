"""Fast approximate queries for profiling the inputs before running an exact job."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators import sketches
from patronscope.operators.aggregate import row_count, union_tables, summarize
from patronscope.operators.columns import NUMERIC, TEXT, find_columns
from patronscope.patrons.seasons import YEAR, with_season_year
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.tables import read_table

_PERCENTS = (1, 25, 50, 75, 90, 99)
_HEAVY_ACCOUNT_SHARE = 0.0015
_FREQUENCY_ERROR = 0.0005


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate string column cardinalities in the growing input tables, to size frequency maps."""
    estimates = {}
    for table_name in ("accounts", "subscriptions", "tickets"):
        df = read_table(spark, data_dir, table_name)
        estimates[table_name] = sketches.estimate_cardinalities(
            df, find_columns(df, types=TEXT)
        )
    return union_tables(estimates, "table_name")


def approx_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket buyers by season year and venue, with deduplicated totals."""
    orders = with_season_year(
        _read_orders_with_account_id(spark, data_dir)
    ).withColumnRenamed(YEAR, "season_year")
    grouping_sets = {
        "year_location": ["season_year", "location"],
        "year": ["season_year"],
        "location": ["location"],
        "all": [],
    }
    buyer_counts = sketches.estimate_distinct_by_level(
        orders, ACCOUNT_ID, grouping_sets
    )
    return buyer_counts.withColumnsRenamed(
        {"n_rows": "n_orders", "approx_distinct": "approx_buyers"}
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the heavy-tailed donation and purchase measures."""
    tickets = read_table(spark, data_dir, "tickets")
    accounts = read_table(spark, data_dir, "accounts")
    order_counts = summarize(tickets, ACCOUNT_ID, orders_per_account=row_count())
    return (
        sketches.estimate_percentiles(
            accounts, find_columns(accounts, types=NUMERIC), _PERCENTS
        )
        .unionByName(sketches.estimate_percentiles(tickets, ["no_seats"], _PERCENTS))
        .unionByName(
            sketches.estimate_percentiles(
                order_counts, ["orders_per_account"], _PERCENTS
            )
        )
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (house and agency accounts) with at least 0.15% of orders with an ID."""
    orders = _read_orders_with_account_id(spark, data_dir)
    heavy_hitters = sketches.find_frequent_values(
        orders, [ACCOUNT_ID], _HEAVY_ACCOUNT_SHARE
    )
    return heavy_hitters.selectExpr(
        f"value AS {ACCOUNT_ID}", "n_rows AS approx_orders", "n_total"
    )


def approx_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode raw postal codes and cities to within 0.0005 using bounded-size maps."""
    columns = ["shipping_zip_code", "billing_zip_code", "shipping_city", "billing_city"]
    addresses = read_table(spark, data_dir, "accounts").select(ACCOUNT_ID, *columns)
    return sketches.fit_bounded_maps(addresses, columns, _FREQUENCY_ERROR).encode(
        addresses
    )


def _read_orders_with_account_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets").filter(f"{ACCOUNT_ID} IS NOT NULL")
