"""CSV ingestion, validation, loading and export queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronscope.jobs.loading import (
    load_ticket_files,
    merge_account_files,
    merge_ticket_files,
    init_account_table,
    init_ticket_summary,
    validate_files,
)
from patronscope.operators.aggregate import union_tables
from patronscope.operators.joins import compare_versions
from patronscope.sources.csv_files import write_csv
from patronscope.sources.deliveries import infer_feed_types, read_feed
from patronscope.sources.records import select_accepted
from patronscope.sources.schemas import ACCOUNT_ID, DELIVERY_TABLES, FEED_SCHEMAS
from patronscope.sources.store import Store
from patronscope.sources.tables import read_deliveries, read_table
from patronscope.workspace import run_concurrently, create_scratch_dir


def account_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accepted records from the Latin-1 account files using the declared schema."""
    records = read_feed(read_table(spark, data_dir, "export_files"), "accounts")
    return select_accepted(records).drop("exported_at")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each feed."""
    return infer_feed_types(read_deliveries(spark, data_dir))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's rejected and short records, parse failures and any earlier duplicate."""

    def validate(table: str) -> DataFrame:
        return validate_files(
            read_table(spark, data_dir, table), Store.scratch(spark, table)
        )

    reports = run_concurrently(
        spark, *(partial(validate, table) for table in DELIVERY_TABLES)
    )
    return union_tables(dict(zip(DELIVERY_TABLES, reports)), "table_name").select(
        "table_name",
        "file_id",
        "feed",
        "n_records",
        "n_rejected",
        "n_short",
        "n_unfit_values",
        "resent_of",
    )


def ticket_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket files into a table partitioned by season year."""
    files = read_table(spark, data_dir, "export_files")
    return load_ticket_files(files, Store.scratch(spark, "tickets"))


def account_change_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming and existing account records to preview what a merge would change."""
    existing_accounts = read_table(spark, data_dir, "accounts")
    return compare_versions(
        account_csv_scan(spark, data_dir), existing_accounts, ACCOUNT_ID
    )


def account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest exported record for each account and return the merged table."""
    store = Store.scratch(spark, "accounts")
    init_account_table(read_table(spark, data_dir, "accounts"), store)
    merged = merge_account_files(read_table(spark, data_dir, "export_files"), store)
    return merged.select(*FEED_SCHEMAS["accounts"], "source_file_id", "outcome")


def ticket_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ticket files into the stored ticket summary and return the result."""
    store = Store.scratch(spark, "ticket-summary")
    init_ticket_summary(read_table(spark, data_dir, "tickets"), store)
    return merge_ticket_files(read_table(spark, data_dir, "export_files"), store)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts to CSV and read them back."""
    return _round_trip_table(spark, data_dir, "accounts")


def exported_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subscriptions to CSV and read them back."""
    return _round_trip_table(spark, data_dir, "subscriptions")


def _round_trip_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    output_dir = f"{create_scratch_dir(spark, 'export')}/{table}"
    return write_csv(read_table(spark, data_dir, table), output_dir)
