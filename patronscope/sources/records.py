"""Output schema shared by both CSV readers: accepted and rejected records in one DataFrame.

In addition to the typed columns, each record has ``source_order`` (source file and position),
``rejection`` (the rejection reason, or null if accepted) and ``rejected_record`` (the raw text).
"""

from pyspark.sql import DataFrame

from patronscope.sources.schemas import SOURCE_ORDER

REJECTION_REASON = "rejection"
REJECTED_RECORD = "rejected_record"

TOO_MANY_FIELDS = "too_many_fields"
UNEXPECTED_HEADER = "unexpected_header"
MISSING_ID = "missing_account_id"


def select_accepted(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Return accepted records without rejection columns, optionally keeping ``source_order``."""
    accepted = records.filter(f"{REJECTION_REASON} IS NULL").drop(
        REJECTION_REASON, REJECTED_RECORD
    )
    return accepted if keep_order else accepted.drop(SOURCE_ORDER)


def select_rejected(records: DataFrame) -> DataFrame:
    """Return rejected records for quarantine, with source location, ``reason`` and raw text."""
    return records.filter(f"{REJECTION_REASON} IS NOT NULL").selectExpr(
        f"{SOURCE_ORDER}.*",
        f"{REJECTION_REASON} AS reason",
        f"{REJECTED_RECORD} AS record",
    )
