"""DuckDB SQL for the exports of :mod:`patronscope.plans.loading`."""

from patronscope.functions.parsing import MISSING_TOKENS
from patronscope.sources.schemas import FEED_SCHEMAS


def csv_round_trip_sql(table: str) -> str:
    """Build a query that simulates a CSV round trip by converting missing-value tokens to null."""
    columns = (
        (
            f"CASE WHEN {name} NOT IN {MISSING_TOKENS} THEN {name} END AS {name}"
            if dtype == "string"
            else name
        )
        for name, dtype in FEED_SCHEMAS[table].items()
    )
    return f"SELECT {', '.join(columns)} FROM {table}"


CSV_ROUND_TRIP = csv_round_trip_sql("accounts")
EXPORTED_SUBSCRIPTIONS = csv_round_trip_sql("subscriptions")
