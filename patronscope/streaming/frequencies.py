"""Frequency maps updated incrementally from a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patronscope.operators.aggregate import with_shares
from patronscope.operators.encoding import count_categories
from patronscope.sources.store import Store
from patronscope.streaming.runner import write_stream_to_store

_COUNTS_TABLE = "value_counts"
_COLUMNS_PROPERTY = "counted_columns"


def start_frequency_maps_stream(
    stream_df: DataFrame, columns: Sequence[str], store: Store, every: str | None = None
) -> StreamingQuery:
    """Count the values of ``columns`` with a stateful aggregation and upsert the updated counts."""

    def upsert_counts(updated_counts: DataFrame) -> None:
        store.upsert(_COUNTS_TABLE, updated_counts, ["column_name", "value"])
        store.properties[_COLUMNS_PROPERTY] = list(columns)

    return write_stream_to_store(
        store, count_categories(stream_df, columns), upsert_counts, every
    )


def read_frequency_maps(store: Store) -> DataFrame:
    """Return the current frequency maps, computed on read since each new row changes them all."""
    n_columns = len(store.properties[_COLUMNS_PROPERTY])
    return with_shares(store.read(_COUNTS_TABLE), n_columns, "frequency")
