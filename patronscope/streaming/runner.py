"""Helpers for writing a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronscope.sources.store import Store

_LAST_BATCH_PROPERTY = "last_batch"


def create_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Create a writer with the trigger interval ``every``, or an available-now trigger if unset."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def write_stream_to_store(
    store: Store,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch inside a ``store`` commit.

    Spark may replay the last batch after a restart. The batch id is committed with the data, so
    batches that are already committed are skipped. The checkpoint is kept in the store's
    directory because batch ids are only meaningful relative to it.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.properties.get(_LAST_BATCH_PROPERTY, -1):
            # A stateful query only advances its state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit():
            write_batch(batch_df)
            store.properties[_LAST_BATCH_PROPERTY] = batch_id

    writer = create_stream_writer(stream_df, f"{store.folder}/checkpoint", every)
    return writer.outputMode("update").foreachBatch(write_batch_idempotently).start()
