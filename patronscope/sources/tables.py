"""Readers for Parquet tables stored at ``<data_dir>/<name>.parquet`` as a file or a directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patronscope.filesystem import build_glob_pattern
from patronscope.operators.joins import find_hot_keys
from patronscope.sources.schemas import (
    ACCOUNT_ID,
    DELIVERY_TABLES,
    FEED_SCHEMAS,
    table_schema,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(f"{data_dir}/{name}.parquet")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files of all six feeds into one DataFrame."""
    exports, lookups = (read_table(spark, data_dir, name) for name in DELIVERY_TABLES)
    return exports.unionByName(lookups)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes_per_core: int = 256 << 20
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream.

    A backlog is processed in size-limited micro-batches, so an interruption loses little work.
    """
    # A streaming source path must be a directory or a glob; a glob also matches a single file.
    path = build_glob_pattern(data_dir, [f"{name}.parquet"])
    batch_bytes = batch_bytes_per_core * spark.sparkContext.defaultParallelism
    # By default Spark skips files modified more than a week before the newest file it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(table_schema(name)).parquet(path)


@dataclass(frozen=True)
class PatronTables:
    """The six input tables.

    ``unique_ids`` declares that account ids are unique and non-null in ``train`` and ``accounts``.
    Raw feeds have no such guarantee, so their joins need skew handling for hot keys.
    """

    train: DataFrame
    accounts: DataFrame
    subscriptions: DataFrame
    tickets: DataFrame
    concerts: DataFrame
    zipcodes: DataFrame
    unique_ids: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "PatronTables":
        """Read the stored tables, where account id is a unique key of ``train`` and ``accounts``."""
        return cls(
            **{name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS},
            unique_ids=True,
        )

    @cached_property
    def hot_ids(self) -> DataFrame | None:
        """Account ids frequent enough in ``train`` and ``accounts`` to require salted joins."""
        return (
            None
            if self.unique_ids
            else find_hot_keys(self.train, [ACCOUNT_ID], self.accounts)
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the six tables keyed by name."""
        return {name: getattr(self, name) for name in FEED_SCHEMAS}
