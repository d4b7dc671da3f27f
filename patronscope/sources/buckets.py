"""Parquet directories bucketed by key, so joins and aggregations on that key avoid a shuffle.

Spark only supports bucketing through its catalog. A directory is registered as an external table
just long enough to write it or plan its scan. Dropping that table leaves the data files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronscope.filesystem import build_glob_pattern, qualify_path
from patronscope.functions.expressions import quote, text_literal
from patronscope.operators.columns import select_columns
from patronscope.operators.joins import left_join


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout that hash-partitions rows by ``keys`` into ``count`` buckets."""

    keys: Sequence[str]
    count: int

    def write(self, rows: DataFrame, path: str) -> None:
        """Write one file per bucket to a new directory."""
        writer = self._deal(rows).write.bucketBy(self.count, *self.keys)
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=qualify_path(rows.sparkSession, path)
            )

    def read(
        self,
        spark: SparkSession,
        base_dir: str,
        subdirs: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Read subdirectories written by :meth:`write` as one table. Missing columns are null."""
        pattern = build_glob_pattern(qualify_path(spark, base_dir), subdirs)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({", ".join(map(quote, self.keys))}) INTO {self.count} BUCKETS
                    LOCATION {text_literal(pattern)}"""
            )
            return spark.table(table_name)

    def matching(self, table: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Left semi join a bucketed table to ``keys_df``, shuffling only ``keys_df``."""
        distinct_keys = self._deal(select_columns(keys_df, self.keys).distinct())
        return left_join(
            table, distinct_keys.hint("shuffle_hash"), self.keys, how="left_semi"
        )

    def _deal(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.count, *map(quote, self.keys))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.patronscope_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
