"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory, and a commit publishes one small manifest listing the
active subdirectories. A job that fails midway therefore leaves the committed tables unchanged,
and no file is ever overwritten or deleted. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, substring_index
from pyspark.sql.types import StructType

from patronscope.filesystem import (
    exists,
    get_folder_size,
    list_names,
    publish_text,
    read_text,
)
from patronscope.operators.aggregate import keep_first
from patronscope.operators.columns import select_columns
from patronscope.operators.sizing import get_shuffle_partitions
from patronscope.sources.buckets import BucketSpec
from patronscope.workspace import create_scratch_dir

MergeFn = Callable[[DataFrame], DataFrame]

_PART_COLUMN = "stored_part"


@dataclass(frozen=True)
class _TableEntry:
    """A table's manifest entry. Rows are deduplicated by ``keys``, keeping the latest."""

    schema: dict | None = None
    parts: Sequence[str] = ()
    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    n_buckets: int | None = None

    @property
    def buckets(self) -> BucketSpec:
        return BucketSpec(self.bucket_by, self.n_buckets)


class Store:
    """Named tables and JSON ``properties`` stored in ``folder``, written inside :meth:`commit`.

    An append or upsert writes only the incoming rows, as a new part of the table. Small parts
    are compacted once the table reaches ``max_parts``. A table keeps the layout of its first
    write. Keyed tables are bucketed by their keys, so stored rows never need to be shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = 16):
        self.spark = spark
        self.folder = folder
        self.max_parts = max_parts
        self._manifest = {"version": 0, "tables": {}, "properties": {}}
        if version := self._latest_version():
            self._manifest = json.loads(read_text(spark, self._manifest_path(version)))

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty temporary store scoped to the application's lifetime."""
        return cls(spark, create_scratch_dir(spark, purpose))

    def reopened(self) -> "Store":
        """Return a new instance of this store at its latest committed version."""
        return Store(self.spark, self.folder, self.max_parts)

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def properties(self) -> dict:
        """Small metadata values that are committed with the tables."""
        return self._manifest["properties"]

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Atomically commit all writes in the block on exit, or roll back on failure."""
        previous_manifest = deepcopy(self._manifest)
        self._manifest["version"] += 1
        try:
            yield
            path = self._manifest_path(self._manifest["version"])
            publish_text(self.spark, path, json.dumps(self._manifest))
        except BaseException:
            self._manifest = previous_manifest
            raise

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table."""
        if table not in self:
            raise FileNotFoundError(f"{self.folder} holds no table {table!r}")
        entry = self._entry(table)
        rows = self._scan(table, entry.parts)
        return (
            _get_latest_records(entry, rows)
            if entry.keys and len(entry.parts) > 1
            else rows
        ).drop(_PART_COLUMN)

    def matching(
        self, table: str, keys_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left semi join a table to ``keys_df``. A table bucketed by ``keys`` is not shuffled."""
        buckets = BucketSpec(
            keys, self._entry(table).n_buckets or get_shuffle_partitions(self.spark)
        )
        return buckets.matching(self.read(table), keys_df)

    def replace(
        self, table: str, rows: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows``. Like all writes, returns the written rows."""
        return self._add_part(table, rows, _TableEntry(bucket_by=bucket_by))

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        condense: MergeFn = lambda rows: rows,
    ) -> DataFrame:
        """Append ``rows``, optionally partitioned by ``partition_by`` or bucketed by ``bucket_by``.

        During compaction, ``condense`` is applied to the rows of the merged parts.
        """
        self._compact(table, condense)
        layout = _TableEntry(partition_by=partition_by, bucket_by=bucket_by)
        return self._add_part(
            table, rows, self._entry(table) if table in self else layout
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by ``keys``, replacing any matching stored rows.

        With ``newest_by``, the row with the highest values in those columns is kept regardless
        of write order, so late-arriving updates can be written without reading the table.
        """
        layout = _TableEntry(keys=keys, newest_by=newest_by, bucket_by=keys)
        self._compact(table, partial(_get_latest_records, layout))
        entry = self._entry(table) if table in self else layout
        return self._add_part(
            table, rows, replace(entry, keys=keys, newest_by=newest_by)
        )

    def forget(self, *tables: str) -> None:
        """Drop ``tables`` if they exist. Their files remain, listed by :meth:`unused_folders`."""
        for table in tables:
            if self._manifest["tables"].pop(table, None):
                self._manifest.setdefault("forgotten", []).append(table)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete once they have no readers."""
        dropped_tables = self._manifest.get("forgotten", ())
        return [
            f"{self.folder}/{table}/{name}"
            for table in dict.fromkeys([*self._manifest["tables"], *dropped_tables])
            for name in list_names(self.spark, f"{self.folder}/{table}")
            if table not in self
            or name.removeprefix(f"{_PART_COLUMN}=") not in self._entry(table).parts
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """

        def is_absent(version: int) -> bool:
            return not exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_absent)

    def _entry(self, table: str) -> _TableEntry:
        return _TableEntry(**self._manifest["tables"][table])

    def _path(self, table: str, part: str) -> str:
        return f"{self.folder}/{table}/{_PART_COLUMN}={part}"

    def _compact(self, table: str, merge_fn: MergeFn) -> None:
        """Compact the newest parts into one using ``merge_fn`` once the table has ``max_parts``.

        Leading parts that are larger than all later parts combined are skipped, so the cost
        scales with the size of the changes rather than the size of the table.
        """
        parts = self._entry(table).parts if table in self else ()
        if len(parts) < self.max_parts:
            return
        sizes = [get_folder_size(self.spark, self._path(table, part)) for part in parts]
        merge_start = 0
        while merge_start < len(parts) - 2 and sizes[merge_start] > sum(
            sizes[merge_start + 1 :]
        ):
            merge_start += 1
        merged = merge_fn(self._scan(table, parts[merge_start:])).drop(_PART_COLUMN)
        self._add_part(
            table, merged, replace(self._entry(table), parts=parts[:merge_start])
        )

    def _add_part(self, table: str, rows: DataFrame, entry: _TableEntry) -> DataFrame:
        part = f"{self._manifest['version']:012d}-{len(entry.parts):06d}-{uuid4().hex[:12]}"
        path = self._path(table, part)
        if entry.bucket_by:
            entry = replace(
                entry, n_buckets=entry.n_buckets or get_shuffle_partitions(self.spark)
            )
            entry.buckets.write(rows, path)
        elif entry.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions.
            rebalanced = rows.hint("rebalance", *entry.partition_by)
            rebalanced.write.partitionBy(*entry.partition_by).parquet(path)
        else:
            rows.write.parquet(path)
        entry = replace(
            entry, schema=rows.schema.jsonValue(), parts=[*entry.parts, part]
        )
        self._manifest["tables"][table] = vars(entry)
        return self._scan(table, [part]).drop(_PART_COLUMN)

    def _scan(self, table: str, parts: Sequence[str]) -> DataFrame:
        entry = self._entry(table)
        table_dir = f"{self.folder}/{table}"
        schema = StructType.fromJson(entry.schema)
        part_dirs = [f"{_PART_COLUMN}={part}" for part in parts]
        if entry.bucket_by:
            rows = entry.buckets.read(self.spark, table_dir, part_dirs, schema)
            path_suffix = substring_index(
                "_metadata.file_path", f"/{_PART_COLUMN}=", -1
            )
            return rows.withColumn(_PART_COLUMN, substring_index(path_suffix, "/", 1))
        reader = self.spark.read.schema(schema.add(_PART_COLUMN, "string")).option(
            "basePath", table_dir
        )
        rows = reader.parquet(*(f"{table_dir}/{part_dir}" for part_dir in part_dirs))
        return select_columns(rows, schema.names)


def _get_latest_records(entry: _TableEntry, versions: DataFrame) -> DataFrame:
    return keep_first(
        versions, entry.keys, [desc(name) for name in (*entry.newest_by, _PART_COLUMN)]
    )
