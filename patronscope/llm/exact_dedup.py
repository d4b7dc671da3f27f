"""Sort-based exact deduplication.

Spark range-partitions the normalised texts using sampled bounds and sorts each partition,
spilling to disk if needed. Duplicates are then adjacent, so a bytewise comparison of consecutive
rows finds the runs of equal texts.

The partitioning key is a text prefix, then a digest of the full text, then the id. This keeps
range bounds small regardless of text length and avoids skew by letting a large duplicate group
span partitions. Only the first and last run of a partition can continue in another, and these
few boundary runs are compared again on their full content.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    first,
    lit,
    lower,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from patronscope.llm.batches import limit_batch_bytes, unflatten
from patronscope.llm.frames import DOCUMENT, unwrap_rows, wrap_rows
from patronscope.operators.sizing import fits_broadcast
from patronscope.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SPLITTER_BYTES = 64
_TEXT = "coalesce(CAST(text AS STRING), '')"
_ID_ORDER = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using Arrow because it is much faster than ``translate``."""

    def lowercase(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return arrow_udf(lowercase, "string")(text)


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Rows are grouped by their full normalised text, treating null as empty. Exactly one row per
    group is kept, even if that row is duplicated: one with the smallest or largest id, depending
    on ``keep``. Null ids sort last. Other columns are not read, and empty input gives an empty
    result.
    """
    runs = _sorted_runs(docs, keep, normalise)
    return runs.select("*", posexplode("ids").alias("place", "doc_id")).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("leads AND place = 0").alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with all columns regardless of name.

    Full rows are carried through the sort to avoid joining back to the input. Texts with a unique
    hash cannot have duplicates, so they skip the sort if the candidate hashes can be broadcast.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        runs = _sorted_runs(df, keep, normalise, struct("*").alias(DOCUMENT))
        return runs.filter("leads").select(f"{DOCUMENT}.*")

    candidate_hashes = _find_candidate_hashes(docs, normalise)
    if not fits_broadcast(candidate_hashes):
        return deduplicate(docs)
    rows = wrap_rows(docs, spelling=xxhash64(expr(_TEXT)))
    unique_rows = rows.join(broadcast(candidate_hashes), "spelling", "left_anti")
    candidates = materialize(
        rows.join(broadcast(candidate_hashes), "spelling", "left_semi"), "tied-texts"
    )
    return unwrap_rows(unique_rows).unionAll(deduplicate(unwrap_rows(candidates)))


def _find_candidate_hashes(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    """Return the raw-text hash of every text whose normalised hash occurs in multiple rows."""
    limit_batch_bytes()
    text = expr(_TEXT)
    hashes = docs.select(xxhash64(normalise(text)), xxhash64(text)).toDF(
        "hash", "spelling"
    )
    hash_counts = materialize(hashes.groupBy("hash", "spelling").count(), "spellings")
    duplicates = (
        hash_counts.groupBy("hash")
        .agg(F.sum("count").alias("n_rows"))
        .filter("n_rows > 1")
    )
    candidate_hashes = hash_counts.join(duplicates, "hash", "left_semi").select(
        "spelling"
    )
    return materialize(candidate_hashes, "tied-spellings")


def _sorted_runs(
    docs: DataFrame,
    keep: KeepStrategy,
    normalise: Normaliser,
    *passthrough_columns: Column,
) -> DataFrame:
    """Return one row per run of equal texts in each range partition.

    Each row has the run's ``ids``, the ``passthrough_columns`` of its first row, its duplicate
    group's ``keep_id`` and ``group_size``, and a ``leads`` flag marking the group's first run.
    """
    if keep not in _ID_ORDER:
        raise ValueError(f"keep must be one of {', '.join(_ID_ORDER)}")
    limit_batch_bytes()
    id_order = _ID_ORDER[keep]
    content = normalise(expr(_TEXT)).cast("binary")
    rows = docs.select(
        col("doc_id").cast("long"), content.alias("content"), *passthrough_columns
    )
    rows = rows.withColumn("digest", unhex(sha2("content", 256)))
    prefix = substring("content", 1, _SPLITTER_BYTES)
    sorted_rows = rows.repartitionByRange(
        prefix, "digest", id_order("doc_id")
    ).sortWithinPartitions(prefix, "digest", "content", id_order("doc_id"))
    schema = StructType([*rows.drop("doc_id").schema.toNullable()])
    schema.add("ids", ArrayType(LongType())).add("edge", LongType())
    runs = materialize(
        sorted_rows.mapInArrow(_group_sorted_partition, schema), "sorted-runs"
    )
    runs = runs.withColumns(
        {"first_id": col("ids")[0], "n_ids": size("ids").cast("long")}
    )

    # Each partition has at most two boundary runs, which bounds the window and broadcast sizes.
    window = Window.partitionBy("content").orderBy(id_order("first_id"), "edge")
    group_summary = struct(
        first("first_id").over(window).alias("keep_id"),
        F.sum("n_ids").over(Window.partitionBy("content")).alias("size"),
        (row_number().over(window) == 1).alias("leads"),
    )
    boundary_runs = runs.filter("edge IS NOT NULL").select(
        "edge", group_summary.alias("whole")
    )
    return runs.join(broadcast(boundary_runs), "edge", "left").withColumns(
        {
            "keep_id": coalesce("whole.keep_id", "first_id"),
            "group_size": coalesce("whole.size", "n_ids"),
            "leads": coalesce("whole.leads", lit(True)),
        }
    )


def _group_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's runs. Only the first and last have content and an ``edge`` id."""
    first_boundary_id = 2 * TaskContext.get().partitionId()
    # Buffer the first row and ids of the current run, which may continue in the next batch.
    pending_row = None
    pending_ids = []
    is_first = True
    for batch in filter(len, batches):
        content, ids = batch["content"], batch["doc_id"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_new_run = pending_row is None or pending_row["content"][0] != content[0]
        starts = np.flatnonzero(np.append(is_new_run, differs))
        if not len(starts):
            pending_ids.append(_copy_array(ids))
            continue
        first_rows = batch.drop_columns("doc_id").take(starts)
        completed = [first_rows[:-1].append_column("ids", unflatten(ids, starts))]
        if pending_row is not None:
            completed.insert(
                0, _finalize_run(pending_row, [*pending_ids, ids[: starts[0]]])
            )
        for runs in filter(len, completed):
            if is_first:
                yield _with_boundary_marker(runs[:1], first_boundary_id)
                runs, is_first = runs[1:], False
            if len(runs):
                yield _with_boundary_marker(runs, None)
        pending_row = first_rows.take([len(starts) - 1])
        pending_ids = [_copy_array(ids[starts[-1] :])]
    if pending_row is not None:
        yield _with_boundary_marker(
            _finalize_run(pending_row, pending_ids), first_boundary_id + 1
        )


def _copy_array(ids: pa.Array) -> pa.Array:
    """Copy the array, since a view would keep the texts of its batch in memory."""
    return pa.concat_arrays([ids])


def _finalize_run(row: pa.RecordBatch, parts: list[pa.Array]) -> pa.RecordBatch:
    ids = pa.concat_arrays(parts)
    return row.append_column("ids", unflatten(ids, np.array([0, len(ids)])))


def _with_boundary_marker(runs: pa.RecordBatch, edge: int | None) -> pa.RecordBatch:
    columns = dict(zip(runs.column_names, runs.columns))
    if edge is None:
        columns["content"] = pa.nulls(len(runs), runs["content"].type)
    return pa.record_batch(
        columns | {"edge": pa.repeat(pa.scalar(edge, pa.int64()), len(runs))}
    )
