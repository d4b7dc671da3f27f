"""Assign documents to shards by traversing a weighted hierarchy of regions, racks and shards.

At each level, every child is scored by a hash of its name and the document ID, scaled by its
weight, and the highest score is selected (CRUSH straw buckets, Weil et al., 2006). Selection
probability is proportional to weight, and a child's score is independent of its siblings. When
weights change, a document therefore only moves into a subtree that grew or out of one that shrank.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    from_json,
    lit,
    ln,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from patronscope.llm.frames import unwrap_rows, wrap_rows
from patronscope.operators.joins import get_slice_count

_LEVELS = ("region", "rack", "number")
_HASH_BITS = 53


@dataclass(frozen=True)
class Shard:
    """A leaf of the hierarchy. Rack and region weights are the sums of their shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region only moves documents to that shard. Adding one to an existing
    region also increases the region's weight, so some documents move to its other shards.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            shard_id,
            f"region-{shard_id // shards_per_region}",
            f"rack-{shard_id // shards_per_rack}",
        )
        for shard_id in range(n_shards)
    ]


def compute_shard_id(layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return each row's shard number, which depends only on ``doc_id``, the layout and the seed."""
    active_shards = [shard for shard in layout if shard.weight > 0]
    if not active_shards or len({shard.number for shard in layout}) < len(layout):
        raise ValueError(
            "a layout needs distinct shard numbers and some positive weight"
        )
    tree_schema = "int"
    for _ in _LEVELS:
        tree_schema = (
            f"array<struct<name: string, weight: double, below: {tree_schema}>>"
        )
    node = from_json(
        lit(json.dumps(_build_subtrees(active_shards, _LEVELS, ""))), tree_schema
    )

    def score_child(child: Column) -> Column:
        uniform = _uniform_hash(lit(seed), child["name"], col("doc_id").cast("long"))
        return struct(ln(uniform) / child["weight"], child["below"].alias("below"))

    for _ in _LEVELS:
        node = array_max(transform(node, score_child))["below"]
    return node


def assign_shards(docs: DataFrame, layout: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard in seeded random order.

    The text is not read. Rows with equal or null IDs share a shard and get consecutive slots.
    The row count is preserved, including for empty input, and existing ``shard`` and ``slot``
    columns are overwritten. Slots are numbered in parallel by hash range, not in one task per shard.
    """
    n_ranges = math.ceil(get_slice_count(docs.sparkSession) / max(len(layout), 1))
    key = col("doc_id").cast("long")
    sharded_df = wrap_rows(
        docs,
        shard=compute_shard_id(layout, seed),
        key=key,
        draw=_uniform_hash(lit(seed), key),
    )
    sharded_df = sharded_df.withColumn("range", floor(col("draw") * n_ranges))

    # The offsets table has one row per shard and range, regardless of the document count.
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    counts_df = sharded_df.groupBy("shard", "range").count()
    offsets_df = counts_df.select(
        "shard", "range", (running_count - col("count")).alias("first_slot")
    )

    index_in_range = (
        row_number().over(Window.partitionBy("shard", "range").orderBy("draw", "key"))
        - 1
    )
    joined_df = sharded_df.join(broadcast(offsets_df), ["shard", "range"])
    return unwrap_rows(
        joined_df.withColumn("slot", col("first_slot") + index_in_range),
        "shard",
        "slot",
    )


def write_shards(
    docs: DataFrame, layout: Sequence[Shard], path: str, seed: int = 0
) -> None:
    """Write :func:`assign_shards` output as Parquet partitioned by shard. ``path`` must not exist."""
    sharded_df = assign_shards(docs, layout, seed).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], path: str
) -> list[dict] | int:
    if not levels:
        return shards[0].number

    def get_node_name(shard: Shard) -> str:
        return f"{path}/{getattr(shard, levels[0])}"

    shards_by_node = {
        name: list(group)
        for name, group in groupby(sorted(shards, key=get_node_name), get_node_name)
    }
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in group),
            "below": _build_subtrees(group, levels[1:], name),
        }
        for name, group in shards_by_node.items()
    ]


def _uniform_hash(*columns: Column) -> Column:
    """Hash ``columns`` to a uniformly distributed value in (0, 1]."""
    return (
        shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS) + 1
    ) / 2.0**_HASH_BITS
