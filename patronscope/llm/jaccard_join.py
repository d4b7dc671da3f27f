"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Compute MinHash bands for every text, and deduplicate identical word sequences into one node.
2. Shuffle nodes into buckets by band hash. Nodes that share no bucket need no comparison.
3. Partition the rest into blocks of bounded size, co-locating likely matches. A pair of blocks
   that share a bucket forms a tile.
4. Within each tile, verify the pairs that share a band against their full n-gram sets. Emit only
   each node's link count and enough edges to preserve the connected components.

A pair belongs to exactly one tile however many bands it shares, and pairs are never materialized
as rows. A huge bucket produces many tiles instead of a large one, so nothing is capped.

Boilerplate shared by many texts creates hot buckets of dissimilar texts. These buckets are
regrouped by their nodes' rarest n-grams, which separates those texts and provably keeps every
similar pair together (the prefix filter of Chaudhuri et al., 2006).

A group that spans several blocks is first compared with one pivot. Jaccard distance obeys the
triangle inequality, so the nodes close to that pivot (the core) are all linked with each other
and need no tiles among themselves. A huge group of near-duplicates therefore takes linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
)

from patronscope.llm.batches import map_texts
from patronscope.llm.components import connected_components
from patronscope.llm.frames import (
    FULL_TEXT_SQL,
    join_group_summary,
    unwrap_rows,
    wrap_rows,
)
from patronscope.llm.minhash import (
    BANDED_SET_SCHEMA,
    SIGNATURE_SCHEMA,
    SimilarityConfig,
)
from patronscope.llm.rare_grams import assign_rare_gram_buckets
from patronscope.operators.sizing import broadcast_if_small
from patronscope.workspace import materialize, materialize_steps

# Each node counts as at least this many n-grams, which also bounds the nodes per block.
_MIN_NODE_GRAMS = 512
# A bucket is hot if its nodes would fill more than this fraction of a block.
_HOT_BUCKET_SHARE = 0.25
# Distinguishes the texts of rows that share an id.
_CONTENT_HASH_SQL = f"xxhash64({FULL_TEXT_SQL})"


def jaccard_self_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_grams: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for every document.

    ``n_links`` counts the other documents similar to it, including exact duplicates. ``class_id``
    is the smallest id in its connected component, and that document is the one ``kept``. A task
    compares two blocks of about ``block_grams`` n-grams at a time. Texts are not truncated, and
    the similarity threshold is inclusive.

    A text that is null, empty or has no words has no links. Rows that share an id are treated as
    one document, using the text with the smallest hash. Each row with a null id is kept, with no
    links and a null ``class_id``. Other columns are not read. Empty input gives an empty result.
    """

    def build_clusters() -> DataFrame:
        clusters = _classify(docs, config, block_grams, (1 + config.threshold) / 2)
        return clusters.select("doc_id", "class_id", "n_links")

    clusters = materialize_steps(docs.sparkSession, build_clusters, "near-copy-classes")
    null_id_rows = docs.filter("doc_id IS NULL").selectExpr("NULL", "NULL", "0L")
    return clusters.unionAll(null_id_rows).withColumn(
        "kept", expr("doc_id <=> class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_grams: int = 1 << 19,
) -> DataFrame:
    """Return one row per document kept by :func:`jaccard_self_join`, with its columns unchanged."""

    def find_duplicates() -> DataFrame:
        # Link counts are not needed here, so a link to the pivot is enough to join the core.
        clusters = _classify(docs, config, block_grams, config.threshold).drop(
            "n_links"
        )
        return clusters.filter("doc_id <> class_id OR n_rows > 1")

    duplicates = materialize_steps(docs.sparkSession, find_duplicates, "near-copies")
    wrapped = wrap_rows(
        docs, doc_id=col("doc_id").cast("long"), version=expr(_CONTENT_HASH_SQL)
    )
    deduped = wrapped.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = class_id").select("doc_id", "version")
    if not repeated_ids.isEmpty():
        canonical = wrapped.join(
            broadcast_if_small(repeated_ids), ["doc_id", "version"], "left_semi"
        )
        deduped = deduped.unionByName(canonical.dropDuplicates(["doc_id"]))
    return unwrap_rows(deduped)


def _classify(
    docs: DataFrame, config: SimilarityConfig, block_grams: int, core_threshold: float
) -> DataFrame:
    texts = docs.selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "text", f"{_CONTENT_HASH_SQL} AS version"
    )
    texts = texts.filter("doc_id IS NOT NULL")
    signatures = _compute_signatures(texts, config)
    nodes = _deduplicate_texts(signatures)
    memberships = _find_shared_buckets(
        nodes.select("node", explode("bands").alias("bucket"))
    )
    gram_sets = _build_banded_sets(texts, nodes, memberships, config)
    memberships = _split_hot_buckets(
        memberships, gram_sets, config.threshold, block_grams
    )
    blocks = _assign_blocks(gram_sets, memberships, block_grams, core_threshold)
    core_edges = blocks.filter("in_core").selectExpr(
        "node", "pivot", "core_copies - n_copies"
    )
    edges = _compare_tiles(
        gram_sets, _find_candidate_blocks(memberships, blocks), config
    ).unionAll(core_edges)

    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = (
        nodes.select("node", "fingerprint", "n_copies")
        .join(link_counts, "node", "left")
        .filter("n_copies > 1 OR n_links > 0")
        .join(connected_components(edges.select("node", "root")), "node", "left")
    )
    linked_nodes = materialize(linked_nodes, "linked-texts")
    # Texts without words have a null fingerprint; fall back to doc_id to avoid null-key skew.
    join_key = coalesce("fingerprint", col("doc_id").cast("string").cast("binary"))
    keyed = signatures.withColumn("fingerprint", join_key)
    return join_group_summary(
        keyed, linked_nodes, ["fingerprint"], "n_copies"
    ).selectExpr(
        "doc_id",
        "version",
        "n_rows",
        "coalesce(component, node, doc_id) AS class_id",
        "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per id, with its text's signature and the number of rows with that id."""
    signatures = texts.withColumn(
        "signature", map_texts(lambda: config.signatures, SIGNATURE_SCHEMA)
    )
    per_id = signatures.groupBy("doc_id").agg(
        F.min("version").alias("version"),
        count("*").alias("n_rows"),
        min_by("signature", "version").alias("signature"),
    )
    return materialize(
        per_id.select("doc_id", "version", "n_rows", "signature.*"), "signatures"
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct word sequence, with its smallest document id as ``node``."""
    nodes = signatures.filter("n_grams > 0").groupBy("fingerprint")
    nodes = nodes.agg(
        F.min("doc_id").alias("node"),
        count("*").alias("n_copies"),
        *(
            min_by(name, "doc_id").alias(name)
            for name in ("version", "n_grams", "bands")
        ),
    )
    return materialize(nodes, "distinct-texts")


def _find_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Drop single-node buckets, and add each bucket's ``size`` and smallest node (``leader``)."""
    buckets = memberships.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared = materialize(buckets.filter("size > 1"), "buckets")
    members = join_group_summary(memberships, shared, ["bucket"], "size").filter(
        "leader IS NOT NULL"
    )
    return materialize(members, "bucket-members")


def _build_banded_sets(
    texts: DataFrame, nodes: DataFrame, memberships: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build each candidate node's n-gram set, with the total size of its buckets as ``company``."""
    candidates = memberships.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = materialize(
        candidates.join(nodes.drop("fingerprint", "bands"), "node"), "seated-texts"
    )
    gram_sets = (
        texts.withColumnRenamed("doc_id", "node")
        .join(broadcast_if_small(candidates), ["node", "version"])
        .dropDuplicates(["node", "version"])
        .withColumn(
            "banded_set", map_texts(lambda: config.banded_sets, BANDED_SET_SCHEMA)
        )
    )
    return materialize(gram_sets.drop("text", "version"), "gram-sets")


def _split_hot_buckets(
    memberships: DataFrame, gram_sets: DataFrame, threshold: float, block_grams: int
) -> DataFrame:
    """Replace the hot buckets in ``memberships`` with buckets keyed by rare n-grams."""
    is_hot = col("size") * _MIN_NODE_GRAMS > _HOT_BUCKET_SHARE * block_grams
    hot_nodes = (
        memberships.filter(is_hot)
        .groupBy("node")
        .agg(F.min("leader").alias("band_leader"))
    )
    if hot_nodes.isEmpty():
        return memberships
    hot_sets = gram_sets.join(broadcast_if_small(hot_nodes), "node").select(
        "node", "banded_set.grams"
    )
    regrouped = _find_shared_buckets(
        assign_rare_gram_buckets(hot_sets, threshold)
    ).join(hot_nodes, "node")
    # Buckets that are still hot keep their leader, so their nodes still share one group and pivot.
    leader = least("leader", when(is_hot, col("band_leader")))
    regrouped = regrouped.withColumn("leader", leader).drop("band_leader")
    return memberships.filter(~is_hot).unionByName(regrouped)


def _assign_blocks(
    gram_sets: DataFrame,
    memberships: DataFrame,
    block_grams: int,
    core_threshold: float,
) -> DataFrame:
    """Assign each candidate node a ``block``: a group (``home``) and a partition of it (``part``).

    The group key is the node's smallest bucket leader. A group's core takes the first partitions.
    """
    load = least(greatest("n_grams", lit(_MIN_NODE_GRAMS)), lit(block_grams))
    loads = gram_sets.select("node", "company", load.alias("load"))
    node_groups = memberships.groupBy("node").agg(F.min("leader").alias("home"))
    node_groups = materialize(node_groups.join(loads, "node"), "homes")
    # The node with the largest total bucket size is the most representative, so it is the pivot.
    pivot_node = expr("max(struct(company, node)).node")
    groups = node_groups.groupBy("home").agg(
        pivot_node.alias("node"), count("*").alias("size"), F.sum("load").alias("load")
    )
    large_groups = materialize(
        groups.filter(col("load") > block_grams), "crowded-homes"
    )
    pivots = gram_sets.join(broadcast_if_small(large_groups), "node").selectExpr(
        "home", "size", "node AS pivot", "banded_set.grams AS pivot_grams"
    )
    grouped_sets = gram_sets.join(
        broadcast_if_small(node_groups.drop("company")), "node"
    )
    with_pivots = join_group_summary(
        grouped_sets, materialize(pivots, "pivots"), ["home"], "size"
    )
    n_shared = size(array_intersect("banded_set.grams", "pivot_grams"))
    pivot_similarity = n_shared / (
        size("banded_set.grams") + size("pivot_grams") - n_shared
    )
    in_core = col("pivot").isNotNull() & (pivot_similarity >= core_threshold)
    flagged = with_pivots.select(
        "node", "home", "n_copies", "pivot", "load", in_core.alias("in_core")
    )
    flagged = materialize(flagged, "cores")

    layouts = flagged.filter("pivot IS NOT NULL").groupBy("home")
    layouts = layouts.agg(
        expr("count(1) AS size"),
        expr("sum(IF(in_core, n_copies, 0)) AS core_copies"),
        expr(f"ceil(sum(IF(in_core, load, 0)) / {block_grams}) AS core_parts"),
        expr(f"ceil(sum(IF(in_core, 0, load)) / {block_grams}) AS rim_parts"),
    )
    part_sql = "IF(in_core, 0, core_parts) + pmod(xxhash64(node), IF(in_core, core_parts, rim_parts))"
    return (
        join_group_summary(
            flagged, materialize(layouts, "home-layouts"), ["home"], "size"
        )
        .fillna({"core_parts": 0, "rim_parts": 1})
        .withColumn("block", expr(f"struct(home, {part_sql} AS part)"))
    )


def _find_candidate_blocks(memberships: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the ``other`` blocks to compare each node with: those in its group or its buckets."""
    parts_sql = "sequence(IF(in_core, core_parts, 0), core_parts + rim_parts - 1)"
    within_group = (
        blocks.filter("rim_parts > 0")
        .withColumn("part", explode(expr(parts_sql)))
        .select("node", "block", struct("home", "part").alias("other"))
    )
    assignments = materialize(
        memberships.join(blocks, "node").select("node", "bucket", "block"), "seats"
    )
    bucket_blocks = assignments.select("bucket", col("block").alias("other")).distinct()
    # Join at the group level first, so a node never fans out to all blocks of its own group.
    bucket_groups = assignments.select("bucket", "block.home").distinct()
    external_blocks = bucket_groups.join(bucket_blocks, "bucket").filter(
        "home <> other.home"
    )
    cross_group = assignments.select("*", "block.home").join(
        external_blocks, ["bucket", "home"]
    )
    return within_group.unionAll(
        cross_group.select("node", "block", "other").distinct()
    )


def _compare_tiles(
    gram_sets: DataFrame, candidate_blocks: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each linked node's ``n_links`` and smallest reachable node (``root``) per tile."""
    members = gram_sets.join(candidate_blocks, "node").selectExpr(
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
        "block <= other AS on_left",
        "block >= other AS on_right",
        "node",
        "n_copies",
        "banded_set",
    )
    edges = members.groupBy("left_block", "right_block").applyInArrow(
        lambda tile: _compare_tile(config, tile), "node long, root long, n_links long"
    )
    return materialize(edges, "links")


def _compare_tile(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes
    if len(left) and len(right):
        gram_sets = tile["banded_set"].combine_chunks()
        adjacency = config.links(gram_sets.take(left), gram_sets.take(right))
        if len(left) == len(nodes):
            adjacency = np.triu(adjacency, 1)
        n_links[left] += adjacency @ n_copies[right]
        n_links[right] += n_copies[left] @ adjacency
        left_matches, right_matches = np.nonzero(adjacency)
        roots = _find_component_roots(nodes, left[left_matches], right[right_matches])
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Edges are indices into ``nodes``."""
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    src = ranks[src]
    dst = ranks[dst]
    roots = np.arange(len(sorted_nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return sorted_nodes[roots[ranks]]
