"""Distributed connected components, computed without collecting the graph to the driver.

Each iteration hooks every node to its smallest neighbour, halves the paths and redirects the
remaining edges to their endpoints' parents (Liu and Tarjan, 2019). The number of iterations is
logarithmic in the longest path, or log-squared in the worst case. Each iteration's edges are
materialised to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from patronscope.llm.frames import join_group_summary
from patronscope.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node id in its ``component``.

    The root (smallest) node of each component is omitted. Self-loops, duplicate edges and edges
    with a null endpoint are ignored.
    """
    edges = _orient_edges(edges)
    while not (non_star_nodes := _find_non_star_nodes(edges)).isEmpty():
        for endpoint in ("child", "parent"):
            summary = non_star_nodes.toDF(
                endpoint, f"above_{endpoint}", f"{endpoint}_edges"
            )
            edges = join_group_summary(edges, summary, [endpoint], f"{endpoint}_edges")
        is_hook = coalesce("above_child", "parent") == col("parent")
        new_child = when(is_hook, col("child")).otherwise(col("above_child"))
        edges = _orient_edges(
            edges.select(new_child, coalesce("above_parent", "parent"))
        )
    return edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").filter("one <> other")
    oriented = valid_edges.selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    )
    return materialize(oriented.distinct(), "edges")


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest parent and degree of each node that is not a star's root or leaf."""
    endpoints = edges.select("child", "parent").unionAll(
        edges.selectExpr("parent", "NULL")
    )
    nodes = endpoints.groupBy("child").agg(
        F.min("parent").alias("above"), count("*").alias("n_edges")
    )
    return materialize(
        nodes.filter("above IS NOT NULL AND n_edges > 1"), "unsettled-nodes"
    )
