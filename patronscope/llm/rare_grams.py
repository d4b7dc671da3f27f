"""Bucket n-gram sets by their rarest n-grams (prefix filtering), without missing similar pairs.

Order all n-grams globally by ascending document frequency. Two sets with Jaccard similarity ``t``
share at least a fraction ``t`` of each set, all of it at or after their first common n-gram. A set
therefore needs buckets only for its prefix: the n-grams with at least that fraction remaining. A
text whose unique fraction exceeds ``1 - t`` is never bucketed on boilerplate, however common it is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, xxhash64

from patronscope.llm.frames import join_group_summary
from patronscope.workspace import materialize, materialize_steps


def assign_rare_gram_buckets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``node`` and ``bucket`` so that sets with similarity >= ``threshold`` share a bucket.

    ``sets_df`` has one row per ``node``, with its distinct ``grams``. N-grams with the same minimum
    ``node`` share a bucket, so near-duplicates collide in a few buckets instead of one per n-gram.
    A set that is empty or has too little overlap with all other sets combined gets no bucket.
    """
    return materialize_steps(
        sets_df.sparkSession,
        lambda: _build_prefix_buckets(sets_df, threshold),
        "rare-grams",
    )


def _build_prefix_buckets(sets_df: DataFrame, threshold: float) -> DataFrame:
    exploded_df = sets_df.selectExpr("node", "size(grams) AS n_grams", "grams").select(
        "node", "n_grams", explode("grams").alias("gram")
    )
    gram_stats_df = exploded_df.groupBy("gram").agg(
        count("*").alias("n_holders"), F.min("node").alias("first_holder")
    )
    shared_grams_df = materialize(gram_stats_df.filter("n_holders > 1"), "shared-grams")
    gram_counts_df = (
        join_group_summary(exploded_df, shared_grams_df, ["gram"], "n_holders")
        .filter("n_holders IS NOT NULL")
        .groupBy("node", "n_grams", "n_holders", "first_holder")
        .count()
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("n_holders"), "first_holder"
    )
    return (
        gram_counts_df.withColumn("remaining", F.sum("count").over(frequency_window))
        .filter(col("remaining") / col("n_grams") >= threshold)
        .select("node", xxhash64("first_holder").alias("bucket"))
        .distinct()
    )
