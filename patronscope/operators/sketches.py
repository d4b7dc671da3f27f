"""Approximate statistics from fixed-size, mergeable sketches, with one scan and minimal shuffle.

Each task sketches its own input split. Table-wide sketches are merged in two stages so that no
single task receives all the partial sketches.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    desc,
    expr,
    inline_outer,
    kll_sketch_agg_double,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from patronscope.functions.expressions import hash_sql, quote, text_literal
from patronscope.operators.aggregate import (
    row_count,
    top_n_per_group,
    total,
    value_counts,
)
from patronscope.operators.encoding import FrequencyMaps
from patronscope.operators.missing import UNKNOWN, fill_sentinel
from patronscope.workspace import materialize

# A theta sketch keeps the 2**14 smallest hashes: exact up to that size, 0.8% standard error above.
_SKETCH_SIZE_LOG2 = 14
# In practice, the rank error of a KLL sketch of size k is at most this factor divided by k.
_KLL_ERROR_FACTOR = 5
# The count error of a frequent-items sketch is at most this factor * rows / counters.
_COUNTER_ERROR_FACTOR = 4
_MERGE_GROUPS = 512


def _sketch_in_groups(df: DataFrame, sketches: Mapping[str, Column]) -> DataFrame:
    """Compute the named sketches for each of at most ``_MERGE_GROUPS`` groups of partitions."""
    groups = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    return groups.agg(*(sketch.alias(name) for name, sketch in sketches.items()))


def distinct_sketch(column: str) -> Column:
    """Return a theta sketch aggregate that depends only on the set of non-null values."""
    # Hash the values first because sketches ignore empty strings.
    return theta_sketch_agg(expr(hash_sql(column)), _SKETCH_SIZE_LOG2)


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    sketches, estimates = {}, []
    for index, name in enumerate(columns):
        sketches |= {
            f"n{index}": count(quote(name)),
            f"seen{index}": distinct_sketch(name),
        }
        union_sketch = theta_union_agg(f"seen{index}", _SKETCH_SIZE_LOG2)
        estimates.append(
            struct(
                lit(name).alias("column_name"),
                total(f"n{index}").alias("n_present"),
                theta_sketch_estimate(union_sketch).alias("approx_distinct"),
            )
        )
    merged = _sketch_in_groups(df, sketches).agg(array(estimates).alias("estimates"))
    return merged.select(inline_outer("estimates"))


def estimate_distinct_by_level(
    df: DataFrame, column: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``n_rows`` and the ``approx_distinct`` count of ``column`` per named grouping set.

    Rows are sketched once, at the finest grain. Coarser levels union those sketches, so a value
    that occurs in several groups is counted once in their total.
    """
    keys = list(dict.fromkeys(key for grouping in levels.values() for key in grouping))
    names = [quote(key) for key in keys]
    finest = df.groupBy(*names).agg(
        row_count().alias("_n"), distinct_sketch(column).alias("_seen")
    )

    def grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )

    cases = " ".join(
        f"WHEN {grouping_id(g)} THEN {text_literal(n)}" for n, g in levels.items()
    )
    merged = finest.groupingSets(
        [[*map(quote, g)] for g in levels.values()], *names
    ).agg(
        expr(f"CASE grouping_id() {cases} END AS level"),
        F.sum("_n").alias("n_rows"),
        theta_sketch_estimate(theta_union_agg("_seen", _SKETCH_SIZE_LOG2)).alias(
            "estimate"
        ),
    )
    return merged.selectExpr("level", *names, "n_rows", "estimate AS approx_distinct")


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the value count and approximate percentile per ``measure`` and ``percent``."""
    size = math.ceil(_KLL_ERROR_FACTOR / rank_error)
    sketches = {
        f"sketch{index}": kll_sketch_agg_double(
            expr(f"CAST({quote(name)} AS DOUBLE)"), size
        )
        for index, name in enumerate(columns)
    }
    measures = ", ".join(
        f"struct({text_literal(name)} AS measure, kll_merge_agg_double({sketch}, {size}) AS sketch)"
        for name, sketch in zip(columns, sketches)
    )
    # Spark requires the rank argument to be a constant.
    cases = (
        f"WHEN {p} THEN kll_sketch_get_quantile_double(sketch, {p / 100}D)"
        for p in percents
    )
    return (
        _sketch_in_groups(df, sketches)
        .selectExpr(f"array({measures}) AS measures")
        .selectExpr("inline_outer(measures)")
        .selectExpr("*", f"explode(array({', '.join(map(str, percents))})) AS percent")
        .selectExpr(
            "measure",
            "percent",
            "kll_sketch_get_n_double(sketch) AS n_values",
            f"IF(n_values > 0, CASE percent {' '.join(cases)} END, NULL) AS estimate",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return values found in at least ``min_share`` of the rows, with ``n_rows`` and ``n_total``.

    The first pass finds a superset of candidates using O(1 / ``min_share``) counters (Misra and
    Gries, 1982). The second counts only those candidates, so the long tail of rare values is
    never shuffled and the result does not depend on row order.
    """
    # The combined error from per-group truncation and approximate counts is under min_share / 2.
    n_candidates = math.ceil(4 / min_share)
    n_counters = 2 * _COUNTER_ERROR_FACTOR * n_candidates
    top_k = (
        f"approx_top_k(xxhash64({quote(c)}), {n_candidates}, {n_counters})"
        for c in columns
    )
    estimates = (
        _sketch_in_groups(df, {"tops": array(*map(expr, top_k))})
        .selectExpr("posexplode(tops) AS (place, top)")
        .selectExpr("place", "inline(top)")
        .groupBy("place", "item")
        .agg(F.sum("count").alias("count"))
    )
    top_items = top_n_per_group(
        estimates, ["place"], [desc("count")], n_candidates, "rank"
    )
    candidates = [[] for _ in columns]
    for row in top_items.collect():
        candidates[row.place].append(row.item)
    masked = df.selectExpr(
        *(
            f"IF(xxhash64({name}) IN ({','.join(map(str, hashes or [0]))}), {name}, NULL) AS {name}"
            for name, hashes in zip(map(quote, columns), candidates)
        )
    )
    counts = value_counts(masked, columns).selectExpr(
        "*", "sum(n_rows) OVER (PARTITION BY column_name) AS n_total"
    )
    return counts.filter(f"value IS NOT NULL AND n_rows >= {min_share} * n_total")


def fit_bounded_maps(
    df: DataFrame, columns: Sequence[str], max_error: float
) -> FrequencyMaps:
    """Fit frequency maps of at most 1 / ``max_error`` values each. Rarer values encode as 0."""
    frequent = find_frequent_values(
        fill_sentinel(df, columns, UNKNOWN), columns, max_error
    )
    table = frequent.selectExpr(
        "column_name", "value", "n_rows", "n_rows / n_total AS frequency"
    )
    return FrequencyMaps(materialize(table, "bounded-maps"), tuple(columns))
