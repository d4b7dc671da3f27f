"""Pairwise Pearson correlations, computed with one matrix product per Arrow batch."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, posexplode, when

from patronscope.functions.expressions import quote
from patronscope.operators.aggregate import summarize_columns


def correlate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``correlation`` of each column pair, with ``feature_a`` < ``feature_b``.

    The columns must have no missing values. The correlation is null if either column has fewer
    than two distinct values. The first pass computes statistics to standardise the columns, which
    avoids precision loss on very large or small values. The second shuffles one partial sum per
    pair and task, regardless of the row count.
    """
    names = sorted(columns)
    aggregations = {
        "mean": avg("value"),
        "norm": expr(
            "IF(min(value) < max(value), stddev_pop(value) * sqrt(count(1)), NULL)"
        ),
    }
    stats = summarize_columns(df, names, aggregations, as_type="double").collect()
    nonconstant_stats = sorted(row for row in stats if row.norm)
    features = [row.column_name for row in nonconstant_stats]
    means, norms = (
        np.array([[row[name]] for row in nonconstant_stats])
        for name in ("mean", "norm")
    )

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(features), len(features)))
        for batch in batches if features else ():
            standardised = (
                np.array([batch[name].to_numpy() for name in features]) - means
            ) / norms
            sums += standardised @ standardised.T
        row_idx, col_idx = np.triu_indices(len(features), 1)
        labels = pa.array(features, pa.string())
        arrays = [labels.take(row_idx), labels.take(col_idx), sums[row_idx, col_idx]]
        yield pa.record_batch(arrays, ["feature_a", "feature_b", "product"])

    numeric_df = df.selectExpr(
        *(f"CAST({quote(name)} AS DOUBLE) AS {quote(name)}" for name in names)
    )
    partial_sums = numeric_df.mapInArrow(
        sum_cross_products, "feature_a string, feature_b string, product double"
    )
    names_array = lit(names).cast("array<string>")
    feature_a_df = df.sparkSession.range(1).select(
        posexplode(names_array).alias("place", "feature_a")
    )
    feature_b_names = F.slice(names_array, col("place") + 2, len(names))
    all_pairs = partial_sums.unionAll(
        feature_a_df.select("feature_a", explode(feature_b_names), lit(None))
    )
    total = F.sum("product")
    clipped = when(total > 1, 1.0).when(total < -1, -1.0).otherwise(total)
    return all_pairs.groupBy("feature_a", "feature_b").agg(clipped.alias("correlation"))
