"""Mergeable per-key aggregates: sums, minima, maxima and exact distinct counts.

With multiple ``count(DISTINCT ...)`` in one aggregate, Spark replicates every row once per count
and shuffles twice. This module instead encodes the frequent values of columns such as seasons and
venues as bitmaps, so the summary needs one fixed-width aggregate and one shuffle. Only rows with
rarer values also use Spark's native distinct count. Neither path collects a key's values in one
place.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, lit

from patronscope.functions.expressions import hash_sql, quote
from patronscope.operators.aggregate import (
    row_count,
    summarize,
    summarize_columns,
    top_n_per_group,
)
from patronscope.operators.columns import select_columns, with_expressions
from patronscope.operators.joins import left_join

PACKING_LIMIT_SETTING = "spark.patronscope.maxPackedValues"
_DEFAULT_PACKING_LIMIT = 1024
_BITS_PER_WORD = 64


@dataclass(frozen=True)
class Measures:
    """Specification of how to aggregate a table's columns by key.

    ``outputs`` are SQL expressions in which each column name refers to that column's sum, minimum,
    maximum or distinct count. :meth:`learn` maintains two fields: ``vocabulary`` lists the hashes
    of the values assigned a bitmap position, and ``overflowed`` lists the columns that may have
    out-of-vocabulary values.
    """

    outputs: Mapping[str, str]
    sums: Sequence[str] = ()
    maxima: Sequence[str] = ()
    minima: Sequence[str] = ()
    distinct: Sequence[str] = ()
    vocabulary: Mapping[str, Sequence[int]] = field(default_factory=dict)
    overflowed: Sequence[str] = ()

    def __add__(self, other: "Measures") -> "Measures":
        return Measures(
            {**self.outputs, **other.outputs},
            (*self.sums, *other.sums),
            (*self.maxima, *other.maxima),
            (*self.minima, *other.minima),
            (*self.distinct, *other.distinct),
            {**self.vocabulary, **other.vocabulary},
            (*self.overflowed, *other.overflowed),
        )

    def summarize(self, rows: DataFrame, key: str) -> DataFrame:
        """Compute the outputs for each non-null key."""
        measures = self.learn(rows)
        return measures.totals(measures.pack(rows), key)

    def learn(self, rows: DataFrame) -> "Measures":
        """Assign bitmap positions to new values in ``rows``, most frequent first.

        Scans only the required columns, in one pass. Existing positions are preserved. Once a
        column exceeds the packing limit, its vocabulary is frozen so that no value is counted by
        both the bitmap and the native distinct count.
        """
        active_columns = [name for name in self.distinct if name not in self.overflowed]
        if not active_columns:
            return self
        limit = int(
            rows.sparkSession.conf.get(
                PACKING_LIMIT_SETTING, str(_DEFAULT_PACKING_LIMIT)
            )
        )
        vocabulary = dict(self.vocabulary)
        overflowed = list(self.overflowed)
        for name, top_hashes in _get_most_frequent_hashes(
            rows, active_columns, limit + 1
        ).items():
            existing_hashes = vocabulary.get(name, ())
            merged_hashes = list(dict.fromkeys([*existing_hashes, *top_hashes]))
            vocabulary[name] = merged_hashes[: max(limit, len(existing_hashes))]
            if len(merged_hashes) > limit:
                overflowed.append(name)
        return replace(self, vocabulary=vocabulary, overflowed=overflowed)

    def knowing(self, other: "Measures") -> "Measures":
        """Return a copy using ``other``'s vocabulary and overflow state for its own columns."""
        vocabulary = {
            name: hashes
            for name, hashes in other.vocabulary.items()
            if name in self.distinct
        }
        overflowed = [name for name in other.overflowed if name in self.distinct]
        return replace(self, vocabulary=vocabulary, overflowed=overflowed)

    def summarize_stream(self, rows: DataFrame, key: str) -> DataFrame:
        """Compute :meth:`summarize` as a single stateful streaming aggregation.

        A stream's vocabulary is not known in advance, so each key's state stores eight bytes per
        distinct value. This suits low-cardinality columns such as seasons and venues, regardless
        of the row count.
        """
        count_sql = {
            name: f"bigint(size(collect_set({hash_sql(name)})))"
            for name in self.distinct
        }
        distinct_counts = {name: F.expr(sql) for name, sql in count_sql.items()}
        aggregations = replace(self, vocabulary={})._mergeable()
        return self._finish(
            summarize(rows, key, **aggregations, **distinct_counts), key
        )

    def pack(self, rows: DataFrame) -> DataFrame:
        """Add the bitmap and rare-value columns used by :meth:`totals` and :meth:`condense`."""
        code_exprs, packed_exprs = {}, {}
        for name in self.distinct:
            code_column = f"_{name}_code"
            hash_literals = ",".join(
                f"{value}L" for value in self.vocabulary.get(name, ())
            )
            position = (
                f"array_position(array({hash_literals}), xxhash64({quote(name)}))"
            )
            code_exprs[code_column] = (
                f"IF({quote(name)} IS NULL, 0, CAST({position} AS INT)) - 1"
            )
            for index, word in enumerate(self._words(name)):
                in_word = f"shiftright({quote(code_column)}, 6) = {index}"
                packed_exprs[word] = (
                    f"IF({in_word}, shiftleft(1L, {quote(code_column)} & {_BITS_PER_WORD - 1}), 0L)"
                )
            if name in self._rare_columns:
                packed_exprs[self._rare_columns[name]] = (
                    f"IF({quote(code_column)} < 0, {quote(name)}, NULL)"
                )
        return with_expressions(with_expressions(rows, code_exprs), packed_exprs).drop(
            *code_exprs
        )

    def totals(self, packed_df: DataFrame, key: str) -> DataFrame:
        """Compute the outputs for each non-null key from packed or pre-aggregated rows."""
        totals_df = summarize(packed_df, key, **self._mergeable())
        terms = {
            n: [f"bit_count({quote(word)})" for word in self._words(n)]
            for n in self.distinct
        }
        if self._rare_columns:
            count_exprs = {
                rare_column: count_distinct(quote(rare_column))
                for rare_column in self._rare_columns.values()
            }
            rare_counts_df = summarize(
                self._rare_values(packed_df, [key]), key, **count_exprs
            )
            totals_df = left_join(totals_df, rare_counts_df, [key])
            for name, rare_column in self._rare_columns.items():
                terms[name].append(quote(rare_column))
        distinct_counts = {
            name: " + ".join(["0L", *(f"coalesce({term}, 0)" for term in terms[name])])
            for name in self.distinct
        }
        return self._finish(with_expressions(totals_df, distinct_counts), key)

    def condense(self, packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate rows, preserving :meth:`totals` even when unioned with other rows.

        Each key gets one row of mergeable aggregates, flagged ``is_total``, plus rows that contain
        only its out-of-vocabulary values.
        """
        aggregations = (expr.alias(name) for name, expr in self._mergeable().items())
        aggregated_df = packed_df.groupBy(*map(quote, keys)).agg(
            lit(True).alias("is_total"), *aggregations
        )
        if not self._rare_columns:
            return aggregated_df
        rare_df = (
            self._rare_values(packed_df, keys)
            .distinct()
            .withColumn("is_total", lit(False))
        )
        return aggregated_df.unionByName(rare_df, allowMissingColumns=True)

    def _finish(self, totals_df: DataFrame, key: str) -> DataFrame:
        outputs = (f"{sql} AS {quote(name)}" for name, sql in self.outputs.items())
        return totals_df.selectExpr(quote(key), *outputs)

    def _mergeable(self) -> dict[str, Column]:
        bitmap_columns = [word for name in self.distinct for word in self._words(name)]
        columns_by_agg = {
            "sum": self.sums,
            "max": self.maxima,
            "min": self.minima,
            "bit_or": bitmap_columns,
        }
        return {
            name: F.expr(f"{agg}({quote(name)})")
            for agg in columns_by_agg
            for name in columns_by_agg[agg]
        }

    def _words(self, name: str) -> list[str]:
        return [
            f"_{name}_bits{i}"
            for i in range(0, len(self.vocabulary.get(name, ())), _BITS_PER_WORD)
        ]

    @property
    def _rare_columns(self) -> dict[str, str]:
        """Map each column that may have out-of-vocabulary values to the column that stores them."""
        return {
            name: f"_{name}_rare"
            for name in self.distinct
            if name in self.overflowed or name not in self.vocabulary
        }

    def _rare_values(self, packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        columns = list(self._rare_columns.values())
        rare_df = packed_df.dropna("all", subset=[*map(quote, columns)])
        return select_columns(rare_df, [*keys, *columns])


def _get_most_frequent_hashes(
    rows: DataFrame, columns: Sequence[str], n: int
) -> dict[str, list[int]]:
    """Return the hashes of each column's top ``n`` values, most frequent first for faster lookups.

    A hash collision would conflate two values; the probability is about 1 in 10**19 per pair.
    """
    hashed_df = with_expressions(rows, {name: hash_sql(name) for name in columns})
    counts = summarize_columns(
        hashed_df, columns, {"n": row_count()}, by=["value"], as_type="bigint"
    )
    ranked_df = top_n_per_group(
        counts.dropna(), ["column_name"], [desc("n"), "value"], n, "rank"
    )
    top_rows = sorted(ranked_df.select("rank", "column_name", "value").collect())
    return {
        name: [value for _, column_name, value in top_rows if column_name == name]
        for name in columns
    }
