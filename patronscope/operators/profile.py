"""Data profiling: table shapes, null counts, previews, duplicates and join key quality."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from patronscope.functions.expressions import quote, text_literal
from patronscope.operators.aggregate import union_tables, summarize_columns
from patronscope.operators.columns import find_columns, select_columns, with_expressions
from patronscope.operators.missing import is_missing_sql
from patronscope.operators.sizing import get_shuffle_partitions

_NULL_MASK_PREFIX = "_gaps_"
_COLUMNS_PER_MASK = 62
_ROW_SLICES = 1 << 14


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and the comma-separated ``column_names``."""
    return df.selectExpr(
        "count(1) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        f"{text_literal(','.join(df.columns))} AS column_names",
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's position and ``n_missing`` with the table's shape, in one scan."""
    column_stats = ", ".join(
        f"""struct({text_literal(field.name)} AS column_name, {position} AS position,
                   count(1) AS n_rows, {len(df.columns)} AS n_columns,
                   count_if({is_missing_sql(field)}) AS n_missing)"""
        for position, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
        "inline_outer(columns)"
    )


def build_null_report(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Run :func:`count_nulls` on each named table and union the results."""
    return union_tables(
        {name: count_nulls(df) for name, df in tables.items()}, name_column
    )


@dataclass(frozen=True)
class GapTrail:
    """Tracks missing values across pipeline ``stages`` using per-row bitmasks.

    As long as no step drops or duplicates rows, a single aggregation at the end profiles all
    stages without recomputing any of them.
    """

    rows: DataFrame
    stages: tuple[tuple[str, Sequence[str]], ...] = ()

    def then(self, step: Callable[..., DataFrame], *args) -> "GapTrail":
        """Apply ``step`` to the rows. It must pass through numeric columns it does not use."""
        return replace(self, rows=step(self.rows, *args))

    def mark(self, stage: str, exclude: Collection[str] = ()) -> "GapTrail":
        """Record null masks for ``stage``, covering all current columns except ``exclude``."""
        columns = find_columns(self.rows, exclude=[*self._marks, *exclude])
        masks = {}
        for mask_index, batch in enumerate(batched(columns, _COLUMNS_PER_MASK)):
            null_checks = (is_missing_sql(self.rows.schema[name]) for name in batch)
            mask = " + ".join(
                f"IF({sql}, {1 << bit}L, 0L)" for bit, sql in enumerate(null_checks)
            )
            masks[f"{_NULL_MASK_PREFIX}{len(self.stages)}_{mask_index}"] = mask
        return GapTrail(
            with_expressions(self.rows, masks), (*self.stages, (stage, columns))
        )

    def table(self) -> DataFrame:
        """Return the rows without the null mask columns."""
        return self.rows.drop(*self._marks)

    def report(self) -> DataFrame:
        """Return one row per stage and column, with the stage's shape and ``n_missing``."""
        entries = (
            f"""struct({text_literal(stage)} AS stage, {text_literal(name)} AS column_name,
                       {len(columns)} AS n_columns,
                       '{_NULL_MASK_PREFIX}{stage_index}_{position // _COLUMNS_PER_MASK}' AS mark,
                       {position % _COLUMNS_PER_MASK} AS bit)"""
            for stage_index, (stage, columns) in enumerate(self.stages)
            for position, name in enumerate(columns)
        )
        # A zero-count row keeps every stage and column in the report when the table is empty.
        zero_row = self.rows.sparkSession.range(1).selectExpr(
            *["0L"] * (len(self._marks) + 1)
        )
        masks = ", ".join(f"'{mask}', {mask}" for mask in self._marks)
        return (
            self.rows.groupBy(self._marks)
            .count()
            .unionAll(zero_row)
            .selectExpr(
                "count",
                f"map({masks}) AS marks",
                f"inline(array({', '.join(entries)}))",
            )
            .groupBy("stage", "column_name", "n_columns")
            .agg(
                expr("sum(count) AS n_rows"),
                expr("sum(count * bit_get(marks[mark], bit)) AS n_missing"),
            )
            .select("stage", "column_name", "n_rows", "n_columns", "n_missing")
        )

    @property
    def _marks(self) -> list[str]:
        return find_columns(self.rows, prefix=_NULL_MASK_PREFIX)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest keys, numbered by ``position``."""
    first_rows = df.orderBy(quote(key)).limit(n)
    sorted_rows_sql = (
        f"sort_array(collect_list(struct({quote(key)}, struct(*) AS row))).row"
    )
    numbered = first_rows.selectExpr(f"{sorted_rows_sql} AS rows").selectExpr(
        "posexplode(rows)"
    )
    return numbered.selectExpr("pos + 1 AS position", "col.*")


def _count_row_occurrences(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Count the occurrences of each distinct row as ``_copies``.

    With few duplicates, map-side aggregation would hold a whole input split in memory without
    shrinking the shuffle, so rows are repartitioned by hash first. Only hash buckets skewed by
    a heavily duplicated row are aggregated before the shuffle.
    """
    # Collated strings can compare equal but hash differently.
    hash_cols = (quote(name) for name, dtype in df.dtypes if "collate" not in dtype)
    bucketed = df.withColumn(
        "_slice", pmod(xxhash64(lit(0), *hash_cols), lit(_ROW_SLICES))
    )
    sizes = dict(bucketed.groupBy("_slice").count().collect())
    skewed_buckets = [bucket for bucket, size in sizes.items() if size > rows_per_task]
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession),
        sum(sizes.values()) // rows_per_task + 1,
    )

    def count_rows(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*map(quote, bucketed.columns)).agg(
            expr("count(1) AS _copies")
        )

    is_skewed = col("_slice").isin(skewed_buckets)
    counts = count_rows(bucketed.filter(~is_skewed).repartition(n_tasks, "_slice"))
    return (
        counts.unionAll(count_rows(bucketed.filter(is_skewed)))
        if skewed_buckets
        else counts
    )


def profile_duplicates(df: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Return one row with the total, distinct and duplicated row counts and ``max_copies``.

    Rows are compared on all columns, with about ``rows_per_task`` rows in each task.
    """
    occurrences = _count_row_occurrences(df, rows_per_task)
    return occurrences.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "count(1) AS n_distinct",
        "count_if(_copies > 1) AS n_repeated",
        "coalesce(max(_copies), 0) AS max_copies",
    )


def profile_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return one row of left join statistics from per-key counts, without running the join."""
    quoted_keys = [quote(key) for key in keys]
    has_null_key = " OR ".join(f"{name} IS NULL" for name in quoted_keys)
    if not null_safe:
        right = right.filter(f"NOT ({has_null_key})")
    per_key = (
        left.selectExpr(*quoted_keys, "true AS _on_left")
        .unionAll(right.selectExpr(*quoted_keys, "false"))
        .groupBy(*quoted_keys)
        .agg(
            expr("count_if(_on_left) AS _left"),
            expr("count_if(NOT _on_left) AS _right"),
        )
    )
    counts = {
        "n_rows": "_left",
        "n_null_key": f"IF({has_null_key}, _left, 0)",
        "n_unmatched": "IF(_right = 0, _left, 0)",
        "n_multiple": "IF(_right > 1, _left, 0)",
        "n_merged_rows": "_left * greatest(_right, 1)",
    }
    return per_key.selectExpr(
        *(f"coalesce(sum({sql}), 0) AS {n}" for n, sql in counts.items())
    )


def describe_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return each feature's zero count, range, mean, population stddev and label correlation."""
    x, y = "value", f"CAST({quote(label)} AS DOUBLE)"
    has_variance = f"min({x}) < max({x})"
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    statistics = {
        "n_zero": f"count_if({x} = 0)",
        "min_value": f"min({x})",
        "max_value": f"max({x})",
        # Clamp the mean: floating-point error can push it out of range when all values are equal.
        "mean_value": f"least(greatest(avg({x}), min({x})), max({x}))",
        "std_dev": f"IF({has_variance}, stddev_pop({x}), 0D)",
        "label_correlation": f"IF({has_variance} AND min({y}) < max({y}), {correlation}, NULL)",
    }
    measures = {name: expr(sql) for name, sql in statistics.items()}
    summary = summarize_columns(df, features, measures, as_type="double")
    return summary.withColumnRenamed("column_name", "feature")


def compute_feature_drift(
    before: DataFrame, after: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's mean and fraction of zeros between two tables.

    ``shift`` is the change in the mean, measured in standard deviations of ``before``. It is
    null for features that are constant in ``before``.
    """
    tables = {
        "before": select_columns(before, features),
        "after": select_columns(after, features),
    }
    baseline = "IF(_table = 'before', value, NULL)"
    statistics = {
        f"{name}_{table}": f"avg({value}) FILTER (WHERE _table = '{table}')"
        for name, value in {"mean": "value", "zero_share": "int(value = 0)"}.items()
        for table in tables
    }
    statistics[
        "shift"
    ] = f"""
        try_divide({statistics["mean_after"]} - {statistics["mean_before"]},
                   IF(min({baseline}) < max({baseline}), stddev_pop({baseline}), NULL))"""
    measures = {name: expr(sql) for name, sql in statistics.items()}
    combined = union_tables(tables, "_table")
    drift = summarize_columns(combined, features, measures, as_type="double")
    return drift.withColumnRenamed("column_name", "feature")
