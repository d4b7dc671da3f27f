"""The model input: a key, a label and numeric features in a fixed order."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from patronscope.functions.expressions import quote
from patronscope.operators.columns import BOOLEAN, NUMERIC, find_columns
from patronscope.operators.folds import (
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    assign_folds,
    with_row_keys,
)
from patronscope.workspace import materialize

FEATURES = "features"
LABEL = "label"

_MAX_PARTITIONS_PER_TASK = 32


def cast_to_double_sql(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL expressions that cast the given columns of ``df`` to double."""
    _require_numeric(df, columns)
    return [f"CAST({quote(name)} AS DOUBLE)" for name in columns]


def _require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    invalid_columns = set(columns) - set(find_columns(df, types=NUMERIC + BOOLEAN))
    if invalid_columns:
        raise ValueError(
            f"features are absent or not numeric: {', '.join(sorted(invalid_columns))}"
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """Model input whose ``rows`` hold the ``key``, a 0/1 ``label`` and numeric features ``names``.

    ``unique_keys`` declares that keys are unique and non-null, saving a shuffle in fold assignment.
    ``n_folds`` is set by :meth:`with_folds`.
    """

    rows: DataFrame
    names: tuple[str, ...]
    key: str
    unique_keys: bool = False
    n_folds: int | None = None

    @classmethod
    def assemble(
        cls,
        df: DataFrame,
        key: str,
        keep: Sequence[str] = (),
        unique_keys: bool = False,
    ) -> "FeatureMatrix":
        """Use all columns except the key, the label and ``keep`` as unscaled features."""
        feature_names = find_columns(df, exclude=[key, LABEL, *keep])
        _require_numeric(df, feature_names)
        return cls(df, tuple(feature_names), key, unique_keys)

    def vectors(self) -> DataFrame:
        """Assemble the features into one array column, with the ordered ``names`` as metadata."""
        other_columns = map(quote, find_columns(self.rows, exclude=self.names))
        values = ", ".join(cast_to_double_sql(self.rows, self.names))
        df = self.rows.selectExpr(*other_columns, f"array({values}) AS {FEATURES}")
        return df.withMetadata(FEATURES, {"names": list(self.names)})

    def means(self) -> list[float]:
        """Compute the mean of each feature."""
        mean_exprs = (
            f"avg({value})" for value in cast_to_double_sql(self.rows, self.names)
        )
        return list(self.rows.selectExpr(*mean_exprs).first())

    def materialized(self) -> "FeatureMatrix":
        """Return a materialized copy of the matrix to avoid recomputing it on every pass."""
        return replace(self, rows=materialize(self.rows, "feature-matrix"))

    def spread_over_cores(self) -> "FeatureMatrix":
        """Repartition the matrix evenly across cores if it has more partitions than cores.

        Each task adds overhead and a set of partial sums to every pass, and a partial final wave
        of tasks leaves cores idle. Over hundreds of passes, this costs more than one shuffle.
        """
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        partitions_per_core = self.rows.rdd.getNumPartitions() / n_cores
        if partitions_per_core <= 1:
            return self
        n_tasks = n_cores * math.ceil(partitions_per_core / _MAX_PARTITIONS_PER_TASK)
        return replace(self, rows=self.rows.repartition(n_tasks))

    def with_folds(
        self,
        k: int = DEFAULT_FOLDS,
        seed: int = DEFAULT_SEED,
        group_by_key: bool = False,
    ) -> "FeatureMatrix":
        """Add a ``fold`` column that splits rows evenly, even with duplicate keys or rows.

        With ``group_by_key``, split by key instead, so no account leaks between training and test
        data. Rows with a null key are then grouped by a hash of their features.
        """
        df, key = self.rows, self.key
        if not (self.unique_keys or group_by_key):
            df, key = with_row_keys(df, key)
        unique_keys = self.unique_keys or not group_by_key
        fold_key = col(quote(key)).cast("string")
        if not unique_keys:
            fold_key = coalesce(
                fold_key, xxhash64(*map(quote, self.names)).cast("string")
            )
        df = assign_folds(df, fold_key, k, seed, unique_keys)
        return replace(self, rows=df, key=key, unique_keys=unique_keys, n_folds=k)
