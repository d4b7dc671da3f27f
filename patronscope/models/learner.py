"""Classifier interface for cross-validation, with an adapter for ``pyspark.ml`` estimators."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from patronscope.functions.flags import threshold_flag
from patronscope.models.matrix import FEATURES, FeatureMatrix
from patronscope.operators.folds import FOLD

PROBABILITY = "probability"
PREDICTION = "prediction"


class FitSpec(NamedTuple):
    """A learner and its training folds. If ``folds`` is ``None``, it trains on all rows."""

    learner: Any
    folds: Collection[int] | None = None


class Learner(ABC):
    """Base class for a binary classifier and its hyperparameters."""

    def fit(self, matrix: FeatureMatrix):
        """Fit a model on all rows."""
        return self.fit_together(matrix, [FitSpec(self)])[0]

    @staticmethod
    @abstractmethod
    def fit_together(matrix: FeatureMatrix, fit_specs: Sequence[FitSpec]) -> list:
        """Fit one independent model per spec, sharing passes over the data where possible."""

    @staticmethod
    @abstractmethod
    def predict_folds(matrix: FeatureMatrix, models: Mapping[int, Any]) -> DataFrame:
        """Score each row with the model for its fold and drop the feature columns."""


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` that is 1 if it exceeds 0.5."""
    scored_df = df.withColumn(PROBABILITY, probability)
    return scored_df.withColumn(PREDICTION, threshold_flag(PROBABILITY, 0.5))


@dataclass(frozen=True)
class SparkMLLearner(Learner):
    """Adapter for any probabilistic ``pyspark.ml`` classifier with default column names."""

    estimator: Estimator

    @staticmethod
    def fit_together(matrix: FeatureMatrix, fit_specs: Sequence[FitSpec]) -> list:
        df = _with_ml_vectors(matrix)
        return [
            learner.estimator.fit(
                df if folds is None else df.filter(col(FOLD).isin(*folds))
            )
            for learner, folds in fit_specs
        ]

    @staticmethod
    def predict_folds(matrix: FeatureMatrix, models: Mapping[int, Any]) -> DataFrame:
        df = _with_ml_vectors(matrix)
        scored_df = reduce(
            DataFrame.unionByName,
            (
                model.transform(df.filter(col(FOLD) == fold))
                for fold, model in models.items()
            ),
        )
        scored_df = with_prediction(scored_df, vector_to_array(PROBABILITY)[1])
        return scored_df.select(*df.columns, PROBABILITY, PREDICTION).drop(FEATURES)


def _with_ml_vectors(matrix: FeatureMatrix) -> DataFrame:
    return matrix.vectors().withColumn(FEATURES, array_to_vector(FEATURES))
