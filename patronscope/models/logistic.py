"""L2-regularized logistic regression using Newton's method.

The objective is ``c`` times the total log loss plus half the squared L2 norm of the weights,
including the intercept, on unscaled features. MLlib does not regularize the intercept, and its
first-order solver needs hundreds of passes when feature scales range from fractions to billions.
Newton's method is scale-invariant and needs about a dozen passes, shared across all folds and
regularization strengths. Each pass returns an (n_features, n_features) Hessian per model, so it
suits tables of up to a few thousand columns.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from patronscope.functions.expressions import quote, text_literal
from patronscope.models.blocks import (
    Block,
    Blocks,
    BlockAggregator,
    Sums,
    pickle_module_by_value,
)
from patronscope.models.learner import FitSpec, Learner, with_prediction
from patronscope.models.matrix import FeatureMatrix, cast_to_double_sql
from patronscope.operators.folds import FOLD

pickle_module_by_value(__name__)

_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one weight per feature, in its original units."""

    feature_names: Sequence[str]
    weights: Sequence[float]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to a DataFrame with one column per feature."""
        return with_prediction(df, _sigmoid(self._score_sql(df)))

    def reasons(
        self, df: DataFrame, key: str, baseline: Sequence[float], n: int = 3
    ) -> DataFrame:
        """Return the ``n`` features that increase each row's score most relative to ``baseline``.

        ``effect`` is the weight times the difference from the baseline value, in log odds.
        """
        terms = zip(
            self.feature_names,
            self.weights,
            cast_to_double_sql(df, self.feature_names),
            baseline,
        )
        effects = ", ".join(
            f"struct({weight!r}D * ({base_value!r}D - {value}) AS loss, {text_literal(name)} AS feature)"
            for name, weight, value, base_value in terms
        )
        top_df = df.selectExpr(
            quote(key), f"posexplode(slice(sort_array(array({effects})), 1, {n}))"
        )
        return top_df.selectExpr(
            quote(key), "pos + 1 AS position", "col.feature", "-col.loss effect"
        )

    def to_json(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return vars(self).copy()

    @classmethod
    def from_json(cls, state: dict) -> "LogisticModel":
        """Restore a model from the output of :meth:`to_json`."""
        return cls(**state)

    def _score_sql(self, df: DataFrame) -> str:
        pairs = zip(self.weights, cast_to_double_sql(df, self.feature_names))
        terms = [f"{weight!r}D * {value}" for weight, value in pairs if weight]
        return _sum_sql([f"{self.intercept!r}D", *terms])


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a sum as a balanced tree, since Spark resolves chained additions in quadratic time."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]


def _sigmoid(score_sql: str) -> Column:
    return expr(f"1 / (1 + exp(-({score_sql})))")


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Logistic regression with inverse regularization strength ``c`` and optional ``features`` subset.

    Training stops when the objective is within a relative ``tolerance`` of its minimum.
    """

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-9
    features: Sequence[str] | None = None

    def __post_init__(self):
        if self.c <= 0:
            raise ValueError(f"c must be positive, not {self.c}")

    @staticmethod
    def fit_together(
        matrix: FeatureMatrix, fit_specs: Sequence[FitSpec]
    ) -> list[LogisticModel]:
        solvers = [_NewtonSearch(matrix.names, *spec) for spec in fit_specs]
        with Blocks(matrix, _append_intercept, _sort_by_fold) as blocks:
            while requests := {
                i: solver.request()
                for i, solver in enumerate(solvers)
                if not solver.done
            }:
                for i, sums in blocks.add_up(
                    BlockAggregator(_compute_loss_terms), requests
                ).items():
                    solvers[i].advance(sums)
        return [solver.model() for solver in solvers]

    @staticmethod
    def predict_folds(
        matrix: FeatureMatrix, models: Mapping[int, LogisticModel]
    ) -> DataFrame:
        is_used = np.any([model.weights for model in models.values()], axis=0)
        weights_by_fold = {
            fold: [*compress(m.weights, is_used), m.intercept]
            for fold, m in models.items()
        }
        # Inlining a separate sum for every fold makes the generated method too large to compile.
        weight_cases = " ".join(
            f"WHEN {fold} THEN array({', '.join(f'{weight!r}D' for weight in fold_weights)})"
            for fold, fold_weights in weights_by_fold.items()
        )
        values = ", ".join(
            [*compress(cast_to_double_sql(matrix.rows, matrix.names), is_used), "1D"]
        )
        terms = f"zip_with(array({values}), CASE {FOLD} {weight_cases} END, (x, w) -> x * w)"
        probability = _sigmoid(f"aggregate({terms}, 0D, (sum, term) -> sum + term)")
        return with_prediction(matrix.rows, probability).drop(*matrix.names)


def _append_intercept(block: Block) -> Block:
    features = np.vstack([block["features"], np.ones(len(block["label"]))])
    return {"features": features, "label": block["label"], "fold": block["fold"]}


def _sort_by_fold(block: Block) -> Block:
    order = np.argsort(block["fold"], kind="stable")
    return {name: values.take(order, axis=-1) for name, values in block.items()}


def _compute_loss_terms(
    folds: Collection[int] | None,
    columns: np.ndarray,
    weights: np.ndarray,
    block: Block,
) -> Sums:
    """Compute the log loss, gradient and Hessian for the block's rows in ``folds``.

    The block is sorted by fold, so these rows form a few contiguous runs. Only ``columns`` are read.
    """
    fold_mask = np.isin(block["fold"], list(folds or ()), invert=folds is None)
    runs = np.flatnonzero(np.diff(fold_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    loss = 0.0
    gradient = np.zeros(len(columns))
    hessian = np.zeros((len(columns), len(columns)))
    for start, end in runs:
        x = block["features"][columns, start:end]
        label = block["label"][start:end]
        score = weights @ x
        min_odds = np.exp(-np.abs(score))
        loss += (np.maximum(score * (1 - 2 * label), 0) + np.log1p(min_odds)).sum()
        gradient += x @ (np.where(score > 0, 1, min_odds) / (1 + min_odds) - label)
        x *= np.sqrt(min_odds) / (1 + min_odds)
        hessian += x @ x.T
    return [loss, gradient, hessian]


class _NewtonSearch:
    """Newton solver for one model, with backtracking line search. Each pass evaluates ``trial``."""

    def __init__(self, names: Sequence[str], settings: LogisticRegression, folds):
        selected_features = names if settings.features is None else settings.features
        self.names = names
        self.settings = settings
        self.folds = folds
        self.columns = np.array([*map(names.index, selected_features), len(names)])
        self.weights = self.step = np.zeros(len(self.columns))
        self.objective = np.inf
        self.expected_decrease = 0.0
        self.iterations, self.done = 0, False

    @property
    def trial(self) -> np.ndarray:
        return self.weights + self.step

    def request(self) -> tuple:
        return self.folds, self.columns, self.trial

    def advance(self, sums: Sums) -> None:
        trial = self.trial
        loss, gradient, hessian = (self.settings.c * terms for terms in sums)
        objective = loss + trial @ trial / 2
        if objective <= self.objective - _SUFFICIENT_DECREASE * self.expected_decrease:
            gradient = gradient + trial
            hessian = hessian + np.eye(len(trial))
            self.weights, self.objective = trial, objective
            self.step = -_solve_preconditioned(hessian, gradient)
            self.expected_decrease = -gradient @ self.step
        else:
            self.step, self.expected_decrease = (
                self.step / 2,
                self.expected_decrease / 2,
            )
        self.iterations += 1
        converged = self.expected_decrease <= self.settings.tolerance * self.objective
        self.done = converged or self.iterations >= self.settings.max_iterations
        if converged:
            self.weights = self.trial

    def model(self) -> LogisticModel:
        weights = np.zeros(len(self.names) + 1)
        weights[self.columns] = self.weights
        return LogisticModel(
            list(self.names), weights[:-1].tolist(), float(weights[-1])
        )


def _solve_preconditioned(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve with Jacobi preconditioning to avoid precision loss from differing feature scales."""
    scale = 1 / np.sqrt(np.diag(hessian))
    return (
        scale * np.linalg.lstsq(hessian * np.outer(scale, scale), scale * gradient)[0]
    )
