"""Test the estimators on small synthetic feature matrices."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from patronscope.models.blocks import Blocks
from patronscope.models.logistic import LogisticRegression
from patronscope.models.matrix import FeatureMatrix
from patronscope.operators.columns import select_columns
from tests import plain_models

_rng = np.random.default_rng(3)
_count, _level, _noise = _rng.integers(0, 12, (3, 600))
# Columns: a count, a second count scaled to billions, noise, a constant and a duplicate of the first.
FEATURES = np.column_stack([_count, _level * 2.0**30, _noise - 5, np.ones(600), _count])
LABELS = (_count + 6 * (_level > 7) + _rng.normal(0, 2, 600) > 9).astype(int)


def create_training_df(spark, features=FEATURES, labels=LABELS):
    rows = [
        (row_id, int(label), *map(float, x))
        for row_id, (label, x) in enumerate(zip(labels, features))
    ]
    feature_schema = ", ".join(
        f"`x.{index}` double" for index in range(len(features[0]))
    )
    return spark.createDataFrame(rows, f"id int, label int, {feature_schema}")


def create_feature_matrix(spark, features=FEATURES, labels=LABELS) -> FeatureMatrix:
    return FeatureMatrix.assemble(
        create_training_df(spark, features, labels), "id"
    ).materialized()


def repartition_matrix(matrix: FeatureMatrix, n_partitions: int) -> FeatureMatrix:
    return replace(matrix, rows=matrix.rows.repartition(n_partitions))


def collect_probabilities(scored_df) -> np.ndarray:
    return np.array(
        [prob for _, prob in sorted(scored_df.select("id", "probability").collect())]
    )


@pytest.fixture(scope="module")
def matrix(spark):
    return create_feature_matrix(spark)


@pytest.mark.parametrize("c", [0.01, 10])
def test_logistic_weights_minimize_regularized_loss(spark, matrix, c):
    model = LogisticRegression(c).fit(matrix)
    expected_weights = plain_models.fit_logistic(FEATURES, LABELS, c)
    assert [*model.weights, model.intercept] == pytest.approx(
        expected_weights, rel=1e-5, abs=0
    )
    probs = collect_probabilities(model.predict(create_training_df(spark)))
    assert probs == pytest.approx(
        plain_models.probabilities(FEATURES, expected_weights), abs=1e-6
    )


def test_logistic_fit_handles_outliers_and_separable_labels(spark):
    features = np.array([[-1e9, 3], [-2, 1e7], [-1, 0], [1, -4], [3, 1e3], [5e11, 2]])
    labels = np.array([0, 0, 0, 1, 1, 1])
    model = LogisticRegression().fit(create_feature_matrix(spark, features, labels))
    weights = np.array([*model.weights, model.intercept])

    def objective(w):
        probs = plain_models.probabilities(features, w)
        return len(labels) * plain_models.log_loss(labels, probs) + w @ w / 2

    perturbed_weights = weights + np.random.default_rng(0).normal(size=(500, 3)) * [
        0.1,
        1e-8,
        0.1,
    ]
    assert objective(weights) <= 1.001 * min(map(objective, perturbed_weights))


def test_vector_metadata_includes_feature_names(matrix):
    vectors_df = matrix.vectors()
    assert vectors_df.schema["features"].metadata == {
        "names": [f"x.{n}" for n in range(5)]
    }
    assert vectors_df.filter("id = 7").first() == (7, LABELS[7], FEATURES[7].tolist())


@pytest.mark.parametrize("batch_rows", [10_000, 100_000])
def test_block_size_is_bounded_for_large_partitions_and_batches(
    spark, settings, batch_rows
):
    feature_exprs = (f"id + {n}D AS x{n}" for n in range(56))
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id", "id % 2 AS label", *feature_exprs
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        with Blocks(FeatureMatrix.assemble(df, "id"), dict) as blocks:
            sizes = blocks._cached.map(lambda block: block["features"].nbytes).collect()
    assert sum(sizes) == 60_000 * 56 * 8 and max(sizes) <= 8 << 20
