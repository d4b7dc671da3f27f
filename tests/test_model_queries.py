"""Test model queries with default settings against in-memory reference fits and held-out metrics."""

import logging
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from patronscope.patrons.experiments import FEATURE_GROUPS
from patronscope.plans import features_sql, histories_sql, modelling, quality, steps_sql
from patronscope.plans.streams import stream_scoring
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.plain_models import area_under_roc, fit_logistic, log_loss, probabilities

FEATURE_NAMES = features_sql.FEATURE_COLUMNS


def fetch_sorted_pandas(data_dir: str, sql: str):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df().sort_values("account_id")


def to_sorted_pandas(df):
    return df.toPandas().sort_values("account_id")


@pytest.fixture(scope="module")
def known(spark, medium_dir):
    """Return the training data and reference results from an in-memory logistic regression."""
    training_pdf = fetch_sorted_pandas(medium_dir, features_sql.MODEL_READY_FEATURES)
    scoring_pdf = fetch_sorted_pandas(medium_dir, features_sql.SCORING_FEATURES)
    features = training_pdf[FEATURE_NAMES].to_numpy(float)
    labels = training_pdf.label.to_numpy()
    folds = to_sorted_pandas(modelling.kfold_assign(spark, medium_dir)).fold.to_numpy()
    weights = fit_logistic(features, labels)

    def predict_out_of_fold(c: float = 1.0, names=FEATURE_NAMES) -> np.ndarray:
        selected = training_pdf[list(names)].to_numpy(float)
        probs = np.zeros(len(labels))
        for mask in (folds == fold for fold in range(1, 6)):
            probs[mask] = probabilities(
                selected[mask], fit_logistic(selected[~mask], labels[~mask], c)
            )
        return probs

    def compute_fold_scores(probs: np.ndarray) -> np.ndarray:
        fold_data = [
            (labels[folds == fold], probs[folds == fold]) for fold in range(1, 6)
        ]
        return np.array(
            [(((p > 0.5) == y).mean(), log_loss(y, p)) for y, p in fold_data]
        )

    scores = dict(
        zip(
            scoring_pdf.account_id,
            probabilities(scoring_pdf[FEATURE_NAMES].to_numpy(float), weights),
        )
    )
    return SimpleNamespace(
        features=features,
        labels=labels,
        folds=folds,
        weights=weights,
        majority=max(labels.mean(), 1 - labels.mean()),
        held_out=predict_out_of_fold,
        fold_scores=compute_fold_scores,
        scores=scores,
        scoring=scoring_pdf,
    )


def test_logistic_fit(spark, medium_dir, known):
    weights = dict(modelling.logistic_fit(spark, medium_dir).collect())
    assert weights == pytest.approx(
        dict(zip([*FEATURE_NAMES, "intercept"], known.weights)), rel=1e-4
    )


def test_fitted_predictions(spark, medium_dir, known):
    scored_pdf = to_sorted_pandas(modelling.fitted_predictions(spark, medium_dir))
    expected = probabilities(known.features, known.weights)
    assert scored_pdf.probability.to_numpy() == pytest.approx(expected, abs=1e-6)


def test_logistic_held_out_predictions(spark, medium_dir, known):
    scored_pdf = to_sorted_pandas(
        modelling.logistic_held_out_predictions(spark, medium_dir)
    )
    assert scored_pdf.probability.to_numpy() == pytest.approx(
        known.held_out(), abs=1e-6
    )
    assert (scored_pdf.fold == known.folds).all() and (
        scored_pdf.label == known.labels
    ).all()
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    assert area_under_roc(known.labels, scored_pdf.probability.to_numpy()) > 0.85


def test_logistic_fold_scores(spark, medium_dir, known):
    scores_pdf = (
        modelling.logistic_fold_scores(spark, medium_dir).toPandas().sort_values("fold")
    )
    expected = known.fold_scores(known.held_out())
    assert scores_pdf[["accuracy", "log_loss"]].to_numpy() == pytest.approx(
        expected, rel=1e-4
    )


def test_threshold_sweep(spark, medium_dir, known):
    probs = known.held_out()
    positive = known.labels == 1
    expected = []
    for threshold_pct in range(5, 100, 5):
        predicted = probs > threshold_pct / 100
        n_predicted, tp, n_positive = (
            int(x.sum()) for x in (predicted, predicted & positive, positive)
        )
        metrics = (
            tp / max(n_predicted, 1),
            tp / n_positive,
            float((predicted == positive).mean()),
        )
        expected.append(
            (threshold_pct, len(probs), n_positive, n_predicted, tp, *metrics)
        )
    assert_same_rows(
        collect_rows(modelling.decision_threshold_sweep(spark, medium_dir)), expected
    )


def test_held_out_auc(spark, medium_dir, known):
    probs = known.held_out()
    auc_rows = sorted(modelling.held_out_auc(spark, medium_dir).collect())
    fold_masks = [known.folds == fold for fold in range(1, 6)]
    expected = [area_under_roc(known.labels[mask], probs[mask]) for mask in fold_masks]
    assert [row.auc for row in auc_rows] == pytest.approx(expected, abs=1e-3)
    assert [row.n_positive for row in auc_rows] == [
        known.labels[mask].sum() for mask in fold_masks
    ]


def test_calibration(spark, medium_dir, known):
    probs = known.held_out()
    bins = modelling.probability_calibration(spark, medium_dir).collect()
    assert sum(row.n_accounts for row in bins) == len(probs)
    for bin_number, *metrics in bins:
        mask = np.minimum(probs * 10 // 1, 9) == bin_number - 1
        expected = [mask.sum(), probs[mask].mean(), known.labels[mask].mean()]
        assert metrics == pytest.approx(expected, abs=1e-6)


def test_regularization_search(spark, medium_dir, known):
    results = sorted(modelling.logistic_penalty_search(spark, medium_dir).collect())
    assert [row[:2] for row in results] == [(1, 0.01), (2, 0.1), (3, 1), (4, 10)]
    best = max(results, key=lambda row: row.mean_accuracy)
    for row in results:
        accuracies = known.fold_scores(known.held_out(row.c))[:, 0]
        assert row[3:6] == pytest.approx(
            (accuracies.mean(), accuracies.min(), accuracies.max())
        )
        assert (row.n_rows, row.is_best) == (len(known.labels), row is best)
    assert best.mean_accuracy > known.majority


def test_feature_groups(spark, medium_dir, known):
    results = (
        modelling.feature_group_comparison(spark, medium_dir)
        .orderBy("n_features")
        .collect()
    )
    assert [row.n_features for row in results] == [5, 9, 20, 26, 56]
    assert [row.feature_set for row in results] == [*FEATURE_GROUPS, "postal"]
    ordered_features = list(
        dict.fromkeys([*sum(FEATURE_GROUPS.values(), ()), *FEATURE_NAMES])
    )
    for row in results:
        expected = known.fold_scores(
            known.held_out(names=ordered_features[: row.n_features])
        ).mean(axis=0)
        assert (row.mean_accuracy, row.mean_log_loss) == pytest.approx(
            expected, rel=1e-4
        )


def test_backtest(spark, data_dir):
    by_year = dict(
        tuple(
            fetch_sorted_pandas(data_dir, histories_sql.HISTORY_BY_CUTOFF).groupby(
                "target_year"
            )
        )
    )
    expected = []
    for year in (2011, 2012, 2013):
        train, test = (by_year[y].iloc[:, 2:].to_numpy(float) for y in (year - 1, year))
        predicted = (
            probabilities(test[:, :-1], fit_logistic(train[:, :-1], train[:, -1])) > 0.5
        )
        positive_rate = float(test[:, -1].mean())
        accuracy = float((predicted == test[:, -1]).mean())
        expected.append(
            (
                year,
                len(test),
                int(test[:, -1].sum()),
                max(positive_rate, 1 - positive_rate),
                accuracy,
            )
        )
    assert_same_rows(collect_rows(modelling.season_backtest(spark, data_dir)), expected)


@pytest.mark.parametrize("query", [modelling.score_unlabelled_accounts, stream_scoring])
def test_unlabelled_account_scores(spark, medium_dir, known, query):
    scored_rows = query(spark, medium_dir).collect()
    assert len(scored_rows) == len(known.scores)
    assert dict(row[:2] for row in scored_rows) == pytest.approx(known.scores, abs=1e-6)
    assert all(row.prediction == (row.probability > 0.5) for row in scored_rows)


def test_top_prospects(spark, medium_dir, known):
    states_pdf = fetch_sorted_pandas(medium_dir, steps_sql.ACCOUNT_STATES).fillna(
        "unknown"
    )
    state_by_account = dict(zip(states_pdf.account_id, states_pdf.billing_state))
    scores_by_state = defaultdict(list)
    for account_id, prob in sorted(known.scores.items(), key=lambda item: -item[1]):
        scores_by_state[state_by_account[account_id]].append(prob)
    prospects = sorted(modelling.top_prospects(spark, medium_dir).collect())
    assert Counter(row[0] for row in prospects) == {
        s: min(20, len(scores)) for s, scores in scores_by_state.items()
    }
    assert prospects == sorted(
        prospects, key=lambda row: (row[0], -row.probability, row.account_id)
    )
    for state, rank, account_id, prob in prospects:
        assert state == state_by_account[account_id]
        assert prob == pytest.approx(known.scores[account_id], abs=1e-6)
        assert prob == pytest.approx(scores_by_state[state][rank - 1], abs=1e-6)


def test_score_reasons(spark, medium_dir, known):
    contributions = (
        known.scoring[FEATURE_NAMES].to_numpy(float) - known.features.mean(0)
    ) * known.weights[:-1]
    reasons_pdf = modelling.score_reasons(spark, medium_dir).toPandas()
    reasons_pdf = reasons_pdf.sort_values(["account_id", "position"])
    assert list(reasons_pdf.account_id) == list(known.scoring.account_id.repeat(3))
    feature_indices = (
        reasons_pdf.feature.map(FEATURE_NAMES.index).to_numpy().reshape(-1, 3)
    )
    for expected in (
        -np.sort(-contributions)[:, :3],
        np.take_along_axis(contributions, feature_indices, axis=1),
    ):
        assert reasons_pdf.effect.to_numpy() == pytest.approx(
            expected.ravel(), rel=1e-4
        )


def test_feature_correlations(spark, medium_dir, known):
    columns = dict(zip(FEATURE_NAMES, known.features.T))
    expected = [
        (
            x_name,
            y_name,
            float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None,
        )
        for (x_name, x), (y_name, y) in combinations(sorted(columns.items()), 2)
    ]
    assert_same_rows(
        collect_rows(quality.feature_correlations(spark, medium_dir)), expected
    )
