"""Fold assignment, model training, evaluation and scoring queries."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.flags import presence_flag
from patronscope.jobs.evaluation import LEARNERS
from patronscope.jobs.scoring import (
    get_top_prospects,
    score_unlabelled,
    train_model,
    write_scores,
)
from patronscope.models import reports
from patronscope.models.boosting import BoostedTrees
from patronscope.models.learner import PREDICTION, Learner
from patronscope.models.logistic import LogisticRegression
from patronscope.models.matrix import FeatureMatrix
from patronscope.models.metrics import (
    accuracy,
    area_under_roc,
    calibration,
    sweep_thresholds,
)
from patronscope.models.saving import load_model
from patronscope.models.validation import (
    MODEL,
    compare_models,
    cross_validate,
    held_out_predictions,
)
from patronscope.operators.aggregate import row_count, summarize
from patronscope.operators.folds import FOLD, assign_folds, split_folds
from patronscope.patrons import experiments
from patronscope.patrons.accounts import get_unlabelled_accounts
from patronscope.patrons.features import FeatureBuilder
from patronscope.plans.features import account_base, model_ready_features
from patronscope.sources.schemas import ACCOUNT_ID
from patronscope.sources.store import Store
from patronscope.sources.tables import PatronTables, read_table
from patronscope.workspace import materialize, create_scratch_dir


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign labelled accounts to five shuffled, equally sized folds."""
    return assign_folds(
        read_table(spark, data_dir, "train"), ACCOUNT_ID, unique_keys=True
    )


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation sets for each of the five folds."""
    return split_folds(kfold_assign(spark, data_dir))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and confusion matrix counts for three rule-based baselines."""
    return experiments.evaluate_baselines(PatronTables.read(spark, data_dir))


def subscriber_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of predicting that past subscribers resubscribe, by donor status."""
    predictions = account_base(spark, data_dir).withColumns(
        {
            PREDICTION: presence_flag("total_seats"),
            "has_donated": presence_flag("first_donated"),
        }
    )
    return summarize(
        predictions, "has_donated", n_accounts=row_count(), accuracy=accuracy()
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled accounts and return its weights."""
    return reports.weight_table(
        spark, LogisticRegression().fit(_build_feature_matrix(spark, data_dir))
    )


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees on all labelled accounts; return training loss per iteration."""
    model_store = _train_and_save_model(
        spark, FeatureBuilder(PatronTables.read(spark, data_dir)), BoostedTrees()
    )
    return reports.learning_curve(spark, load_model(model_store))


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees and rank the features by gain."""
    return reports.importance_table(
        spark, BoostedTrees().fit(_build_feature_matrix(spark, data_dir))
    )


def fitted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample logistic regression predictions.

    Compare these with the out-of-fold predictions to measure overfitting.
    """
    features = materialize(model_ready_features(spark, data_dir), "features")
    model = LogisticRegression().fit(FeatureMatrix.assemble(features, ACCOUNT_ID))
    return model.predict(features).drop(*model.feature_names)


def logistic_held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold logistic regression predictions from five-fold cross-validation."""
    return _predict_held_out(spark, data_dir, LogisticRegression())


def boosted_held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold boosted tree predictions from five-fold cross-validation."""
    return _predict_held_out(spark, data_dir, BoostedTrees())


def logistic_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic regression accuracy and log loss for each of the five folds."""
    return cross_validate(
        _build_feature_matrix(spark, data_dir).with_folds(),
        {"logistic": LogisticRegression()},
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both classifiers on the same folds by log loss and mean, min and max accuracy."""
    return compare_models(
        cross_validate(_build_feature_matrix(spark, data_dir).with_folds(), LEARNERS)
    )


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold precision, recall and accuracy at thresholds from 5% to 95%."""
    return sweep_thresholds(logistic_held_out_predictions(spark, data_dir))


def held_out_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic regression's ROC AUC on each held-out fold."""
    return area_under_roc(logistic_held_out_predictions(spark, data_dir), FOLD)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by computing the positive rate in ten out-of-fold probability bins."""
    return calibration(logistic_held_out_predictions(spark, data_dir))


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold accuracy for four regularization strengths and flag the best."""
    return experiments.tune_regularization(
        _build_feature_matrix(spark, data_dir).with_folds()
    )


def feature_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from subscription, ticket, concert and postal features over donations alone."""
    return experiments.compare_feature_groups(
        _build_feature_matrix(spark, data_dir).with_folds()
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy over three seasons, training on one season and predicting the next."""
    return experiments.backtest(PatronTables.read(spark, data_dir))


def score_unlabelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression, score the unlabelled accounts and write the scores."""
    builder = FeatureBuilder(PatronTables.read(spark, data_dir))
    model_store = _train_and_save_model(spark, builder, LogisticRegression())
    return write_scores(
        builder, model_store, f"{create_scratch_dir(spark, 'scoring')}/scores"
    )


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 unlabelled accounts most likely to subscribe in each billing state."""
    builder = FeatureBuilder(PatronTables.read(spark, data_dir))
    model_store = _train_and_save_model(spark, builder, LogisticRegression())
    return get_top_prospects(score_unlabelled(builder, model_store), builder.tables)


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each unlabelled account's score."""
    builder = FeatureBuilder(PatronTables.read(spark, data_dir))
    training = builder.build()
    matrix = FeatureMatrix.assemble(training.features, ACCOUNT_ID).materialized()
    scoring = builder.build(get_unlabelled_accounts(builder.tables), training.maps)
    return (
        LogisticRegression()
        .fit(matrix)
        .reasons(scoring.features, ACCOUNT_ID, matrix.means())
    )


def _build_feature_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    features = model_ready_features(spark, data_dir)
    return FeatureMatrix.assemble(features, ACCOUNT_ID, unique_keys=True).materialized()


def _predict_held_out(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    matrix = _build_feature_matrix(spark, data_dir).with_folds()
    return held_out_predictions(matrix, {"only": learner}).drop(MODEL)


def _train_and_save_model(
    spark: SparkSession, builder: FeatureBuilder, learner: Learner
) -> Store:
    model_store = Store.scratch(spark, "model")
    train_model(builder, learner, model_store)
    return model_store.reopened()
