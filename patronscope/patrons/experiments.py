"""Subscription model experiments: baselines, regularization, feature groups and backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from patronscope.functions.flags import presence_flag
from patronscope.models.logistic import LogisticRegression
from patronscope.models.matrix import FeatureMatrix
from patronscope.models.metrics import accuracy, confusion_counts
from patronscope.models.validation import (
    MODEL,
    compare_models,
    cross_validate,
    held_out_predictions,
)
from patronscope.operators.aggregate import row_count, summarize, summarize_columns
from patronscope.operators.folds import FOLD
from patronscope.patrons.accounts import get_labelled_accounts
from patronscope.patrons.backtest import (
    OUTCOME,
    PAST_YEARS,
    build_point_in_time_features,
)
from patronscope.patrons.concerts import CONCERT_MEASURES
from patronscope.patrons.seasons import TARGET_YEAR
from patronscope.patrons.subscriptions import get_subscribers_for_year
from patronscope.patrons.tickets import TICKET_MEASURES
from patronscope.sources.schemas import ACCOUNT_ID, LABEL
from patronscope.sources.tables import PatronTables
from patronscope.workspace import materialize

# Features grouped by source. All unlisted features are postal features.
FEATURE_GROUPS = {
    "donations": (
        "amount_donated_2013",
        "amount_donated_lifetime",
        "no_donations_lifetime",
        "has_donated",
        "first_donated_freq",
    ),
    "subscriptions": (
        "total_seats",
        "num_seasons",
        "has_subscription_history",
        "last_season_freq",
    ),
    "tickets": (*TICKET_MEASURES.outputs, "has_ticket_history"),
    "concerts": tuple(CONCERT_MEASURES.outputs),
}


def evaluate_baselines(
    tables: PatronTables, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Return accuracy and confusion counts for three baselines any trained model should beat.

    The baselines predict the majority class, that last season's subscribers renew, and that
    donors subscribe.
    """
    recent = get_subscribers_for_year(tables.subscriptions, target_year - 1).withColumn(
        "recent", lit(1)
    )
    majority_label = tables.train.selectExpr(
        f"IF(2 * sum({LABEL}) > count(1), 1, 0)"
    ).scalar()
    rules = {
        "majority": majority_label,
        "renewal": presence_flag("recent"),
        "donor": presence_flag("first_donated"),
    }
    predictions = (
        get_labelled_accounts(tables)
        .join(recent, ACCOUNT_ID, "left")
        .withColumns(rules)
    )
    measures = confusion_counts("value") | {"accuracy": accuracy("value")}
    scores = summarize_columns(predictions, list(rules), measures, as_type="int")
    return scores.withColumnRenamed("column_name", "rule")


def tune_regularization(
    matrix: FeatureMatrix, candidates: Sequence[float] = (0.01, 0.1, 1.0, 10.0)
) -> DataFrame:
    """Cross-validate each ``c`` and flag the best by mean accuracy. Ties go to the smallest c."""
    estimators = {
        str(n): LogisticRegression(c) for n, c in enumerate(candidates, start=1)
    }
    scores = materialize(
        compare_models(cross_validate(matrix, estimators)), "candidate-scores"
    )
    results = scores.selectExpr(
        f"CAST({MODEL} AS INT) AS candidate",
        f"element_at(array({', '.join(f'{c!r}D' for c in candidates)}), candidate) AS c",
        "n_rows",
        "mean_accuracy",
        "min_accuracy",
        "max_accuracy",
    )
    best = results.selectExpr(
        "min_by(candidate, struct(-mean_accuracy, c, candidate))"
    ).scalar()
    return results.withColumn("is_best", col("candidate") == best)


def compare_feature_groups(matrix: FeatureMatrix) -> DataFrame:
    """Cross-validate models on cumulative feature sets, adding one feature group at a time."""
    feature_sets, cumulative = {}, ()
    for name, features in FEATURE_GROUPS.items():
        feature_sets[name] = cumulative = (*cumulative, *features)
    feature_sets["postal"] = matrix.names
    estimators = {
        name: LogisticRegression(features=cols) for name, cols in feature_sets.items()
    }
    size_cases = " ".join(
        f"WHEN '{name}' THEN {len(cols)}" for name, cols in feature_sets.items()
    )
    return compare_models(cross_validate(matrix, estimators)).selectExpr(
        f"{MODEL} AS feature_set",
        f"CASE {MODEL} {size_cases} END AS n_features",
        "n_rows",
        "mean_accuracy",
        "mean_log_loss",
    )


def backtest(tables: PatronTables, years: Sequence[int] = PAST_YEARS) -> DataFrame:
    """Evaluate each year after the first with a model trained on the previous year."""
    histories = build_point_in_time_features(
        tables.accounts, tables.subscriptions, tables.tickets, years
    )
    examples = histories.withColumnsRenamed({"target_year": FOLD, OUTCOME: LABEL})
    matrix = FeatureMatrix.assemble(examples, ACCOUNT_ID, keep=[FOLD]).materialized()
    splits = {
        test_year: [train_year] for train_year, test_year in zip(years, years[1:])
    }
    predictions = held_out_predictions(
        matrix, {"logistic": LogisticRegression()}, splits
    )
    return summarize(
        predictions.withColumnRenamed(FOLD, "test_year"),
        "test_year",
        n_accounts=row_count(),
        n_positive=F.sum(LABEL),
        majority_accuracy=expr(f"greatest(avg({LABEL}), avg(1 - {LABEL}))"),
        accuracy=accuracy(),
    )
