"""Report the parameters of fitted models as small DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.models.boosting import BoostedModel
from patronscope.models.logistic import LogisticModel


def weight_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return the ``weight`` of each ``feature`` and of the ``intercept``."""
    rows = [*zip(model.feature_names, model.weights), ("intercept", model.intercept)]
    return spark.createDataFrame(rows, "feature string, weight double")


def learning_curve(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return the training log loss and accuracy after each boosting round (``n_trees``)."""
    rows = [
        (n_trees, model.n_rows, *metrics)
        for n_trees, metrics in enumerate(model.history, start=1)
    ]
    schema = "n_trees int, n_rows bigint, log_loss double, accuracy double"
    return spark.createDataFrame(rows, schema)


def importance_table(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Rank features by their share of the total gain, breaking ties by name."""
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [(*item, position) for position, item in enumerate(ranked, start=1)]
    return spark.createDataFrame(
        rows, "feature string, importance double, position int"
    )
