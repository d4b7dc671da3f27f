"""Score document quality with gradient-boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents. Feature extraction and scoring run
in a single pass, without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from patronscope.llm.batches import map_texts, unflatten
from patronscope.llm.forest import BoostingParams, Forest
from patronscope.llm.frames import hash_sample
from patronscope.llm.statistics import FEATURES, character_classes, features
from patronscope.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble classifier trained on :data:`patronscope.llm.statistics.FEATURES`."""

    forest: Forest

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, using the full text as the only input.

        Null texts are scored as empty texts, whose features are all 0. Identical texts get
        identical scores. Returns one row per input row, including duplicates, and overwrites any
        existing ``score`` column.
        """
        forest = self.forest
        score = _map_features(
            lambda rows: pa.array(forest.probabilities(rows)), "double"
        )
        return docs.withColumn("score", score)


@scratch_scope()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from document text, joining on ``doc_id``.

    At most ``max_training_rows`` labels are sampled by ID hash, and features are computed only for
    those documents. Null IDs, labels other than 0 and 1, and unmatched labels are ignored. Rows
    are not deduplicated. With no training data, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = broadcast(hash_sample(valid_labels, "doc_id", max_training_rows))
    training_df = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    training_df = training_df.select(
        "doc_id",
        "quality",
        _map_features(_to_list_array, "array<double>").alias("features"),
    )
    # Duplicate document IDs can fan out the join, so apply the row limit again.
    sample = hash_sample(
        materialize(training_df, "quality-examples"), "doc_id", max_training_rows
    )
    sample = sample.toArrow()
    rows = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityModel(boosting.fit(rows, sample["quality"].to_numpy()))


def _map_features(
    transform: Callable[[np.ndarray], pa.Array], result_type: str
) -> Column:
    def create_mapper() -> Callable[[pa.Array], pa.Array]:
        classes = character_classes()
        return lambda texts: transform(features(classes, texts))

    return map_texts(create_mapper, result_type)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return unflatten(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
