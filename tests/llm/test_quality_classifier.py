import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from patronscope.llm.forest import BoostingParams
from patronscope.llm.quality_classifier import fit_quality_model
from patronscope.llm.queries import quality_scores, read_documents
from patronscope.llm.statistics import FEATURES, character_classes, features
from tests.llm.documents import collect_by_id, create_docs_df, prose
from tests.plain_models import area_under_roc, fit_predict_boosted_trees

_rng = np.random.default_rng(5)
ROWS = _rng.integers(0, 12, (400, 3)).astype(float)
LABELS = (ROWS[:, 0] + 6 * (ROWS[:, 1] > 7) + _rng.normal(0, 2, 400) > 8).astype(int)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_boosted_trees_match_exhaustive_split_search():
    forest = BoostingParams(n_trees=6, depth=2, learning_rate=0.3, l2_penalty=2).fit(
        ROWS, LABELS
    )
    assert forest.probabilities(ROWS) == pytest.approx(
        fit_predict_boosted_trees(ROWS, LABELS, 6, 0.3, 2, 2), abs=2e-3
    )


def test_binning_continuous_feature_preserves_decision_boundary():
    rows = np.random.default_rng(0).random((5000, 1))
    forest = BoostingParams(n_trees=20, learning_rate=0.5).fit(rows, rows[:, 0] > 0.37)
    assert (forest.probabilities(np.array([[0.36], [0.38]])) > 0.5).tolist() == [
        False,
        True,
    ]


def test_sql_scores_match_numpy_scores(spark):
    forest = BoostingParams(n_trees=10, depth=3).fit(ROWS, LABELS)
    features_df = spark.createDataFrame(pa.table([*ROWS.T], ["a", "b", "c"]))
    scores = (
        features_df.selectExpr(forest.probability_sql(features_df.columns))
        .toArrow()[0]
        .to_numpy()
    )
    assert scores == pytest.approx(forest.probabilities(ROWS))


def test_features_match_hand_computed_values():
    text_features, empty_features = features(
        character_classes(), pa.array(["Go go go!\n## 42,\nGo go go!", ""])
    )
    shares = [2 / 8] * 3 + [1 / 8] * 2
    assert dict(zip(FEATURES, text_features)) == pytest.approx(
        {
            "n_words": 8,
            "mean_word_length": 19 / 8,
            "short_word_share": 1,
            "long_word_share": 0,
            "letterless_word_share": 2 / 8,
            "distinct_word_share": 5 / 8,
            "top_word_share": 2 / 8,
            "word_entropy": -sum(share * np.log2(share) for share in shares),
            "repeat_word_share": 0,
            "words_per_line": 8 / 3,
            "dup_line_share": 1 / 3,
            "symbol_share": 2 / 26,
            "other_share": 2 / 26,
            "lower_share": 10 / 26,
            "upper_share": 2 / 26,
            "digit_share": 2 / 26,
            "space_share": 7 / 26,
            "stop_share": 0,
            "comma_share": 1 / 26,
            "exclamation_share": 2 / 26,
        }
    )
    assert not empty_features.any()


def test_training_sample_respects_max_training_rows(spark, monkeypatch):
    sample_sizes = []
    original_fit = BoostingParams.fit
    monkeypatch.setattr(
        BoostingParams,
        "fit",
        lambda *args: sample_sizes.append(len(args[1])) or original_fit(*args),
    )
    # Odd-numbered documents are synthetic spam.
    docs_df = create_docs_df(
        spark, [prose(n).replace(" ", "$$ " if n % 2 else " ") for n in range(200)]
    )
    labels_df = create_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    model = fit_quality_model(
        docs_df.unionAll(docs_df), labels_df, max_training_rows=80
    )
    assert sample_sizes == [80]
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in model.score(docs_df).collect()
    )


def test_scores_every_edge_case_row(spark, odd_docs):
    labels_df = create_labels_df(
        spark, [(1, 1), (1, 1), (2, None), (3, 0), (4, 7), (None, 1), (99, 0)]
    )
    rows = fit_quality_model(odd_docs, labels_df).score(odd_docs).drop("text").collect()
    assert len(rows) == odd_docs.count()
    assert all(0 < row.score < 1 and row.key == "mine" for row in rows)
    assert len({row.score for row in rows if row.doc_id in (3, 4)}) == 1


def test_handles_empty_input(spark, no_docs, odd_docs):
    model = fit_quality_model(no_docs, create_labels_df(spark, []))
    assert model.score(no_docs).isEmpty()
    assert model.score(odd_docs).select("score").distinct().collect() == [(0.5,)]


def test_held_out_auc_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    predictions = collect_by_id(quality_scores(spark, medium_dir))
    labels_path = f"{medium_dir}/labels.parquet"
    held_out = [
        row
        for row in spark.read.parquet(labels_path).collect()
        if predictions[row.doc_id].held_out
    ]
    true_labels = np.array([row.quality for row in held_out])
    assert (
        area_under_roc(
            true_labels, np.array([predictions[row.doc_id].score for row in held_out])
        )
        > 0.9
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())

    flipped_label = expr(
        "IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - quality, quality)"
    )
    flipped_labels_df = spark.read.parquet(labels_path).withColumn(
        "quality", flipped_label
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_documents(spark, medium_dir).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == predictions
