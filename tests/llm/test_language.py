import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from patronscope.llm import language
from patronscope.llm.language import NgramHasher, fit_language_model
from patronscope.llm.queries import predict_languages, read_documents
from tests.comparing import physical_plan
from tests.llm.documents import collect_by_id, create_docs_df, table

TRAINING_DOCS = [
    (0, "The weather is fine and the children play in the garden.", "en"),
    (1, "Which of these houses would you rather live in?", "en"),
    (2, "Das Wetter ist schön und die Kinder spielen im Garten.", "de"),
    (3, "Погода хорошая, и дети играют в саду.", "ru"),
    (4, "Nobody said which language this is.", None),
    (5, "12345", "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, TRAINING_DOCS), NgramHasher(bits=20))


def count_ngrams(text: str) -> Counter:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark, model):
    texts = ["i", "Kinder", "in", "дети!", "e-r", "garden, Garten"]
    predictions = collect_by_id(model.predict(create_docs_df(spark, texts)))
    assert model.languages == ["de", "en", "ru"]
    for doc_id, text in enumerate(texts):
        log_joint = {}
        for lang in model.languages:
            examples = [
                count_ngrams(example)
                for _, example, label in TRAINING_DOCS
                if label == lang
            ]
            ngram_counts = sum(examples, Counter())
            log_joint[lang] = math.log(len(examples)) + sum(
                n
                * math.log(
                    (ngram_counts[ngram] + 0.05) / (ngram_counts.total() + 0.05 * 2**20)
                )
                for ngram, n in count_ngrams(text).items()
            )
        best_lang = max(log_joint, key=log_joint.get)
        posterior = 1 / sum(
            math.exp(value - log_joint[best_lang]) for value in log_joint.values()
        )
        assert predictions[doc_id].lang_pred == best_lang
        assert predictions[doc_id].score == pytest.approx(posterior, abs=1e-4)


def test_long_text_is_not_truncated(spark, model):
    text = "the children play " * 5_000 + "die Kinder spielen " * 50_000
    assert model.predict(create_docs_df(spark, [text])).first().lang_pred == "de"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = model.predict(create_docs_df(spark, [None, "", " 12 ... 😀", "٣"]))
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0)] * 4
    assert "Exchange" not in physical_plan(predictions_df)


def test_breaks_ties_alphabetically(spark):
    duplicates_df = table(spark, [(0, "same", "zz"), (1, "same", "aa")])
    predictions_df = (
        fit_language_model(duplicates_df)
        .predict(duplicates_df)
        .select("lang_pred", "score")
    )
    assert predictions_df.collect() == [("aa", 0.5)] * 2


def test_predicts_every_edge_case_row(odd_docs):
    rows = fit_language_model(odd_docs).predict(odd_docs).drop("text").collect()
    assert (
        len(rows) == odd_docs.count() and Counter(r.lang_pred for r in rows)["und"] == 4
    )
    assert all(0 <= row.score <= 1 and row.key == "mine" for row in rows)


def test_handles_empty_input(model, no_docs, odd_docs):
    assert model.predict(no_docs).isEmpty()
    predictions_df = fit_language_model(no_docs).predict(odd_docs)
    assert predictions_df.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="128 languages"):
        fit_language_model(table(spark, [(n, "text", str(n)) for n in range(129)]))


def test_accuracy_on_held_out_documents(spark, medium_dir, corpus):
    predictions = collect_by_id(predict_languages(spark, medium_dir))
    held_out_ids = [
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert predictions.keys() == corpus.keys()
    assert sorted(
        doc_id for doc_id in predictions if predictions[doc_id].held_out
    ) == sorted(held_out_ids)
    n_correct = sum(
        predictions[doc_id].lang_pred == corpus[doc_id]["lang"]
        for doc_id in held_out_ids
    )
    assert n_correct >= 0.98 * len(held_out_ids)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    masked_lang = expr("IF(crc32(CAST(doc_id AS STRING)) % 4 = 2, 'leak', lang)")
    docs_df = read_documents(spark, small_dir).withColumn("lang", masked_lang)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(predict_languages(spark, str(tmp_path))) == collect_by_id(
        predict_languages(spark, small_dir)
    )


@pytest.mark.parametrize("window", [1, 2, 5, 64])
def test_chunked_ngram_counts_match_unchunked(monkeypatch, window):
    monkeypatch.setattr(language, "_SLICE_BYTES", window)
    hasher = NgramHasher()
    word_chars = language._word_characters()
    for text in (
        "",
        "a",
        "Él  vio, 1234567 — 语言 und Straße!",
        "... aaaaaaaa b c d ..." * 5,
    ):
        doc_indices, *unchunked = hasher.count(word_chars, pa.array([text, "another"]))
        _, *chunked = hasher.count(word_chars, pa.array([text]))
        assert [array.tolist() for array in chunked] == [
            array[doc_indices == 0].tolist() for array in unchunked
        ]
