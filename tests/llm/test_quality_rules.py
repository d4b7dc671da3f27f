import math
import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from patronscope.llm.batches import Words
from patronscope.llm.quality_rules import (
    QualityBounds,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from patronscope.llm.queries import quality_rule_report
from patronscope.llm.settings import quality_rules
from patronscope.llm.statistics import basic_counts
from patronscope.llm.vocabulary import tokenizer_path
from tests.llm.documents import collect_by_id, create_docs_df, prose, table

# Synthetic samples of ordinary prose, keyed by script.
SENTENCES = {
    "latin": "Hier soir, nous avons marché le long de la rivière avant de rentrer à la maison.",
    "cyrillic": "Вчера вечером мы долго гуляли вдоль реки, а потом вернулись домой и пили чай.",
    "greek": "Χθες το βράδυ περπατήσαμε δίπλα στο ποτάμι και μετά γυρίσαμε όλοι στο σπίτι μας.",
    "arabic": "في مساء أمس مشينا طويلا على ضفة النهر ثم عدنا إلى البيت وشربنا الشاي مع الجيران",
    "hebrew": "אתמול בערב הלכנו לאורך הנהר ואחר כך חזרנו הביתה ושתינו תה עם כל השכנים שלנו",
    "indic": "कल शाम हम नदी के किनारे देर तक टहले और फिर घर लौटकर सबने साथ में चाय पी",
    "cjk": "어제 저녁에 우리는 강을 따라 오래 걸었고 그 다음에 집으로 돌아와 함께 차를 마셨다",
}


def counted_by_hand(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


@hypothesis_settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a ", "a ", "a\n", "é ", "\n", "#<", "\x0b", "\xa0", "\r", "😀"]
            )
        ),
        min_size=1,
    )
)
def test_basic_counts_match_reference(fragments):
    texts = pa.array([*map("".join, fragments)])
    counts = basic_counts(texts, Words.split(texts))
    assert [*zip(*counts.values())] == [*map(counted_by_hand, texts.to_pylist())]


def test_token_metrics_match_sentencepiece(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [prose(1), "ꙮ ᚠᚢᚦ runes", *SENTENCES.values()]
    results = collect_by_id(
        evaluate_quality(create_docs_df(spark, texts), QualityRules([path], fence=None))
    )
    for doc_id, text in enumerate(texts):
        token_ids, row = tokenizer.encode(text), results[doc_id]
        entropy = sum(
            n / len(token_ids) * math.log2(len(token_ids) / n)
            for n in Counter(token_ids).values()
        )
        assert (row.n_tokens, row.token_entropy) == (
            len(token_ids),
            pytest.approx(entropy),
        )
        assert row.chars_per_token == len(text.replace(" ", "")) / len(token_ids)
        assert row.fallback_share == sum(tokenizer.is_byte(token_ids)) / len(token_ids)


def test_rules_accept_prose_in_every_script_and_reject_violations(spark):
    rng = random.Random(0)

    def generate_noise(alphabet: str, word_length: int) -> str:
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(80)
        )

    # Deliberately corrupted texts, keyed by the rule they violate.
    violations = {
        "few_words": prose(1, 9),
        "repeated_words": f"{prose(1, 20)} " * 3,
        "byte_fallback": f"{prose(1, 100)} {generate_noise('🜀🜁🜂🜃🜄', 1)}",
        "short_tokens": generate_noise("qxzjQXZJ0123456789", 12),
        "long_tokens": "responsibility international communication environmental understanding"
        " administration characteristics recommendations infrastructure representatives",
        "low_entropy": " ".join(
            rng.choices(["cheap", "best", "deals", "online", "today"], k=60)
        ),
    }
    results = collect_by_id(
        evaluate_quality(
            create_docs_df(spark, [*SENTENCES.values(), *violations.values()]),
            replace(quality_rules(), fence=None),
        )
    )
    assert [
        (row.script, row.broken_rule, row.kept) for _, row in sorted(results.items())
    ] == [
        *((script, None, True) for script in SENTENCES),
        *(("latin", rule, False) for rule in violations),
    ]


def test_thresholds_are_inclusive(spark):
    repeated_prefix = "a b c d e a b c d e "
    texts = [
        prose(0, 10),
        repeated_prefix + prose(0, 40),
        repeated_prefix + prose(0, 39),
    ]
    rules = replace(
        quality_rules(),
        script_bands={},
        default_band=QualityBounds(0, 99, 1, 0),
        fence=None,
    )
    results = sorted(evaluate_quality(create_docs_df(spark, texts), rules).collect())
    assert [(row.base_failed, row.kept) for row in results] == [(False, True)] * 2 + [
        (True, False)
    ]


def test_outlier_bounds_are_per_language_and_ignore_duplicates(spark):
    def generate_punctuated_text(seed: int) -> str:
        return prose(seed, 200).replace(" ", "; ")

    rows = [(n, prose(n, 200), "plain") for n in range(40)]
    rows += [(100 + n, generate_punctuated_text(n), "ornate") for n in range(40)]
    rows += [(200 + n, generate_punctuated_text(0), "plain") for n in range(100)]
    outlier_rules = replace(quality_rules(), script_bands={}, min_tolerance=0.1)
    results = collect_by_id(evaluate_quality(table(spark, rows), outlier_rules))
    assert {
        doc_id: row.broken_rule for doc_id, row in results.items() if not row.kept
    } == dict.fromkeys(range(200, 300), "short_tokens_for_language")


def test_handles_edge_case_rows(odd_docs, as_if_huge):
    results = evaluate_quality(odd_docs, quality_rules()).collect()
    expected = [
        (row.doc_id, *counted_by_hand(row.text or "")) for row in odd_docs.collect()
    ]
    assert Counter(row[:6] for row in results) == Counter(expected)
    filtered_df = drop_low_quality(odd_docs, quality_rules())
    assert filtered_df.dtypes == odd_docs.dtypes
    id_counts = Counter(row.doc_id for row in filtered_df.select("doc_id").collect())
    assert id_counts == Counter(row.doc_id for row in results if row.kept)
    assert id_counts >= Counter([1, 1, 2, 2, None]) and not id_counts.keys() & {3, 4, 5}


def test_handles_empty_input(no_docs):
    assert drop_low_quality(no_docs, quality_rules()).collect() == []


def test_corpus_filtering_agrees_with_quality_labels(spark, medium_dir, corpus):
    results = collect_by_id(quality_rule_report(spark, medium_dir))
    expected_counts = {
        doc_id: (doc_id, *counted_by_hand(doc["text"]))
        for doc_id, doc in corpus.items()
    }
    assert {doc_id: row[:6] for doc_id, row in results.items()} == expected_counts
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    pass_rates = (
        labels.doc_id.map(lambda doc_id: results[doc_id].kept)
        .groupby(labels.quality)
        .mean()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.25
