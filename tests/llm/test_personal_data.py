"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from patronscope.llm.personal_data import (
    calibrate_threshold,
    default_personal_data_model,
    fit_personal_data_model,
)
from patronscope.llm.personal_data_examples import generate_example_sentences
from patronscope.llm.queries import personal_data_report
from patronscope.llm.spans import redact
from tests.comparing import physical_plan
from tests.llm.documents import collect_by_id, create_docs_df


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and total % 10 == 0


STRICT_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_strict_spans(text: str) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return default_personal_data_model(spark)


def test_strict_spans_match_reference_regexes(spark, model):
    fragments = [
        *"@.-+_ ()\n😀é",
        "a",
        "0",
        "1.",
        "25",
        "255.",
        "256",
        "000",
        "b@c.d",
        "+1 555",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "10.0.0.1",
        "+1 (202) 555-0143",
        "30569309025904",
    ]
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    detections = collect_by_id(model.find(create_docs_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = detections[doc_id].spans
        assert [span[:3] for span in spans if span.certain] == reference_strict_spans(
            text
        ), text
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_classifies_ambiguous_candidates_by_format_and_context(spark, model):
    expected_redactions = {
        "Write to pat [at] example [dot] org soon": "Write to [EMAIL] soon",
        "😀 My phone: 202-555-0143.": "😀 My phone: [PHONE].",
        "Their SSN is 078051120, they say": "Their SSN is [SSN], they say",
        "Sam was born on 14.03.1985 in Bonn": "Sam was born on [BIRTHDATE] in Bonn",
        "Pay into DE89 3704 0044 0532 0130 00 now": "Pay into [IBAN] now",
        "mistyped 4111 1111 1111 1112 again": "mistyped [CARD] again",
        "from 2001:db8:85a3:8d3:1319:8a2e:370:7348 only": "from [IP] only",
        "kim@10.0.0.1 or +1 (202) 555-0143": "[EMAIL] or [PHONE]",
    }
    non_pii_texts = [
        "Your order 4111111111111112 has shipped",
        "The law passed on 14.03.1985 in Bonn",
        "It has 078051120 bytes",
        "commit 3fa9c4111111111111112ed07b",
        "We met at 12:30:45 during 1914-1918",
    ]
    redacted_df = redact(
        model.find(create_docs_df(spark, [*expected_redactions, *non_pii_texts]))
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_unseen_sentences(spark, model):
    detections_df = model.find(
        generate_example_sentences(spark, 1500, seed=9).selectExpr(
            "*", "spans AS truth"
        )
    )
    pairs = [
        ({*row.truth}, {span[:3] for span in row.spans})
        for row in detections_df.collect()
    ]
    true_positives = sum(len(expected & predicted) for expected, predicted in pairs)
    assert true_positives > 0.9 * sum(len(expected) for expected, _ in pairs)
    assert true_positives > 0.9 * sum(len(predicted) for _, predicted in pairs)


def test_threshold_accepts_most_candidates_at_target_precision():
    scores = np.array([0.9, 0.8, 0.6, 0.6, 0.4, 0.1])
    labels = np.array([1, 1, 1, 0, 0, 0])
    assert calibrate_threshold(scores, labels, 1.0) == pytest.approx(0.7)
    assert calibrate_threshold(scores, labels, 0.6) == pytest.approx(0.5)
    assert (
        calibrate_threshold(scores, 1 - labels, 0.9)
        == calibrate_threshold(scores[:0], labels[:0], 0.9)
        == 1
    )


def test_handles_long_runs_and_many_matches(spark, model):
    texts = ["7" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "x@y" + ".z" * 50_000]
    detections_df = model.find(
        create_docs_df(spark, [*texts, "é kim@example.org " * 20_000])
    )
    summary_df = redact(detections_df).selectExpr(
        "doc_id", "size(spans)", "length(text)"
    )
    assert [row[1:] for row in sorted(summary_df.collect())] == [
        (0, 200_000),
        (0, 200_000),
        (0, 200_001),
        (1, len("[EMAIL]")),
        (20_000, len("é [EMAIL] ") * 20_000),
    ]


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(
    model, odd_docs, no_docs
):
    redacted_df = redact(model.find(odd_docs))
    assert not re.search("Python|Exchange", physical_plan(redacted_df))
    assert redacted_df.drop("spans").collect() == odd_docs.drop("spans").collect()
    assert redacted_df.select("spans").distinct().collect() == [([],)]
    assert model.find(no_docs).collect() == []


def test_untrained_model_reports_only_strict_spans(spark):
    untrained_model = fit_personal_data_model(generate_example_sentences(spark, 0))
    row = untrained_model.find(
        create_docs_df(spark, ["phone: 202-555-0143, a@b.c"])
    ).first()
    assert row.spans == [("email", 21, 26, True, 1)]


def test_corpus_report_matches_reference(spark, medium_dir, corpus):
    report = collect_by_id(personal_data_report(spark, medium_dir))
    for doc_id, doc in corpus.items():
        spans = reference_strict_spans(doc["text"])
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in STRICT_PATTERNS
        )
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert report[doc_id][:6] == (doc_id, *counts, digest)
        assert {*serialized_spans} <= {*report[doc_id].spans.split(",")}
        assert not report[doc_id].spans or re.search("[0-9@]", doc["text"])
