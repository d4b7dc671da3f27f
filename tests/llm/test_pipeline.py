from collections import Counter

import pytest

import corpus_pipeline
from patronscope.workspace import materialize
from tests.llm.documents import collect_by_id, prose, table

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_produce_expected_output_in_sequence(spark):
    rows = [(n, prose(n, 200), "en", f"src{n % 2 * 10}") for n in range(40)]
    bad_texts = {
        100: "too short",
        101: rows[0][1].capitalize(),
        102: f"{rows[1][1]} goodbye",
    }
    input_rows = rows + [
        (doc_id, text, "en", "src0") for doc_id, text in bad_texts.items()
    ]
    docs_df, outputs = table(spark, input_rows), {}
    for name, stage in STAGES.items():
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        outputs[name] = collect_by_id(docs_df)
    clean_ids = set(range(40))
    assert outputs["quality_rules"].keys() == clean_ids | {101, 102}
    assert outputs["exact_dedup"].keys() == clean_ids | {102}
    assert outputs["ngram_jaccard_join"] == {row[0]: row for row in rows}
    assert Counter(row.source for row in outputs["mix_sources"].values()) == {
        "src0": 15,
        "src10": 9,
    }
    assert outputs["byte_bpe"].keys() == outputs["mix_sources"].keys()
    assert all(
        row.lossless and len(row.token_ids) >= 200
        for row in outputs["byte_bpe"].values()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, name):
    result_df = STAGES[name](spark, odd_docs, "unused")
    if name == "byte_bpe":
        assert result_df.filter("lossless").count() == odd_docs.count()
    else:
        assert result_df.dtypes == odd_docs.dtypes
        assert Counter() < Counter(result_df.collect()) < Counter(odd_docs.collect())
    assert STAGES[name](spark, no_docs, "unused").collect() == []


def test_pipeline_output_has_no_duplicate_texts(spark, medium_dir, corpus):
    encoded = collect_by_id(corpus_pipeline.run(spark, medium_dir))
    texts = {corpus[doc_id]["text"] for doc_id in encoded}
    assert len(corpus) / 3 < len(encoded) == len(texts) < len(corpus) * 2 / 3
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in encoded.values()
    )
