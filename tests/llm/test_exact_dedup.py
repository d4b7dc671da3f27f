import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from patronscope.llm import exact_dedup
from patronscope.llm.exact_dedup import (
    _sorted_runs,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from patronscope.llm.queries import exact_duplicate_groups
from patronscope.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.documents import create_docs_df, make_edge_case_rows, table

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def reference_exact_dedup(rows, choose) -> Counter:
    ids_by_content = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    marked = Counter()
    for content, ids in ids_by_content.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for index, doc_id in enumerate(ids):
            is_kept = index == ids.index(keep_id)
            marked[
                doc_id, keep_id, len(ids), is_kept, hashlib.sha256(content).hexdigest()
            ] += 1
    return marked


def test_only_ascii_case_is_ignored(spark):
    texts = ["Émile", "ÉMILE", "émile", "Émile ", None, ""]
    marked = sorted(
        mark_exact_duplicates(create_docs_df(spark, texts), "largest").collect()
    )
    assert [row[1:4] for row in marked] == [
        (1, 2, False),
        (1, 2, True),
        (2, 1, True),
        (3, 1, True),
        (5, 2, False),
        (5, 2, True),
    ]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_deduplicates_across_batches_and_range_partitions(
    spark, settings, keep, choose
):
    rng = random.Random(3)
    prefix = "All of these begin with the same words. " * 3
    suffixes = (
        ["hot"] * 250 + ["HOT"] * 150 + [str(rng.randrange(250)) for _ in range(500)]
    )
    rows = [(rng.randrange(2000), prefix + suffix) for suffix in suffixes]
    expected = reference_exact_dedup(rows, choose)
    with settings(MANY_PARTITIONS_CONF):
        assert (
            Counter(mark_exact_duplicates(table(spark, rows), keep).collect())
            == expected
        )
        deduplicated = (
            drop_exact_duplicates(table(spark, rows), keep)
            .select("doc_id", "text")
            .collect()
        )
    assert Counter(doc_id for doc_id, _ in deduplicated) == Counter(
        row[0] for row in expected if row[3]
    )
    assert set(deduplicated) <= set(rows)


def test_large_group_is_split_across_range_partitions(spark, settings):
    duplicates = spark.range(8000).selectExpr("id AS doc_id", "'the same' AS text")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        runs = (
            _sorted_runs(duplicates, "smallest", lambda text: text)
            .drop("ids")
            .collect()
        )
    assert max(run.n_ids for run in runs) < 2000
    assert {(run.keep_id, run.group_size) for run in runs} == {(0, 8000)}


def test_deduplicates_edge_case_rows(odd_docs):
    assert Counter(mark_exact_duplicates(odd_docs).collect()) == reference_exact_dedup(
        make_edge_case_rows(), min
    )
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert Counter(odd_docs.exceptAll(deduplicated).select("doc_id").collect()) == {
        (1,): 1,
        (4,): 1,
        (None,): 1,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_corpus_duplicate_groups_match_duckdb(spark, medium_dir):
    documents = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = documents.query("documents", EXACT_DUPLICATE_GROUPS)
    actual = exact_duplicate_groups(spark, medium_dir)
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize("broadcast_bytes, n_sorted", [(1 << 20, 6), (0, 504)])
def test_sorts_only_duplicate_candidates_when_broadcastable(
    spark, settings, monkeypatch, broadcast_bytes, n_sorted
):
    row_counts = []

    def count_and_sort(docs, *args):
        row_counts.append(docs.count())
        return _sorted_runs(docs, *args)

    monkeypatch.setattr(exact_dedup, "_sorted_runs", count_and_sort)
    texts = [*(f"text {n}" for n in range(500)), None, "", "TEXT 7", "text 9"]
    with settings({"spark.patronscope.maxBroadcastBytes": broadcast_bytes}):
        deduplicated = (
            drop_exact_duplicates(create_docs_df(spark, texts))
            .select("doc_id", "text")
            .collect()
        )
    assert sorted(deduplicated) == [*enumerate(texts[:501])] and row_counts == [
        n_sorted
    ]
