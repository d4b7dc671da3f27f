import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patronscope.llm.components import connected_components
from patronscope.llm.jaccard_join import drop_near_duplicates, jaccard_self_join
from patronscope.llm.minhash import SimilarityConfig
from patronscope.llm.queries import near_duplicate_clusters
from patronscope.llm.rare_grams import assign_rare_gram_buckets
from tests.llm.documents import collect_by_id, create_docs_df, prose


def shingles(text: str) -> set:
    words = re.findall(r"[^ \t-\r]+", text.lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def compare_all_pairs(texts: dict) -> dict:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 5 * overlap >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    degrees = Counter(sum(map(list, edges), []))
    cluster_ids = reference_connected_components(shingle_sets, edges)
    return {
        doc_id: (
            doc_id,
            cluster_ids[doc_id],
            degrees[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    }


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Generate shuffled texts for near-duplicate detection.

    Includes a large group near the similarity threshold, exact duplicates, a chain of successive
    edits and many texts that share a boilerplate passage.
    """
    rng = random.Random(1)
    edit_chain = [prose(2, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    texts = [
        apply_random_edits(prose(1, 150), rng.randrange(1, 4), rng) for _ in range(150)
    ]
    texts += [prose(1, 150), prose(1, 150).upper().replace(" ", "\n")] * 20 + edit_chain
    texts += [f"{prose(100 + n, 15)} {prose(3, 70)}" for n in range(80)]
    texts += ["one two", "One  two", "one two three", *map(prose, range(300, 330))]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.5)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    n_bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    miss_prob = 1 - threshold**rows_per_band
    assert (
        n_bands * rows_per_band <= 288
        and 1 - miss_prob ** (n_bands - 1) < recall <= 1 - miss_prob**n_bands
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=16)


def test_band_collision_rate_matches_expected_probability():
    word_lists = [[f"w{pair}-{n}" for n in range(104)] for pair in range(1000)]
    sides = (
        [" ".join(words[window]) for words in word_lists]
        for window in (slice(94), slice(10, None))
    )
    left, right = (
        SimilarityConfig().signatures(pa.array(side)).field("bands") for side in sides
    )
    collisions = np.equal(left.to_pylist(), right.to_pylist())
    assert collisions.mean() == pytest.approx(
        0.8 ** SimilarityConfig().banding()[1], abs=0.01
    )
    assert collisions.any(axis=1).mean() >= 0.998


def test_self_join_matches_brute_force(spark):
    texts = make_near_duplicate_texts()
    actual = collect_by_id(jaccard_self_join(create_docs_df(spark, texts)))
    assert actual == compare_all_pairs(dict(enumerate(texts)))


def test_self_join_with_small_tiles_and_no_broadcast_matches_brute_force(
    spark, as_if_huge
):
    texts = make_near_duplicate_texts()
    actual = collect_by_id(
        jaccard_self_join(create_docs_df(spark, texts), block_grams=8192)
    )
    assert actual == compare_all_pairs(dict(enumerate(texts)))


def test_drop_near_duplicates_with_small_tiles_matches_brute_force(spark):
    texts = make_near_duplicate_texts()
    deduplicated = collect_by_id(
        drop_near_duplicates(create_docs_df(spark, texts), block_grams=8192)
    )
    expected = compare_all_pairs(dict(enumerate(texts)))
    assert deduplicated.keys() == {
        doc_id for doc_id, *_, is_kept in expected.values() if is_kept
    }


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(SimilarityConfig, "links", fail_if_called)
    near_duplicates = create_docs_df(
        spark, [f"{prose(0, 100)} copy{n}" for n in range(5000)]
    )
    actual = jaccard_self_join(near_duplicates).groupBy("class_id", "n_links").count()
    assert actual.collect() == [(0, 4999, 5000)]


def test_shared_boilerplate_does_not_create_false_candidates(spark, monkeypatch):
    original_links = SimilarityConfig.links

    def compare_with_size_check(config, left, right):
        if len(left) > 2:
            raise AssertionError("texts were compared for their common passage")
        return original_links(config, left, right)

    monkeypatch.setattr(SimilarityConfig, "links", compare_with_size_check)
    suffixes = (" ".join(f"own{n}-{index}" for index in range(30)) for n in range(3000))
    texts = [f"{prose(0, 100)} {suffix}" for suffix in suffixes]
    docs = create_docs_df(spark, [*texts, *(f"{text} again" for text in texts[:500])])
    actual = jaccard_self_join(docs, block_grams=4096).filter("n_links > 0")
    expected = [(n, n % 3000, 1, n < 3000) for n in [*range(500), *range(3000, 3500)]]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_pairs_always_share_a_rare_gram_bucket(spark, threshold):
    rng = random.Random(0)
    gram_sets = [set(rng.sample(range(12), rng.randrange(11))) for _ in range(300)]
    grams_df = spark.createDataFrame(
        [*enumerate(map(list, gram_sets))], "node long, grams array<long>"
    )
    buckets = [set() for _ in gram_sets]
    for node, bucket in assign_rare_gram_buckets(grams_df, threshold).collect():
        buckets[node].add(bucket)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(gram_sets)), 2)
        if gram_sets[a]
        and len(gram_sets[a] & gram_sets[b]) / len(gram_sets[a] | gram_sets[b])
        >= threshold
    ]
    assert similar_pairs and all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_similarity_threshold_is_inclusive(spark):
    # The first two texts have Jaccard similarity 4/5; pairs with the third have 3/4 and 3/5.
    texts = ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    actual = sorted(jaccard_self_join(create_docs_df(spark, texts)).collect())
    assert actual == [(0, 0, 1, True), (1, 0, 1, False), (2, 2, 0, True)]


def test_edge_case_rows_form_singleton_clusters(odd_docs):
    ids = [1, 2, 3, 4, 5, 6, None, None, -(2**63), 2**63 - 1]
    expected = Counter((doc_id, doc_id, 0, True) for doc_id in ids)
    assert Counter(jaccard_self_join(odd_docs).collect()) == expected


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(
    spark, odd_docs
):
    duplicate = odd_docs.filter("doc_id = 6").withColumn("doc_id", odd_docs.doc_id + 1)
    deduplicated = drop_near_duplicates(
        odd_docs.unionAll(duplicate.replace("src0", "src9"))
    )
    assert deduplicated.columns == odd_docs.columns
    id_counts = Counter(
        row.doc_id
        for row in deduplicated.filter("document = 'mine'").select("doc_id").collect()
    )
    assert id_counts == Counter([1, 2, 3, 4, 5, 6, None, None, -(2**63), 2**63 - 1])


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard_self_join(no_docs).collect() == []


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(500, 900)),
        (2000, 2000),
    ]
    edges_df = spark.createDataFrame([*edges, *edges[:9], (3, None)], "a long, b long")
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(connected_components(edges_df).collect()) == expected


def test_corpus_clusters_match_brute_force(spark, medium_dir, corpus):
    expected = compare_all_pairs(
        {doc_id: doc["text"] for doc_id, doc in corpus.items()}
    )
    assert collect_by_id(near_duplicate_clusters(spark, medium_dir)) == expected
