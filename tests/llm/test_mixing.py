from collections import Counter
from dataclasses import replace

import pytest

from patronscope.llm.mixing import MixtureConfig, Weights, mix_sources, plan_mixture
from patronscope.llm.queries import source_mixture
from tests.llm.documents import table

RECIPE = MixtureConfig(
    domain_of={"blog": "web", "forum": "web", "news": "web", "novel": "books"},
    domains=Weights({"web": 3, "books": 1}, others=0),
    languages=Weights({"en": 2, "de": 1}),
    token_budget=1200,
)
AMPLE_SUPPLIES = {
    ("en", "blog"): 5000,
    ("en", "forum"): 5000,
    ("de", "news"): 5000,
    ("en", "novel"): 5000,
    ("en", "unlisted"): 5000,
}


def create_corpus_df(spark, token_counts: dict):
    """Create 1-4 word documents totalling each (lang, source) token count, which must be a multiple of 10."""
    leaves = [
        leaf
        for leaf, n_tokens in token_counts.items()
        for _ in range(n_tokens // 10 * 4)
    ]
    return table(
        spark, [(n, "w " * (n % 4 + 1), *leaf) for n, leaf in enumerate(leaves)]
    )


@pytest.mark.parametrize(
    "short, blog, forum, news, novel",
    [
        ({}, 300, 300, 300, 300),
        ({"blog": 100}, 100, 500, 300, 300),
        ({"blog": 100, "forum": 200}, 100, 200, 600, 300),
        ({"blog": 100, "forum": 200, "news": 50}, 100, 200, 50, 850),
        ({"blog": 100, "forum": 200, "news": 50, "novel": 10}, 100, 200, 50, 10),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, short, blog, forum, news, novel
):
    docs_df = create_corpus_df(
        spark, {leaf: short.get(leaf[1], n) for leaf, n in AMPLE_SUPPLIES.items()}
    )
    budgets = dict(plan_mixture(docs_df, RECIPE).select("source", "budget").collect())
    assert budgets == {
        "blog": blog,
        "forum": forum,
        "news": news,
        "novel": novel,
        "unlisted": 0,
    }


def test_fills_leaf_budgets_in_epoch_and_seeded_hash_order(spark, as_if_huge):
    docs_df = create_corpus_df(
        spark, AMPLE_SUPPLIES | {("en", "blog"): 130, ("de", "news"): 50}
    )
    budgets = {"blog": 375, "forum": 375, "news": 150, "novel": 300}
    candidates_df = docs_df.selectExpr(
        "*", "explode(sequence(0, 2)) AS epoch"
    ).selectExpr(
        "source", "epoch", "shiftrightunsigned(xxhash64(7, epoch, doc_id), 1)", "doc_id"
    )
    expected = []
    for source, epoch, _, doc_id in sorted(candidates_df.collect()):
        if budgets.get(source, 0) > 0:
            budgets[source] -= doc_id % 4 + 1
            expected.append((doc_id, epoch, doc_id % 4 + 1))
    mixed_df = mix_sources(
        docs_df.repartition(5), replace(RECIPE, max_epochs=3, seed=7)
    )
    assert sorted(mixed_df.select("doc_id", "epoch", "n_tokens").collect()) == sorted(
        expected
    )


def test_large_budget_selects_all_non_blank_edge_case_rows(odd_docs):
    mixed_df = mix_sources(
        odd_docs, MixtureConfig(budget_share=5, max_epochs=2), add=["epoch"]
    )
    assert mixed_df.columns == [*odd_docs.columns, "epoch"]
    non_blank_rows = odd_docs.where(r"text RLIKE '\\S'").drop("text").collect()
    expected = Counter((*row, epoch) for row in non_blank_rows for epoch in (0, 1))
    assert Counter(mixed_df.drop("text").collect()) == expected


def test_empty_input_or_zero_budget_returns_no_rows(no_docs, odd_docs):
    assert mix_sources(no_docs, MixtureConfig()).collect() == []
    assert mix_sources(odd_docs, MixtureConfig(token_budget=0)).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="not negative"):
        Weights({"web": -1})
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(max_epochs=0)


def test_corpus_mixture_matches_target_shares(spark, medium_dir, corpus):
    mixture = source_mixture(spark, medium_dir).toPandas()
    n_words = sum(len(doc["text"].split()) for doc in corpus.values())
    shares = mixture.groupby("domain").n_tokens.sum() / mixture.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.3, "articles": 0.2}, abs=0.03
    )
    assert n_words <= mixture.n_tokens.sum() < 1.15 * n_words
    assert (
        set(mixture.epoch) == {0, 1}
        and not mixture.duplicated(["doc_id", "epoch"]).any()
    )
