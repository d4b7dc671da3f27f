"""Mix sources to target weights using hierarchical budget allocation.

A token budget is allocated down a tree of domains, languages and sources in proportion to their
weights. A node's shortfall is redistributed to its siblings, and moves further up the tree only
when those are exhausted too. Each leaf then samples its documents in seeded epochs until its
budget is met.

Only ids and token counts are shuffled. The documents themselves are filtered and repeated within
their partitions, using one threshold per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from patronscope.llm.frames import (
    FULL_TEXT_SQL,
    join_group_summary,
    unwrap_rows,
    wrap_rows,
)
from patronscope.operators.joins import get_slice_count
from patronscope.workspace import materialize, materialize_steps

UNKNOWN = "unknown"
LEAF_KEYS = ["domain", "lang", "source"]

WORD_COUNT_SQL = rf"regexp_count({FULL_TEXT_SQL}, r'[^\x20\x09-\x0D]+')"
_SAMPLE_KEY_BITS = 63


@dataclass(frozen=True)
class Weights:
    """Node weights for one level, relative to their siblings. A weight of 0 excludes a node."""

    named: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf") for weight in [*self.named.values(), self.others]
        ):
            raise ValueError("weights must be finite and not negative")


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a mixture.

    ``domain_of`` maps sources to domains; unmapped sources go to ``unknown``. The budget is
    ``token_budget`` if set, otherwise ``budget_share`` of the corpus's tokens. No document is used
    more than ``max_epochs`` times. ``tokens`` is a SQL expression for a document's token count,
    and defaults to its word count.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domains: Weights = field(default_factory=Weights)
    languages: Weights = field(default_factory=Weights)
    sources: Weights = field(default_factory=Weights)
    token_budget: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    tokens: str = WORD_COUNT_SQL
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs < 1 or self.budget_share < 0 or (self.token_budget or 0) < 0:
            raise ValueError("max_epochs must be positive and the budget not negative")


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per leaf with its ``n_docs``, token ``supply``, ``budget`` and sampling plan.

    Each leaf is read ``full_epochs`` times, followed by a partial epoch up to the sample key
    ``last_draw``, which is null if no partial epoch is needed.
    """
    return materialize_steps(
        docs.sparkSession, lambda: _build_plan(docs, config), "mixture-plan"
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    add: Sequence[str] = ("domain", "n_tokens", "epoch"),
) -> DataFrame:
    """Return each sampled document once for every zero-based ``epoch`` in which it is read.

    Each leaf meets its budget and exceeds it by less than one document. If the corpus cannot
    supply the whole budget, every node with a positive weight contributes its full capacity. The
    result depends on the seed, but not on row order or partitioning.

    A null language or source is treated as ``unknown``. A null or empty text has no tokens and is
    never sampled. Rows with the same id, or with a null id and the same text, are counted
    separately but sampled together. Empty input gives an empty result. Input columns are
    preserved, except those named in ``add``, which are replaced.
    """
    with_plan = join_group_summary(
        _with_mixture_columns(docs, config),
        plan_mixture(docs, config),
        LEAF_KEYS,
        "n_docs",
    )
    in_last_epoch = coalesce(_sample_key(config.seed) <= col("last_draw"), lit(False))
    with_epochs = with_plan.withColumn(
        "n_epochs", col("full_epochs") + in_last_epoch.cast("int")
    )
    epochs = when(col("n_tokens") > 0, sequence(lit(0), col("n_epochs") - 1))
    return unwrap_rows(
        with_epochs.filter("n_epochs > 0").withColumn("epoch", explode(epochs)), *add
    )


def _build_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    token_counts = materialize(
        _with_mixture_columns(docs, config).select(*LEAF_KEYS, "key", "n_tokens"),
        "token-counts",
    )
    leaves = token_counts.groupBy(LEAF_KEYS).agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
    )
    leaves = _allocate_budget(materialize(leaves, "mixture-leaves"), config)
    leaves = leaves.withColumn(
        "full_epochs", expr("CAST(budget DIV greatest(supply, 1) AS INT)")
    )
    leaves = materialize(leaves, "mixture-budgets")
    return leaves.join(
        _find_sample_cutoffs(token_counts, leaves, config.seed), LEAF_KEYS, "left"
    )


def _with_mixture_columns(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    lang, source = (
        coalesce(col(c).cast("string"), lit(UNKNOWN)) for c in LEAF_KEYS[1:]
    )
    return wrap_rows(
        docs,
        domain=_map_lookup(config.domain_of, source, UNKNOWN),
        lang=lang,
        source=source,
        key=coalesce(col("doc_id").cast("long"), xxhash64("text")),
        n_tokens=greatest(expr(config.tokens).cast("long"), lit(0)),
    )


def _map_lookup(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return lit(default)
    map_col = map_from_arrays(lit([*mapping]), lit([*mapping.values()]))
    return coalesce(try_element_at(map_col, key), lit(default))


def _allocate_budget(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's ``budget``, allocating top-down one level at a time."""
    weights = [
        _map_lookup(level.named, col(name), level.others).cast("double")
        for name, level in zip(
            LEAF_KEYS, (config.domains, config.languages, config.sources)
        )
    ]
    capacity = when(least(*weights) > 0, col("supply") * config.max_epochs).otherwise(0)
    total = config.token_budget
    if total is None:
        total = config.budget_share * (leaves.agg(F.sum("supply")).first()[0] or 0)

    budgets = None
    for depth, weight in enumerate(weights):
        parent_keys = LEAF_KEYS[:depth]
        node_keys = LEAF_KEYS[: depth + 1]
        nodes = (
            leaves.groupBy(node_keys)
            .agg(F.sum(capacity).alias("capacity"))
            .filter("capacity > 0")
        )
        nodes = (
            nodes.join(budgets, parent_keys)
            if depth
            else nodes.withColumn("budget", lit(total))
        )
        budgets = _allocate_to_children(
            nodes.withColumn("weight", weight), parent_keys, LEAF_KEYS[depth]
        )
    rounded_budget = coalesce(F.round("budget").cast("long"), lit(0))
    return leaves.join(budgets, LEAF_KEYS, "left").withColumn("budget", rounded_budget)


def _allocate_to_children(
    nodes: DataFrame, parent_keys: list[str], child_key: str
) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, capping each child at its ``capacity``.

    This is water-filling: children saturate in order of capacity per unit weight. Assuming that
    all children before a given one are saturated yields a rate of tokens per unit weight for the
    rest. The highest such rate is the one that uses the whole budget.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), child_key)
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    desc_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc(child_key)
    )
    remaining_weight = F.sum("weight").over(desc_window)
    rates = nodes.withColumn(
        "rate", (col("budget") - preceding_capacity) / remaining_weight
    )
    allocation = least("capacity", col("weight") * F.max("rate").over(sibling_window))
    return rates.select(*parent_keys, child_key, allocation.alias("budget"))


def _sample_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's final, partial epoch."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "full_epochs", "key"), 64 - _SAMPLE_KEY_BITS
    )


def _find_sample_cutoffs(
    token_counts: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Find the sample key at which each partial epoch has enough tokens.

    Token totals per key range locate the range containing the cutoff, so only that one is sorted.
    """
    range_width = 2**_SAMPLE_KEY_BITS // get_slice_count(token_counts.sparkSession)
    keyed = (
        join_group_summary(token_counts, leaves, LEAF_KEYS, "n_docs")
        .withColumns(
            {"draw": _sample_key(seed), "needed": expr("budget - full_epochs * supply")}
        )
        .withColumn("range", expr(f"draw DIV {range_width}"))
        .filter("needed > 0")
    )
    ranges = materialize(_find_cutoff_step(keyed, "range"), "mixture-ranges")
    with_ranges = join_group_summary(
        keyed.drop("needed", "n_docs"), ranges, [*LEAF_KEYS, "range"], "n_docs"
    )
    return _find_cutoff_step(with_ranges.filter("needed > 0"), "draw").selectExpr(
        *LEAF_KEYS, "draw AS last_draw"
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find each leaf's first ``step_col`` value where the running token total reaches ``needed``.

    In the result, ``needed`` is the number of tokens that this step must supply.
    """
    steps = df.groupBy(*LEAF_KEYS, "needed", step_col).agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_docs")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(LEAF_KEYS).orderBy(step_col)
    ) - col("n_tokens")
    remaining = steps.withColumn("needed", col("needed") - preceding_tokens)
    return remaining.filter("needed BETWEEN 1 AND n_tokens").select(
        *LEAF_KEYS, step_col, "needed", "n_docs"
    )
