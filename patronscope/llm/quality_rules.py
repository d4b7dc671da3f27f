"""Quality rules based on tokeniser fertility.

Public vocabularies were trained on ordinary prose, so token metrics show how far a text deviates
from it. Noise and markup split into very short tokens, corrupt encodings trigger byte fallback,
and repetition lowers token entropy. Fixed per-script bounds reject non-prose in any corpus, and
quartiles computed from the corpus tighten those bounds for each language.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, fields
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    sqrt,
    struct,
    when,
)

from patronscope.llm.batches import (
    WordCache,
    Words,
    all_characters,
    class_counts,
    code_points,
    entropies,
    flatten,
    map_texts,
    to_offsets,
)
from patronscope.llm.frames import (
    join_group_summary,
    unwrap_rows,
    with_struct_fields,
    wrap_rows,
)
from patronscope.llm.statistics import COUNTS, basic_counts
from patronscope.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_vocabulary
from patronscope.operators.joins import left_join
from patronscope.operators.sizing import broadcast_if_small
from patronscope.workspace import materialize, materialize_steps

_MAX_RUN_LENGTH = 256
_FULL_ENTROPY_TOKENS = 256
# Grouping keys for outlier detection.
_PEER_GROUP_KEYS = ["lang", "script"]
# Distinguishes rows that share an ID but may have different quality results.
_CONTENT_HASH_SQL = "xxhash64(text, lang)"

# Inclusive code point ranges for groups of scripts that tokenise similarly.
_SCRIPT_BLOCKS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "indic": [(0x0900, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "cjk": [(0x1100, 0x11FF), (0x3040, 0x9FFF), (0xAC00, 0xD7AF), (0x20000, 0x323AF)],
}
SCRIPTS = ("none", "other", *_SCRIPT_BLOCKS)

_METRIC_TYPES = dict.fromkeys(COUNTS, "long") | {
    "script": "string",
    "n_tokens": "long",
    "chars_per_token": "double",
    "fallback_share": "double",
    "token_entropy": "double",
}


@dataclass(frozen=True)
class QualityBounds:
    """Inclusive bounds on the metrics of an acceptable text.

    ``min_entropy`` is in bits and applies to texts of 256 tokens or more. Shorter texts have a
    lower maximum entropy, so the threshold is scaled down proportionally.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


SCRIPT_BOUNDS = {
    "latin": QualityBounds(1.5, 7.0, 0.15, 5.0),
    "greek": QualityBounds(1.0, 6.0, 0.25, 4.0),
    "cyrillic": QualityBounds(1.2, 7.0, 0.20, 4.5),
    "hebrew": QualityBounds(0.8, 5.0, 0.30, 4.0),
    "arabic": QualityBounds(0.8, 5.0, 0.30, 4.0),
    "cjk": QualityBounds(0.5, 4.0, 0.70, 4.0),
}
# Byte fallback is expected for scripts with poor vocabulary coverage.
WIDEST_BOUNDS = QualityBounds(0.25, 7.0, 1.0, 3.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``vocabularies`` are paths to SentencePiece ``.model`` files or rank files. Each text is
    evaluated with the vocabulary that yields the fewest tokens (the first on a tie), against the
    bounds for its dominant script.

    Characters per token and entropy are also checked for outliers within each language and script.
    They may be at most ``fence`` interquartile ranges below the lower quartile, though a relative
    deviation of ``min_tolerance`` below the median is always allowed. Texts shorter than the median
    have higher sampling variance and get a wider margin. Set ``fence`` to ``None`` to disable the
    outlier checks.
    """

    vocabularies: Sequence[str]
    min_words: int = 10
    max_repeat_percent: int = 20
    script_bands: Mapping[str, QualityBounds] = field(
        default_factory=SCRIPT_BOUNDS.copy
    )
    default_band: QualityBounds = WIDEST_BOUNDS
    fence: float | None = 1.5
    min_tolerance: float = 0.05


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``doc_id``, metrics, ``base_failed``, the first ``broken_rule`` and ``kept`` per row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in five-word windows that occur more than
    once. A text fails the base rules if it has too few words or too many such repeats. Each word
    is tokenised as if preceded by a space, and very long words are split into 256-character chunks.
    Quartiles are computed over all texts that pass the base rules, counting duplicates once.

    Texts are not truncated. Null or empty texts have all metrics 0 and are rejected, and texts
    with a null ``lang`` are grouped together. Thresholds are inclusive. Duplicate rows each get a
    result, other columns are not read, and empty input returns no rows.
    """
    return _evaluate_rules(docs, rules).select(
        "doc_id", *_METRIC_TYPES, "base_failed", "broken_rule", "kept"
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return rows that pass :func:`evaluate_quality`, preserving all columns regardless of name."""
    join_keys = ["doc_id", "version"]
    rejected_df = materialize_steps(
        docs.sparkSession,
        lambda: _evaluate_rules(docs, rules).filter("NOT kept").select(join_keys),
        "rejected",
    )
    wrapped_df = wrap_rows(docs, doc_id=col("doc_id"), version=expr(_CONTENT_HASH_SQL))
    return unwrap_rows(
        left_join(
            wrapped_df,
            broadcast_if_small(rejected_df),
            join_keys,
            null_safe=True,
            how="left_anti",
        )
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    clamped_n_tokens = least(greatest("n_tokens", lit(2)), lit(_FULL_ENTROPY_TOKENS))
    scaled_entropy = col("token_entropy") / log(
        float(_FULL_ENTROPY_TOKENS), clamped_n_tokens
    )
    metrics_df = _compute_metrics(docs, rules).withColumns(
        {"base_failed": too_short | repetitive, "entropy": scaled_entropy}
    )

    bounds = _get_script_bounds(rules)
    chars_per_token = col("chars_per_token")
    broken_rule = (
        when(too_short, "few_words")
        .when(repetitive, "repeated_words")
        .when(col("fallback_share") > bounds.max_fallback_share, "byte_fallback")
        .when(chars_per_token < bounds.min_chars_per_token, "short_tokens")
        .when(chars_per_token > bounds.max_chars_per_token, "long_tokens")
        .when(col("entropy") < bounds.min_entropy, "low_entropy")
    )
    if rules.fence is not None:
        metrics_df = join_group_summary(
            metrics_df, _compute_quartiles(metrics_df), _PEER_GROUP_KEYS, "n_rows"
        )
        broken_rule = broken_rule.when(
            _is_low_outlier("chars_per_token", rules), "short_tokens_for_language"
        ).when(_is_low_outlier("entropy", rules), "low_entropy_for_language")
    return metrics_df.withColumns(
        {"broken_rule": broken_rule, "kept": broken_rule.isNull()}
    )


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    vocab_files = [
        (path.endswith(".model"), read_vocabulary(path)) for path in rules.vocabularies
    ]
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocab_files)
    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics = map_texts(lambda: _TextProfiler(vocab_broadcast.value), result_type)
    texts_df = docs.selectExpr(
        "doc_id",
        "text",
        "coalesce(CAST(lang AS STRING), '') AS lang",
        f"{_CONTENT_HASH_SQL} AS version",
    )
    return materialize(
        with_struct_fields(texts_df, metrics, _METRIC_TYPES).drop("text"),
        "text-measures",
    )


def _get_script_bounds(rules: QualityRules) -> Column:
    def to_struct(bounds: QualityBounds) -> Column:
        limits = zip(fields(QualityBounds), astuple(bounds))
        return struct(*(lit(float(value)).alias(limit.name) for limit, value in limits))

    script_bounds = rules.script_bands.items()
    cases = (
        when(col("script") == script, to_struct(bounds))
        for script, bounds in script_bounds
    )
    return coalesce(*cases, to_struct(rules.default_band))


def _compute_quartiles(metrics_df: DataFrame) -> DataFrame:
    """Compute exact quartiles per language and script, rounding values to limit memory use."""
    dedup_columns = ["base_failed", "n_tokens", "chars_per_token", "entropy"]
    distinct_df = metrics_df.groupBy(*_PEER_GROUP_KEYS, *dedup_columns).count()

    def quartiles(value: Column) -> Column:
        return percentile(
            when(~col("base_failed"), F.round(value, 3)), [0.25, 0.5, 0.75]
        )

    summary_df = distinct_df.groupBy(_PEER_GROUP_KEYS).agg(
        F.sum("count").alias("n_rows"),
        exp(quartiles(log1p("n_tokens"))[1]).alias("usual_n_tokens"),
        *(
            quartiles(col(name)).alias(f"usual_{name}")
            for name in ("chars_per_token", "entropy")
        ),
    )
    return materialize(summary_df, "usual-measures")


def _is_low_outlier(metric: str, rules: QualityRules) -> Column:
    q1, median, q3 = (col(f"usual_{metric}")[i] for i in range(3))
    margin = median - q1 + rules.fence * (q3 - q1)
    length_factor = sqrt(
        greatest(col("usual_n_tokens") / (col("n_tokens") + 1), lit(1))
    )
    return col(metric) < median - length_factor * greatest(
        margin, rules.min_tolerance * median
    )


class _Tokeniser:
    """A tokeniser for one vocabulary. ``is_fallback`` flags the IDs of partial-character tokens."""

    def __init__(self, is_sentencepiece: bool, content: bytes):
        if is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.is_fallback = np.array(model.is_byte([*range(model.get_piece_size())]))
            self.is_fallback[model.unk_id()] = True
            self._encode = partial(model.encode, num_threads=1)
        else:
            ranks = parse_ranks(content)
            encode = tiktoken.Encoding(
                "fertility",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            ).encode_ordinary
            self.is_fallback = np.zeros(max(ranks.values()) + 1, bool)
            for token, rank in ranks.items():
                self.is_fallback[rank] = token.decode(errors="ignore").encode() != token
            self._encode = lambda words: [encode(f" {word}") for word in words]

    def tokenise(self, words: list[str]) -> pa.Array:
        tokens = (
            self._encode([word[:_MAX_RUN_LENGTH] for word in words]) if words else []
        )
        for word, word_tokens in zip(words, tokens):
            if len(word) > _MAX_RUN_LENGTH:
                starts = range(_MAX_RUN_LENGTH, len(word), _MAX_RUN_LENGTH)
                chunks = [word[start : start + _MAX_RUN_LENGTH] for start in starts]
                word_tokens.extend(chain.from_iterable(self._encode(chunks)))
        return pa.array(tokens, pa.list_(pa.int32()))


class _TextProfiler:
    """Compute text metrics for the batches of one partition, tokenising each distinct word once."""

    def __init__(self, vocab_files: Sequence[tuple[bool, bytes]]):
        self._tokenisers = [_Tokeniser(*file) for file in vocab_files]
        self._tokenise = WordCache(partial(_tokenise_with_all, self._tokenisers))
        is_letter = np.strings.isalpha(all_characters())
        self._script_of = np.full(len(is_letter), SCRIPTS.index("other"), np.uint8)
        for script, blocks in _SCRIPT_BLOCKS.items():
            for first, last in blocks:
                self._script_of[first : last + 1] = SCRIPTS.index(script)
        self._script_of[~is_letter] = SCRIPTS.index("none")

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        metrics = basic_counts(texts, words)
        encodings = self._tokenise(words.distinct).flatten()
        stats_by_vocab = np.array(
            [*map(partial(_count_tokens, words), self._tokenisers, encodings)]
        )
        best_vocab = stats_by_vocab[:, 0].argmin(axis=0)
        n_tokens, n_fallback, entropy = stats_by_vocab[
            best_vocab, :, np.arange(len(texts))
        ].T
        metrics |= {
            "script": self._commonest_scripts(texts),
            "n_tokens": n_tokens.astype(np.int64),
            "chars_per_token": metrics["word_chars"] / np.maximum(n_tokens, 1),
            "fallback_share": n_fallback / np.maximum(n_tokens, 1),
            "token_entropy": entropy,
        }
        return pa.record_batch(metrics).to_struct_array()

    def _commonest_scripts(self, texts: pa.Array) -> pa.Array:
        codes, offsets = code_points(texts)
        script_counts = class_counts(self._script_of[codes], offsets, len(SCRIPTS))
        script_counts[:, SCRIPTS.index("none")] = 0
        return pa.array(SCRIPTS).take(script_counts.argmax(axis=1))


def _tokenise_with_all(tokenisers: Sequence[_Tokeniser], words: pa.Array) -> pa.Array:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    encodings = {
        str(i): tokeniser.tokenise(word_list) for i, tokeniser in enumerate(tokenisers)
    }
    return pa.record_batch(encodings).to_struct_array()


def _count_tokens(
    words: Words, tokeniser: _Tokeniser, spelling: pa.Array
) -> list[np.ndarray]:
    """Return the token count, byte-fallback count and token entropy of each text."""
    tokens, offsets = words.spell_out(spelling)
    word_tokens, word_offsets = flatten(spelling)
    fallback_counts = np.diff(
        to_offsets(tokeniser.is_fallback[word_tokens.to_numpy()])[word_offsets]
    )
    return [np.diff(offsets), words.total(fallback_counts), entropies(tokens, offsets)]
