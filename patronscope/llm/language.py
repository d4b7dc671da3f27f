"""Language identification by multinomial naive Bayes over hashed character n-grams.

Fitting aggregates n-gram counts within each task and then across tasks, so it reads all labelled
texts while the model size stays fixed. Prediction is a single pass without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from patronscope.llm.batches import (
    SLICE_ROW_BITS,
    all_characters,
    code_points,
    map_texts,
    offsets_to_segment_ids,
    iter_text_slices,
)
from patronscope.llm.frames import FULL_TEXT_SQL, with_struct_fields

UNDETERMINED = "und"

# A slice yields several n-grams per byte, and sorting is fastest when they fit in the CPU cache.
_SLICE_BYTES = 128 << 10
_MAX_MODEL_CELLS = 1 << 25
# An odd number with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Unicode blocks in which combining marks are part of words, up to General Punctuation.
_MARKED_SCRIPTS = slice(0x0300, 0x2000)


@dataclass(frozen=True)
class NgramHasher:
    """Counts the n-grams of 1 to ``max_order`` characters in ``2 ** bits`` buckets.

    Case is ignored, and each run of non-word characters counts as a single space.
    """

    max_order: int = 4
    bits: int = 18

    def __post_init__(self):
        if not (self.max_order >= 1 and 1 <= self.bits <= 32 - SLICE_ROW_BITS):
            raise ValueError(
                f"max_order must be positive and bits 1 to {32 - SLICE_ROW_BITS}"
            )

    def count(
        self, is_word_char: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return a slice's sparse counts as (text index, bucket, count), sorted by text index."""
        padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        if len(padded) == 1:
            return self._count_in_windows(is_word_char, padded[0].as_py())
        cells = self._cells(*_collapse_gaps(is_word_char, *code_points(padded)))
        cells, counts = np.unique(cells, return_counts=True)
        return (
            cells >> self.bits,
            (cells & ((1 << self.bits) - 1)).astype(np.intp),
            counts,
        )

    def _count_in_windows(
        self, is_word_char: np.ndarray, text: str
    ) -> tuple[np.ndarray, ...]:
        """Like :meth:`count`, for one text of any length. Window overlaps are counted once."""
        totals = np.zeros(1 << self.bits, np.int64)
        overlap = np.empty(0, np.uint32)
        for start in range(0, len(text), _SLICE_BYTES):
            window = np.frombuffer(
                text[start : start + _SLICE_BYTES].encode("utf-32-le"), "<u4"
            )
            codes = np.concatenate([overlap, window])
            codes, text_ids = _collapse_gaps(
                is_word_char, codes, np.array([0, len(codes)])
            )
            np.add.at(totals, self._cells(codes, text_ids), 1)
            np.subtract.at(totals, self._cells(overlap, text_ids[: len(overlap)]), 1)
            overlap = codes[-self.max_order :]
        buckets = np.flatnonzero(totals)
        return np.zeros(len(buckets), np.uint32), buckets, totals[buckets]

    def _cells(self, codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Pack each n-gram into an integer: text index in the high bits, bucket in the low bits."""
        text_bits = text_ids << self.bits
        cells = []
        hashes = np.zeros(len(codes), np.uint32)
        for offset in range(self.max_order):
            n_grams = max(len(codes) - offset, 0)
            hashes = (hashes[:n_grams] + codes[offset:]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            within_text = text_bits[:n_grams] == text_bits[offset:]
            cells.append(
                (text_bits[:n_grams] | hashes >> (32 - self.bits))[within_text]
            )
        return np.concatenate(cells)


def _collapse_gaps(
    is_word_char: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each non-word run to one space and return the code points and their text indices."""
    word_mask = is_word_char[codes]
    keep_mask = word_mask | np.roll(word_mask, 1)
    keep_mask[offsets[:-1]] = True
    normalized = np.where(word_mask, codes, np.uint32(ord(" ")))
    return (
        normalized[keep_mask],
        offsets_to_segment_ids(offsets).view(np.uint32)[keep_mask],
    )


def _word_characters() -> np.ndarray:
    characters = all_characters()
    is_word_char = np.strings.isalpha(characters)
    is_word_char[_MARKED_SCRIPTS] = ~np.strings.isnumeric(characters[_MARKED_SCRIPTS])
    return is_word_char


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log priors per language and a language-by-bucket matrix of log probabilities."""

    hasher: NgramHasher
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using only the full text.

        The result is ``und`` and 0 if the text is null, empty or has no letters, or if the model
        has no languages. Ties go to the language that sorts first. Each input row, including
        duplicates, gives one output row. Existing columns with either name are replaced.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        hasher = self.hasher
        languages = self.languages
        log_priors = self.log_priors

        def make_classifier() -> Callable[[pa.Array], pa.Array]:
            model = LanguageModel(
                hasher, languages, log_priors, broadcast_log_probs.value
            )
            return partial(model._classify, _word_characters())

        prediction = map_texts(
            make_classifier, "lang_pred string, score double", _SLICE_BYTES
        )
        return with_struct_fields(docs, prediction, ["lang_pred", "score"])

    def _classify(self, is_word_char: np.ndarray, texts: pa.Array) -> pa.Array:
        text_ids, buckets, counts = self.hasher.count(is_word_char, texts)
        starts = np.searchsorted(text_ids, np.arange(len(texts), dtype=text_ids.dtype))
        counts = counts.astype(float)
        terms = (log_probs[buckets] * counts for log_probs in self.log_probabilities)
        log_joint = (
            np.transpose([np.add.reduceat(row, starts) for row in terms])
            + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        labels = pa.array(self.languages).take(log_joint.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        columns = [
            pc.if_else(has_letter, labels, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.05
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` label of every row.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time. If no
    usable rows remain, the model has no languages. Raises ``ValueError`` if the model would have
    more than 2 ** 25 cells, which is 128 languages at 18 bits.
    """
    examples = docs.selectExpr(
        f"{FULL_TEXT_SQL} AS text", "CAST(lang AS STRING) AS lang"
    )
    examples = examples.filter("lang IS NOT NULL")
    max_languages = _MAX_MODEL_CELLS >> hasher.bits
    lang_rows = examples.select("lang").distinct().limit(max_languages + 1).collect()
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {hasher.bits} bits"
        )
    languages = sorted(row.lang for row in lang_rows)

    totals = (
        examples.mapInArrow(
            partial(_count_by_language, hasher, languages),
            "language int, bucket int, count long",
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    matrix = np.zeros((len(languages), (1 << hasher.bits) + 1))
    matrix[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    observed_ids = np.flatnonzero(matrix[:, -1])
    counts = matrix[observed_ids, :-1] + smoothing
    n_texts = matrix[observed_ids, -1]
    return LanguageModel(
        hasher,
        [languages[lang_id] for lang_id in observed_ids],
        np.log(n_texts / n_texts.sum()),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def _count_by_language(
    hasher: NgramHasher, languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's counts per language and bucket. An extra bucket holds the text count."""
    is_word_char = _word_characters()
    for batch in batches:
        has_letter = pc.match_substring_regex(batch["text"], r"\pL")
        for language in batch["lang"].unique():
            texts = batch["text"].filter(
                pc.and_(pc.equal(batch["lang"], language), has_letter)
            )
            totals = np.append(np.zeros(1 << hasher.bits, np.int64), len(texts))
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                np.add.at(totals, *hasher.count(is_word_char, text_slice)[1:])
            buckets = np.flatnonzero(totals).astype(np.int32)
            lang_ids = np.full_like(buckets, languages.index(language.as_py()))
            yield pa.record_batch(
                {"language": lang_ids, "bucket": buckets, "count": totals[buckets]}
            )
