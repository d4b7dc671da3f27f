"""Vectorized count and ratio statistics for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronscope.llm.batches import (
    Words,
    all_characters,
    class_counts,
    code_points,
    entropies,
    flatten,
    from_bytes,
    offsets_to_segment_ids,
    to_bytes,
    to_offsets,
    value_counts,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

_CHARACTER_CLASSES = (
    "other",
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "comma",
    "exclamation",
)
FEATURES = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "word_entropy",
    "repeat_word_share",
    "words_per_line",
    "dup_line_share",
    "symbol_share",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
)

_SHORT_WORD, _LONG_WORD = 3, 15
# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def basic_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNTS` for each text."""
    data, offsets = to_bytes(words.distinct)
    symbol_counts = np.diff(to_offsets(np.isin(data, list(SYMBOLS.encode())))[offsets])
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": words.total(symbol_counts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = flatten(pc.split_pattern(texts, "\n"))
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    encoded_lines = Words.of(
        lines.filter(is_nonblank), to_offsets(is_nonblank)[offsets]
    )
    text_ids, _ = value_counts(encoded_lines.index, encoded_lines.offsets)
    return np.diff(encoded_lines.offsets) - np.bincount(text_ids, minlength=len(texts))


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count words in repeated n-grams per text, prefiltering by hash before comparing exactly."""
    text_ids = offsets_to_segment_ids(words.offsets)
    n_windows = max(len(text_ids) - WINDOW_WORDS + 1, 0)
    hashes = text_ids[:n_windows].astype(np.uint64)
    for shift in range(WINDOW_WORDS):
        hashes = hashes * _HASH_MULTIPLIER + words.index[shift:][:n_windows].astype(
            np.uint64
        )
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    starts = starts[text_ids[starts] == text_ids[starts + WINDOW_WORDS - 1]]

    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    windows = np.column_stack([text_ids[starts], words.index[positions]])
    byte_offsets = np.arange(len(starts) + 1) * windows.itemsize * windows.shape[1]
    window_ids = (
        from_bytes(windows.ravel(), byte_offsets).dictionary_encode().indices.to_numpy()
    )
    in_repeated_window = np.zeros(len(text_ids), bool)
    in_repeated_window[positions[np.bincount(window_ids)[window_ids] > 1]] = True
    return np.bincount(text_ids[in_repeated_window], minlength=len(words.offsets) - 1)


def character_classes() -> np.ndarray:
    """Build the lookup table from code point to character class used by :func:`features`."""
    characters = all_characters()
    masks = {
        "upper": np.strings.isupper(characters),
        "lower": np.strings.isalpha(characters),
        "digit": np.strings.isnumeric(characters),
        "space": np.strings.isspace(characters),
        "stop": characters == ".",
        "comma": characters == ",",
        "exclamation": characters == "!",
    }
    return np.select([*masks.values()], [*map(_CHARACTER_CLASSES.index, masks)]).astype(
        np.uint8
    )


def features(class_lookup: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute :data:`FEATURES` as an (n_texts, n_features) array. A zero denominator yields 0."""
    words = Words.split(texts)
    counts = basic_counts(texts, words)
    n_words = np.maximum(counts["n_words"], 1)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    text_ids, word_counts = value_counts(words.index, words.offsets)
    top_word_counts = np.zeros(len(texts), word_counts.dtype)
    np.maximum.at(top_word_counts, text_ids, word_counts)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    codes, offsets = code_points(texts)
    n_chars = np.maximum(np.diff(offsets), 1)
    counts_by_class = class_counts(
        class_lookup[codes], offsets, len(_CHARACTER_CLASSES)
    )

    feature_values = {
        "n_words": counts["n_words"],
        "mean_word_length": counts["word_chars"] / n_words,
        "short_word_share": words.total(lengths <= _SHORT_WORD) / n_words,
        "long_word_share": words.total(lengths >= _LONG_WORD) / n_words,
        "letterless_word_share": words.total(~has_letter) / n_words,
        "distinct_word_share": np.bincount(text_ids, minlength=len(texts)) / n_words,
        "top_word_share": top_word_counts / n_words,
        "word_entropy": entropies(words.index, words.offsets),
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "dup_line_share": counts["n_dup_lines"] / n_lines,
        "symbol_share": counts["n_symbols"] / n_chars,
    }
    feature_values |= {
        f"{name}_share": n / n_chars
        for name, n in zip(_CHARACTER_CLASSES, counts_by_class.T)
    }
    return np.column_stack([feature_values[name] for name in FEATURES])
