"""Vectorised pre-tokenisation of text batches, equivalent to the byte-level split pattern.

The matches of :data:`patronscope.llm.vocabulary.SPLIT_PATTERN` cover a text without gaps, and
whether a match starts at a character depends only on the neighbouring characters. Array operations
find these boundaries many times faster than running the regex.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from patronscope.llm.batches import (
    N_CODE_POINTS,
    Words,
    code_points,
    from_bytes,
    to_bytes,
)

_LETTER, _NUMBER, _WHITE = 1, 2, 3
# Suffixes that form a single piece with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = slice(0xD800, 0xE000)
# A safe split point: a piece always ends here, and the two sides match independently.
_WORD_END = re.compile(r"\S(?=[ \t\r\n])")


def pattern_classes() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other (0).

    Regex engines support different Unicode versions, so the classes are derived from tiktoken,
    the engine that rank files are normally used with.
    """
    codes = np.delete(np.arange(N_CODE_POINTS, dtype="<u4"), _SURROGATES)
    all_chars = str(codes, "utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.zeros(N_CODE_POINTS, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(all_chars)).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = class_id
    return classes


def iter_text_chunks(text: str, n_chars: int) -> Iterator[str]:
    """Yield chunks split at the first word end after ``n_chars``, preserving piece boundaries."""
    start = 0
    while word_end := _WORD_END.search(text, start + n_chars):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def pretokenize(classes: np.ndarray, texts: pa.Array) -> Words:
    """Split each text into pieces, as bytes. ``classes`` comes from :func:`pattern_classes`."""
    codes, offsets = code_points(texts)
    char_class = classes[codes]
    is_text_boundary = np.zeros(len(codes) + 1, bool)
    is_text_boundary[offsets] = True

    # Start a new piece wherever the character class changes.
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_class[1:] != char_class[:-1]
    # Split off the last whitespace character before a run; if it is a space, attach it to the run.
    is_last_whitespace = (
        (char_class[:-1] == _WHITE)
        & (char_class[1:] != _WHITE)
        & ~is_text_boundary[1:-1]
    )
    is_start[: len(is_last_whitespace)] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (codes[:-1] == ord(" ")))
    # Merge an apostrophe that starts a piece with its contraction suffix.
    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[codes[matches + step] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    data, _ = to_bytes(texts)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    piece_offsets = np.flatnonzero(is_start)
    return Words.of(
        from_bytes(data, byte_offsets[piece_offsets]),
        np.searchsorted(piece_offsets, offsets),
    )
