"""Arrow and NumPy helpers for processing batches of text within a task.

Tasks work on slices of bounded size. The words, code points or tokens of a slice are stored in
one flat array, and ``offsets`` marks the start and end of each text's segment.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from patronscope.llm.frames import FULL_TEXT_SQL

N_CODE_POINTS = 0x110000
SLICE_ROW_BITS = 12

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 12 << 20


def limit_batch_bytes() -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of a batch exist at once, all of them outside the executor's heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_texts(
    create_processor: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Return a column computed by applying an Arrow UDF to each full text.

    ``create_processor`` is called once per non-empty partition. It returns a function that maps
    a slice of texts to one result per text.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = None
        for batch in batches:
            process = process or create_processor()
            yield from map(process, iter_text_slices(batch, slice_bytes))
        # The worker is reused across tasks, and its allocators would otherwise retain freed memory.
        del process
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    limit_batch_bytes()
    return arrow_udf(evaluate, result_type)(expr(FULL_TEXT_SQL))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized text gets its own slice."""
    return iter_slices(
        texts.cast(pa.string()), pc.binary_length(texts).to_numpy(), max_bytes
    )


def iter_slices(
    values: pa.Array, sizes: np.ndarray, max_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_size``; an oversized value gets its own slice."""
    offsets, start = to_offsets(sizes), 0
    while start < len(values):
        max_end = np.searchsorted(offsets, offsets[start] + max_size, side="right") - 1
        end = int(np.clip(max_end, start + 1, start + (1 << SLICE_ROW_BITS)))
        yield values[start:end]
        start = end


def to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list array and their offsets."""
    return lists.flatten(), to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def unflatten(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets; the inverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts and their offsets."""
    utf32 = str(to_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), to_offsets(pc.utf8_length(texts).to_numpy())


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables with ``numpy.strings``."""
    return np.arange(N_CODE_POINTS, dtype=np.uint32).view("U1")


def class_counts(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count the elements of each class per segment, with shape ``(n_segments, n_classes)``."""
    keys = offsets_to_segment_ids(offsets) * n_classes + classes
    return np.bincount(keys, minlength=(len(offsets) - 1) * n_classes).reshape(
        -1, n_classes
    )


def value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment id and count for each distinct non-negative value in each segment."""
    stride = int(values.max(initial=0)) + 1
    dtype = np.uint32 if stride * len(offsets) < 2**32 else np.uint64
    keys, counts = np.unique(
        offsets_to_segment_ids(offsets).astype(dtype) * dtype(stride)
        + values.astype(dtype),
        return_counts=True,
    )
    return (keys // dtype(stride)).astype(np.intp), counts


def entropies(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of each segment in bits, or 0 for an empty segment."""
    segment_ids, counts = value_counts(values, offsets)
    probs = counts / np.diff(offsets)[segment_ids]
    return np.bincount(
        segment_ids, probs * np.log2(1 / probs), len(offsets) - 1
    ).astype(float)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: ``index`` maps each occurrence into ``distinct``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, occurrences: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the given word occurrences."""
        encoded = occurrences.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty strings."""
        parts, offsets = flatten(pc.ascii_split_whitespace(texts))
        non_empty = pc.binary_length(parts).to_numpy() > 0
        return cls.of(parts.filter(non_empty), to_offsets(non_empty)[offsets])

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Given a count for each distinct word, sum the counts over the words of each text."""
        return np.diff(to_offsets(per_word[self.index])[self.offsets])

    def spell_out(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expand one token list per distinct word into the tokens and offsets of all texts."""
        values, starts = flatten(tokens)
        lengths = np.diff(starts)[self.index]
        out_offsets = to_offsets(lengths)
        indices = np.repeat(starts[self.index] - out_offsets[:-1], lengths) + np.arange(
            out_offsets[-1]
        )
        return values.to_numpy()[indices], out_offsets[self.offsets]


class WordCache:
    """Memory-bounded cache for the results of an expensive per-word function in one partition."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._results = None

    def __call__(self, distinct: pa.Array) -> pa.Array:
        """Return the result for each word. The input must not contain duplicates."""
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._words, self._results = distinct, self._compute(distinct)
            return self._results
        input_idx = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._results = pa.concat_arrays([self._results, self._compute(misses)])
        return self._results.take(cache_idx)
