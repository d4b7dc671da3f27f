"""Word n-gram sets, their MinHash bands, and exact comparison of the sets that share a band."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patronscope.llm.batches import (
    Words,
    flatten,
    unflatten,
    offsets_to_segment_ids,
    to_offsets,
)

SIGNATURE_SCHEMA = "fingerprint binary, n_grams long, bands array<long>"
BANDED_SET_SCHEMA = "bands array<long>, grams array<long>"

# The increment and the two multipliers of SplitMix64.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# N-grams that occur in more than 1/divisor of a tile's sets are compared as a dense matrix.
_DENSE_CUTOFF_DIVISOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text is represented as its set of lower-cased ``n_words``-word n-grams, each hashed to 64
    bits; a shorter text is a single n-gram. Texts are linked if the Jaccard similarity of their
    sets is at least ``threshold``. Using at most ``max_hashes`` MinHash values, a pair at the
    threshold is found with probability at least ``recall``, which rises for more similar pairs.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 288
    seed: int = 0

    def __post_init__(self):
        if not (self.n_words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "n_words must be positive, threshold in (0, 1] and recall in (0, 1)"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), maximizing rows per band to minimize false positives."""
        for n_rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**n_rows
            if 1 - (1 - collision_prob) ** (self.max_hashes // n_rows) >= self.recall:
                log_miss_prob = (
                    math.log1p(-collision_prob) if collision_prob < 1 else -math.inf
                )
                return (
                    max(1, math.ceil(math.log1p(-self.recall) / log_miss_prob)),
                    n_rows,
                )
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a :data:`SIGNATURE_SCHEMA` struct per text.

        Texts with the same word sequence have the same fingerprint.
        """
        grams, offsets = self._grams(texts)
        grams_per_text = np.split(grams, offsets[1:-1])
        digests = [
            xxhash.xxh3_128_digest(row) if len(row) else None for row in grams_per_text
        ]
        columns = [
            pa.array(digests, pa.binary()),
            np.diff(offsets),
            self._bands(grams, offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "n_grams", "bands"])

    def banded_sets(self, texts: pa.Array) -> pa.Array:
        """Return a :data:`BANDED_SET_SCHEMA` struct per text, the input to :meth:`links`."""
        grams, offsets = self._grams(texts)
        sorted_grams = np.concatenate([*map(np.sort, np.split(grams, offsets[1:-1]))])
        is_first = np.ones(len(sorted_grams) + 1, bool)
        is_first[1:-1] = sorted_grams[1:] != sorted_grams[:-1]
        is_first[offsets] = True
        gram_sets = unflatten(
            sorted_grams[is_first[:-1]].view(np.int64), to_offsets(is_first)[offsets]
        )
        return pa.StructArray.from_arrays(
            [self._bands(grams, offsets), gram_sets], ["bands", "grams"]
        )

    def links(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Return a boolean matrix of left/right pairs that share a band and meet the threshold."""
        left_bands = left.field("bands").flatten().to_numpy().reshape(len(left), -1)
        right_bands = right.field("bands").flatten().to_numpy().reshape(len(right), -1)
        is_candidate = np.zeros((len(left), len(right)), bool)
        for left_band, right_band in zip(left_bands.T, right_bands.T):
            is_candidate |= left_band[:, None] == right_band
        gram_sets = left.field("grams"), right.field("grams")
        n_shared = _intersection_sizes(*gram_sets, is_candidate)
        n_union = (
            np.add.outer(*(side.value_lengths().to_numpy() for side in gram_sets))
            - n_shared
        )
        return is_candidate & (n_shared / n_union >= self.threshold)

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(pc.utf8_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.index
        ]
        lengths = np.diff(words.offsets)
        remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(hashes))
        grams = hashes
        for step in range(1, self.n_words):
            grams = grams * _GOLDEN + np.roll(hashes, -step) * (remaining > step)
        is_complete = remaining >= np.repeat(np.minimum(lengths, self.n_words), lengths)
        return _mix_hash(grams[is_complete]), to_offsets(is_complete)[words.offsets]

    def _bands(self, grams: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the band hashes of each text, or an empty list for a text without words."""
        n_bands, n_rows = self.banding()
        # The n-gram hashes are well mixed, so an odd multiplier acts as a random permutation.
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(n_rows, n_bands)
        )
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        grams32 = grams.astype(np.uint32)
        bands = np.arange(n_bands, dtype=np.uint64)[:, None]
        permuted = np.empty_like(grams32)
        for multipliers in coefficients.astype(np.uint32) | 1:
            min_hashes = [
                np.minimum.reduceat(
                    np.multiply(grams32, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
            bands = _mix_hash(bands * _GOLDEN + np.array(min_hashes, np.uint64))
        return unflatten(
            bands.T.ravel().view(np.int64), to_offsets(has_words * n_bands)
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def _intersection_sizes(
    left: pa.Array, right: pa.Array, is_candidate: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each candidate pair of a left and a right set.

    Near-duplicates share most of their n-grams, so one matrix product counts those for all pairs.
    The rarer n-grams are looked up for one left set at a time.
    """
    grams, offsets = flatten(pa.concat_arrays([left, right]))
    gram_ids = grams.dictionary_encode().indices.to_numpy()
    set_ids = offsets_to_segment_ids(offsets)
    doc_freq = np.bincount(gram_ids)
    is_dense = doc_freq * _DENSE_CUTOFF_DIVISOR > len(left) + len(right)
    dense_mask = is_dense[gram_ids]
    # float32 represents integers exactly up to 2 ** 24.
    dtype = np.float32 if is_dense.sum() < 2**24 else np.float64
    matrix = np.zeros((len(left) + len(right), is_dense.sum()), dtype)
    matrix[set_ids[dense_mask], to_offsets(is_dense)[gram_ids[dense_mask]]] = 1
    sizes = (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)

    in_left = np.bincount(gram_ids[: offsets[len(left)]], minlength=len(doc_freq)) > 0
    rare_mask = ~dense_mask & in_left[gram_ids] & (set_ids >= len(left))
    rare_gram_ids = gram_ids[rare_mask]
    rare_set_ids = set_ids[rare_mask] - len(left)
    last_seen_row = np.full(len(doc_freq), -1, np.int32)
    for row in np.flatnonzero(is_candidate.any(axis=1)) if len(rare_gram_ids) else ():
        last_seen_row[gram_ids[offsets[row] : offsets[row + 1]]] = row
        matching_set_ids = rare_set_ids[last_seen_row[rare_gram_ids] == row]
        sizes[row] += np.bincount(matching_set_ids, minlength=len(right))
    return sizes
