"""Byte-level BPE encoding and decoding as DuckDB queries inside each partition.

A word starts as one row per byte. A recursive query joins adjacent token pairs to the merge table
and merges each word's leftmost lowest-rank pair until no mergeable pairs remain. Each distinct
word in a partition is encoded once. Decoding joins token ids to their bytes and concatenates
them in order. Neither operation requires a shuffle.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from patronscope.llm.batches import (
    WordCache,
    flatten,
    from_bytes,
    limit_batch_bytes,
    map_texts,
    unflatten,
    offsets_to_segment_ids,
    iter_slices,
    to_bytes,
)
from patronscope.llm.frames import with_struct_fields
from patronscope.llm.pieces import pattern_classes, pretokenize, iter_text_chunks
from patronscope.llm.vocabulary import parse_ranks, read_vocabulary

_SLICE_BYTES = 512 << 10
_SLICE_TOKENS = 1 << 18
_LONG_WORD_BYTES = 64

# Each row stores the next token. A merge replaces the pair's right row with the merged token,
# drops the left row, and updates next_token on the preceding row.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE state(word, position, token, next_token, done) AS (
    SELECT word, position, token, next_token, false FROM seeds WHERE NOT is_long
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) + position) AS choice
            FROM state JOIN merges ON token = left_token AND next_token = right_token
            GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS pair
            FROM lowest
        )
        SELECT word,
               if(position > pair, position - 1, position),
               if(position = pair + 1, merged, token),
               if(position = pair - 1, merged, next_token),
               merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT done AND position IS DISTINCT FROM pair
    )
)
SELECT position, token FROM state WHERE done
"""

# Merging one pair per iteration would be quadratic for long words. A merge only creates pairs of
# higher rank, so all left-to-right merges of the same rank can be applied in one iteration. In a
# run of identical tokens, this merges every second pair.
MERGE_EQUAL_PAIRS_SQL = """
WITH RECURSIVE state(word, position, token, done) AS (
    SELECT word, position, token, false FROM seeds WHERE is_long
    UNION ALL (
        WITH neighbours AS (
            SELECT word, position, token, lead(token) OVER along AS next_token,
                   row_number() OVER along AS place,
                   token IS DISTINCT FROM lag(token) OVER along AS starts_run
            FROM state WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY position)
        ), pairs AS (
            SELECT word, position, token, min(rank) OVER (PARTITION BY word) AS merged,
                   place - max(if(starts_run, place, 0)) OVER along AS place_in_run,
                   rank = merged AND (token <> next_token OR place_in_run % 2 = 0) AS is_chosen
            FROM neighbours LEFT JOIN merges ON token = left_token AND next_token = right_token
            WINDOW along AS (PARTITION BY word ORDER BY position)
        )
        SELECT word, position, if(is_chosen, merged, token), merged IS NULL FROM pairs
        QUALIFY lag(is_chosen) OVER (PARTITION BY word ORDER BY position) IS NOT TRUE
    )
)
SELECT position, token FROM state WHERE done
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, count(*) AS n_known, unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM ids JOIN spellings USING (token)
GROUP BY text
"""


@dataclass(frozen=True, eq=False)
class ByteBpe:
    """Byte-level BPE tokeniser backed by small broadcast lookup tables, with no special tokens.

    ``encode``, ``decode`` and ``round_trip`` treat a null text or list as empty and return empty
    results for it. Texts are never truncated, and each input row produces one output row,
    including duplicates. Existing columns with the same names as the outputs are overwritten.
    """

    tables: Mapping[str, pa.Table | np.ndarray]

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a tokeniser from a rank file."""
        return cls.from_ranks(parse_ranks(read_vocabulary(path)))

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "ByteBpe":
        """Build a tokeniser, checking that all bytes are tokens and merges use only lower ranks."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (left, right, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if (left := ranks.get(token[:split], rank)) < rank
            and (right := ranks.get(token[split:], rank)) < rank
        ]
        merges = np.array(merges, np.int32).reshape(-1, 3)
        ids = pa.array(ranks.values(), pa.int32())
        tokens = pa.array(list(ranks))
        tables = {
            "merges": pa.table([*merges.T], ["left_token", "right_token", "rank"]),
            "spellings": pa.table(
                {"token": ids, "hex": [token.hex() for token in ranks]}
            ),
            "byte_tokens": np.array(
                [ranks[bytes([byte])] for byte in range(256)], np.int32
            ),
            "joinable": _mergeable_byte_pairs(tokens),
            "classes": pattern_classes(),
        }
        if _VocabularyDatabase(tables).contract(tokens).flatten() != ids:
            raise ValueError(
                "some tokens do not result from merging tokens of lower rank"
            )
        return cls(tables)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise ``text`` and add the ids as the array column ``token_ids``."""
        ids = self._from_ids(
            docs, lambda _, tokens, offsets: unflatten(tokens, offsets), "array<int>"
        )
        return docs.withColumn("token_ids", ids)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes of ``token_ids``, or null if any id is null or unknown."""
        broadcast_tables = encoded.sparkSession.sparkContext.broadcast(self.tables)

        @arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            database = None
            for batch in batches:
                database = database or _VocabularyDatabase(broadcast_tables.value)
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                for id_lists in iter_slices(batch, lengths, _SLICE_TOKENS):
                    yield database.concatenate(*flatten(id_lists))

        limit_batch_bytes()
        return encoded.withColumn(
            "decoded", decode_udf(col("token_ids").cast("array<long>"))
        )

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Encode and decode in one pass, adding ``n_tokens``, ``token_ids`` and ``decoded``.

        With ``packed`` the ids are one binary value of little-endian unsigned 32-bit integers.
        """

        def build_result(
            database: _VocabularyDatabase, tokens: np.ndarray, offsets: np.ndarray
        ) -> pa.Array:
            ids = (
                from_bytes(tokens.astype("<u4"), 4 * offsets)
                if packed
                else unflatten(tokens, offsets)
            )
            decoded = database.concatenate(pa.array(tokens), offsets)
            return pa.StructArray.from_arrays(
                [np.diff(offsets), ids, decoded], field_names
            )

        field_names = ["n_tokens", "token_ids", "decoded"]
        field_types = ["long", "binary" if packed else "array<int>", "binary"]
        result_type = ", ".join(map(" ".join, zip(field_names, field_types)))
        return with_struct_fields(
            docs, self._from_ids(docs, build_result, result_type), field_names
        )

    def _from_ids(
        self, docs: DataFrame, build_result: Callable[..., pa.Array], result_type: str
    ) -> Column:
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(self.tables)

        def process(
            database: _VocabularyDatabase, token_cache: WordCache, texts: pa.Array
        ) -> pa.Array:
            return build_result(
                database,
                *_encode(broadcast_tables.value["classes"], token_cache, texts),
            )

        def create_processor() -> Callable[[pa.Array], pa.Array]:
            database = _VocabularyDatabase(broadcast_tables.value)
            return partial(process, database, WordCache(database.contract))

        return map_texts(create_processor, result_type, _SLICE_BYTES)


def _encode(
    classes: np.ndarray, token_cache: WordCache, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the token ids and offsets of a slice. A single-text slice is encoded in chunks."""

    def encode_batch(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pretokenize(classes, batch)
        return pieces.spell_out(token_cache(pieces.distinct))

    if len(texts) > 1:
        return encode_batch(texts)
    chunks = iter_text_chunks(texts[0].as_py(), _SLICE_BYTES)
    tokens = np.concatenate([encode_batch(pa.array([chunk]))[0] for chunk in chunks])
    return tokens, np.array([0, len(tokens)])


def _mergeable_byte_pairs(tokens: pa.Array) -> np.ndarray:
    """Return a 256 x 256 mask of the byte pairs that are adjacent in at least one token."""
    data, offsets = to_bytes(tokens)
    within_token = np.diff(offsets_to_segment_ids(offsets)) == 0
    mergeable = np.zeros((256, 256), bool)
    mergeable[data[:-1][within_token], data[1:][within_token]] = True
    return mergeable


class _VocabularyDatabase:
    """In-process DuckDB holding the vocabulary; single-threaded because a task has one core."""

    def __init__(self, tables: Mapping[str, pa.Table | np.ndarray]):
        self._connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name in ("merges", "spellings"):
            self._connection.from_arrow(tables[name]).create(name)
        self._byte_tokens = tables["byte_tokens"]
        self._joinable = tables["joinable"]

    def contract(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to non-empty byte strings and return a list of token ids for each."""
        data, offsets = to_bytes(words)
        # Split words between bytes that are never adjacent in a token, as no merge can span them.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word = offsets_to_segment_ids(boundaries)
        token = self._byte_tokens[data]
        next_token = np.where(is_boundary[1:], -1, np.roll(token, -1))
        is_long = np.diff(boundaries) > _LONG_WORD_BYTES
        seeds = {
            "word": word,
            "position": np.arange(len(data), dtype=np.int32),
            "token": token,
            "next_token": next_token,
            "is_long": is_long[word],
        }
        self._connection.register("seeds", pa.table(seeds))
        # Merged tokens keep their order, and their positions stay within the word's byte range.
        tokens_by_position = np.full(len(data), -1, np.int32)
        for query, mask in (
            (MERGE_LEFTMOST_PAIRS_SQL, ~is_long),
            (MERGE_EQUAL_PAIRS_SQL, is_long),
        ):
            if mask.any():
                rows = self._connection.execute(query).fetchnumpy()
                tokens_by_position[rows["position"]] = rows["token"]
        positions = np.flatnonzero(tokens_by_position >= 0)
        return unflatten(
            tokens_by_position[positions], np.searchsorted(positions, offsets)
        )

    def concatenate(self, tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode each token sequence to bytes, or to null if it contains an unknown token."""
        position = np.arange(len(tokens), dtype=np.int32)
        ids = pa.table(
            {
                "text": offsets_to_segment_ids(offsets),
                "position": position,
                "token": tokens,
            }
        )
        n_unknown = np.diff(offsets)
        chunks_by_text = [[] for _ in n_unknown]
        for start in range(0, len(ids), _SLICE_TOKENS):
            self._connection.register("ids", ids.slice(start, _SLICE_TOKENS))
            for text_idx, n_known, content in self._connection.execute(
                CONCATENATE_TOKENS_SQL
            ).fetchall():
                n_unknown[text_idx] -= n_known
                chunks_by_text[text_idx].append(content)
        return pa.array(
            [b"".join(chunks) for chunks in chunks_by_text],
            pa.binary(),
            mask=n_unknown > 0,
        )
