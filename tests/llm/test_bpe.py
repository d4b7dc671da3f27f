import hashlib
import random
import string
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from patronscope.llm.batches import unflatten
from patronscope.llm.bpe import ByteBpe
from patronscope.llm.pieces import pattern_classes, pretokenize, iter_text_chunks
from patronscope.llm.queries import token_digests
from patronscope.llm.vocabulary import (
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    tokenizer_path,
)
from tests.comparing import physical_plan
from tests.llm.documents import collect_by_id, create_docs_df, prose

CHAR_CLASSES = pattern_classes()
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARS = "  ''' \n\t\r\x0b\x1c\x85\xa0　\x00strevmldSé语😀19½٣.,-"


def build_tiktoken_encoder(name: str) -> tiktoken.Encoding:
    ranks = parse_ranks(read_vocabulary(tokenizer_path(name)))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(tokenizer_path("byte_bpe_50k.tiktoken"))


@settings(max_examples=1000)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=4))
def test_pretokenize_matches_split_pattern(texts):
    pieces = pretokenize(CHAR_CLASSES, pa.array(texts))
    actual = unflatten(
        pieces.distinct.take(pieces.index).cast(pa.string()), pieces.offsets
    ).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(max_examples=1000)
@given(st.text(EDGE_CASE_CHARS, max_size=40), st.integers(0, 6))
def test_chunking_preserves_pretoken_boundaries(text, n_chars):
    chunk_pieces = (
        regex.findall(SPLIT_PATTERN, chunk) for chunk in iter_text_chunks(text, n_chars)
    )
    assert sum(chunk_pieces, []) == regex.findall(SPLIT_PATTERN, text)


def test_long_text_matches_tiktoken_and_round_trips(spark, bpe):
    text = prose(0, 200_000) + "".join(
        random.Random(0).choices(EDGE_CASE_CHARS, k=600_000)
    )
    (row,) = (
        bpe.round_trip(create_docs_df(spark, [text]))
        .select("token_ids", "decoded")
        .collect()
    )
    assert row == (
        build_tiktoken_encoder("byte_bpe_50k.tiktoken").encode_ordinary(text),
        text.encode(),
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(spark, name):
    rng = random.Random(0)
    unicode_chars = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x34000))]
    texts = [
        "I'll say it's what they've we're he'd I'm don't 'S <|endoftext|>",
        *("".join(rng.choices(EDGE_CASE_CHARS, k=200)) for _ in range(100)),
        *("".join(rng.choices(unicode_chars, k=300)) for _ in range(30)),
        *(
            "".join(rng.choices(alphabet, k=700))
            for alphabet in ("ab", "ACGT", "=-", "etao", "01")
        ),
        "".join(rng.choices(string.ascii_letters, k=30_000)),
        *(
            unit * n
            for unit in ("a", " ", "\n", "é", "ha", "0")
            for n in (2, 3, 63, 64, 65, 1001)
        ),
    ]
    encoded = collect_by_id(
        ByteBpe.load(tokenizer_path(name)).encode(create_docs_df(spark, texts))
    )
    expected = build_tiktoken_encoder(name).encode_ordinary_batch(texts)
    assert [encoded[doc_id].token_ids for doc_id in range(len(texts))] == expected


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    tokenizer = ByteBpe.from_ranks(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    )
    encoded = collect_by_id(
        tokenizer.encode(create_docs_df(spark, ["abc", "aaa", "aaaaaab", "a" * 71]))
    )
    assert [encoded[doc_id].token_ids for doc_id in range(4)] == [
        [97, 256],
        [258, 97],
        [259, 97, 257],
        [259] * 17 + [258, 97],
    ]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="lower rank"):
        ByteBpe.from_ranks(BYTE_RANKS | {b"abc": 256})


def test_edge_case_rows_round_trip_without_shuffle(bpe, odd_docs):
    for decoded in (bpe.round_trip(odd_docs), bpe.decode(bpe.encode(odd_docs))):
        rows = decoded.select("text", "decoded", "key").collect()
        assert len(rows) == odd_docs.count() and "Exchange" not in physical_plan(
            decoded
        )
        assert all(
            row.decoded == (row.text or "").encode() and row.key == "mine"
            for row in rows
        )


def test_invalid_utf8_is_read_as_replacement_characters(spark, bpe):
    # The text is deliberately corrupted.
    corrupt_docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.round_trip(corrupt_docs).select("decoded").first().decoded == "a�b".encode()
    )


def test_unknown_ids_decode_to_null(spark, bpe):
    token_id_lists = [[15496, 995], [], None, [15496, 50256], [None], [-1]]
    decoded = bpe.decode(
        spark.createDataFrame([*zip(token_id_lists)], "token_ids array<int>").coalesce(
            1
        )
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"Hello world",
        b"",
        b"",
        *[None] * 3,
    ]


def test_empty_input_returns_no_rows(bpe, no_docs):
    assert (
        bpe.round_trip(no_docs).collect()
        == bpe.decode(bpe.encode(no_docs)).collect()
        == []
    )


def test_corpus_token_digests_match_tiktoken(spark, medium_dir, corpus):
    encode = build_tiktoken_encoder("byte_bpe_50k.tiktoken").encode_ordinary
    expected = {}
    for doc_id, doc in corpus.items():
        token_ids = encode(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        expected[doc_id] = (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
    assert collect_by_id(token_digests(spark, medium_dir)) == expected
