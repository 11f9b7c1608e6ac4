"""Tests for tree-reduced byte-pair encoding, with tiktoken as the reference implementation."""

import struct
import unicodedata

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.frames import create_local_df
from cupel.llm.bpe import SPLIT_PATTERN, Tokenizer, encode_texts, read_ranks
from cupel.llm.bpe_tree import Vocabulary
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
LETTERS = st.lists(st.text(alphabet="ab", max_size=90), min_size=1)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def expected(ranks):
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference.encode_ordinary


@pytest.fixture(scope="module")
def encode(ranks):
    vocabulary = Vocabulary(ranks)
    return lambda text: encode_texts(["", text, "x"], vocabulary, SPLIT_PATTERN)[
        1
    ].tolist()


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text(alphabet="ae's \n\t1.é\x1c\x85"))
def test_encoding_matches_tiktoken_for_arbitrary_text(encode, expected, text):
    assert encode(text) == expected(text)


def test_splitting_matches_tiktoken_for_assigned_characters(encode, expected):
    assigned_chars = (
        c for c in map(chr, range(0x3400)) if unicodedata.category(c) != "Cn"
    )
    text = "".join(f"a{c}a 1{c} {c}  {c}." for c in assigned_chars)
    assert encode(text) == expected(text)


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "0", "aab", "é", "\n"])
def test_long_runs_with_cascading_boundary_merges_match_tiktoken(
    encode, expected, unit
):
    assert encode("x" + unit * 5001) == expected("x" + unit * 5001)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(alphabet="ab", min_size=2, max_size=5), unique=True), LETTERS)
def test_tree_reduction_matches_tiktoken_for_arbitrary_merge_ranks(merges, pieces):
    ranks = SINGLE_BYTES | {token.encode(): 256 + i for i, token in enumerate(merges)}
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoded = Vocabulary(ranks).encode([piece.encode() for piece in pieces])
    assert encoded.to_pylist() == [reference.encode_ordinary(piece) for piece in pieces]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_texts(spark, ranks, expected, packed):
    texts = [
        None,
        "",
        "it's <|endoftext|> 😀\0",
        "twice",
        "twice",
        random_text(1, 30_000),
    ]
    tokenizer = Tokenizer(spark, ranks)
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    result_df = tokenizer.decode(tokenizer.encode(docs_df, packed=packed))
    assert "Exchange" not in get_physical_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    for row, text in zip(rows, texts, strict=True):
        ids = expected(text or "")
        assert row.token_ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert row.decoded == (text or "").encode()
    assert preserves_conflicting_columns(rows)
    assert not packed or collect_sorted_by_id(tokenizer.round_trip(docs_df)) == rows


def test_null_and_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], None, [104, None], [256], [-1], [104] * 9000 + [999]]
    df = create_local_df(
        spark, [{"token_ids": ids} for ids in id_lists], "token_ids array<int>"
    )
    decoded = Tokenizer(spark, SINGLE_BYTES).decode(df).collect()
    assert [row.decoded for row in decoded] == [b"hi", *[None] * 5]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(spark, {b"a": 0})


def test_empty_table(spark):
    tokenizer = Tokenizer(spark, SINGLE_BYTES)
    assert tokenizer.decode(tokenizer.encode(make_documents(spark, []))).collect() == []
