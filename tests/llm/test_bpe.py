import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from trendrank.llm import bpe, queries
from trendrank.llm.tables import read_documents, tokenizer_file

FRAGMENTS = [
    *"ab Z,.'\n\t\r09é漢😀\u00a0\u0085\u2003\u3000\x1c\x00",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "aaaaa",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary.load(path)


@pytest.fixture(scope="module")
def expected_ids(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_batch_encoding_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_pieces_at_and_beyond_matrix_width_boundaries(vocabulary, expected_ids):
    letters = "".join(TextGenerator().words(4000))
    sizes = [
        size + delta for size in (*bpe.MATRIX_WIDTHS, 20_000) for delta in (-1, 0, 1)
    ]
    texts = [
        source[:size]
        for size in sizes
        for source in (letters, "a" * size, " " * size, "=-" * size, "7" * size)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_merges_leftmost_pair_first_on_ties():
    small_vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)}
        | {b"aa": 256, b"ab": 257, b"aaab": 258}
    )
    ids = small_vocabulary.encode(pa.array(["aaa", "baaab"]))
    assert [np.frombuffer(row, "<u4").tolist() for row in ids.to_pylist()] == [
        [256, 97],
        [98, 258],
    ]


def test_invalid_utf8_round_trips(vocabulary):
    # Corrupted on purpose for this test.
    invalid_utf8 = [b"caf\xc3 \xff\xfe ok", b"\x80"]
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(invalid_utf8))).to_pylist()
        == invalid_utf8
    )


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([np.array([1, 99_999], "<u4").tobytes()]))


def test_handles_edge_case_texts_and_conflicting_columns(
    spark, vocabulary, expected_ids
):
    texts = [*EDGE_CASE_TEXTS, TextGenerator().text(800_000)]
    rows = collect_sorted_by_id(
        bpe.decode(
            bpe.encode(
                with_conflicting_columns(make_documents_df(spark, texts)), vocabulary
            ),
            vocabulary,
        )
    )
    assert [row["ids"] for row in rows] == list(map(expected_ids, texts))
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]
    assert all(
        row["n_tokens"] * 4 == len(row["ids"]) and row["score"] == "mine"
        for row in rows
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, sample_dir, expected_ids
):
    for row, doc in zip(
        collect_sorted_by_id(queries.bpe_round_trip(spark, sample_dir)),
        collect_sorted_by_id(read_documents(spark, sample_dir)),
    ):
        assert (
            row["ids_sha256"] == hashlib.sha256(expected_ids(doc["text"])).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
