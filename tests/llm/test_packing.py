import itertools
import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from trendrank.llm import queries
from trendrank.llm.grouping_ga import Island
from trendrank.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from trendrank.llm.pieces import tokenize_into_pieces
from trendrank.llm.tables import read_documents, tokenizer_file


def expected_pieces(tokenizer_path, texts, capacity):
    """Yield the expected ``doc_id, piece, start, ids`` tuples, using each text's list index as its id."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, np.array(ids[start:end], "<u4").tobytes()


def count_gapless_sequences(rows, capacity):
    end_offsets = {}
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + (row.length or 0)
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_reference_tokenizer_ids(spark, name):
    generator = TextGenerator()
    fragments = [
        *"ab Z,.'\n\t09é漢😀\u00a0\u0085\u2003\x1c",
        "'s",
        "  ",
        " the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(20_000),
        *(" a" * count for count in (62, 63, 64, 127)),
    ]
    texts += ["".join(generator.random.choices(fragments, k=60)) for _ in range(300)]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, texts)),
        tokenizer_file(name),
        capacity=64,
    ).collect()
    assert all(len(row.ids) == 4 * row.length for row in pieces)
    actual = sorted((row.doc_id, row.piece, row.start, row.ids) for row in pieces)
    assert actual == list(expected_pieces(tokenizer_file(name), texts, 64))


def test_sequences_concatenate_pieces_in_offset_order(spark):
    generator = TextGenerator()
    docs = make_documents_df(spark, [generator.text(count) for count in range(60)])
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=100),
        capacity=100,
    )
    rows = sorted(packed_df.collect(), key=lambda row: row.offset)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(rows, 100)
    for sequence in sequences:
        pieces = [row for row in rows if row.sequence_id == sequence.sequence_id]
        assert (sequence.ids, sequence.doc_ids) == (
            b"".join(row.ids for row in pieces),
            [row.doc_id for row in pieces],
        )


def test_multi_pool_packing_with_edge_cases_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(hash(id), 100) + 1L AS length"
    )
    edge_cases_df = spark.createDataFrame(
        [(None, 0, 7), (None, None, None), (5, 0, 0), (5, 0, 0)],
        "a long, b int, c long",
    )
    pieces_df = pieces_df.union(edge_cases_df).selectExpr(
        "*", "'mine' AS pool", "'mine' AS bins", "'old' AS offset"
    )
    packings = [
        pack_pieces(
            pieces_df.repartition(n_partitions), 100, EvolutionConfig(pool_pieces=500)
        ).collect()
        for n_partitions in (1, 5)
    ]
    assert sorted(packings[0], key=str) == sorted(packings[1], key=str)
    assert len(packings[0]) == 3004 and {
        (row.pool, row.bins) for row in packings[0]
    } == {("mine", "mine")}
    assert (
        count_gapless_sequences(packings[0], 100)
        < 1.05 * sum(row.length or 0 for row in packings[0]) / 100
    )


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_hot_key_pieces_are_distributed_across_pools(spark, hot_id):
    pieces_df = spark.range(3000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 30, id % 100) AS length",
        "id",
    )
    rows = pack_pieces(
        pieces_df, 100, EvolutionConfig(pool_pieces=300, children=2)
    ).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    assert np.bincount([row.sequence_id >> 32 for row in rows]).max() < 400
    assert (
        count_gapless_sequences(rows, 100)
        < 1.05 * sum(row.length for row in rows) / 100
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_empty_input_or_only_full_length_pieces(spark, count):
    pieces_df = spark.range(count).selectExpr(
        "id AS doc_id", "0 AS piece", "2048L AS length"
    )
    assert len({row.sequence_id for row in pack_pieces(pieces_df).collect()}) == count


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(Exception, match="between 0 and 2048"):
        pack_pieces(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 2049L AS length")
        ).collect()


@settings(max_examples=100, deadline=None)
@given(lengths=st.lists(st.integers(0, 30), min_size=1, max_size=60))
def test_genetic_operators_produce_valid_packings(lengths):
    island = Island(np.sort(lengths)[::-1], 30, np.random.default_rng(0))
    parent_a, parent_b = island.founders()
    for packing in (
        parent_a,
        parent_b,
        island.crossover(parent_a, parent_b),
        island.mutate(parent_a),
    ):
        assert set(packing.tolist()) == set(range(packing.max() + 1))
        assert (
            island.fills(packing).max() <= 30
            and island.cost(packing)[0] >= island.lower_bound()
        )


def test_evolution_outperforms_best_fit_when_bins_need_three_items():
    rng = np.random.default_rng(0)
    first_lengths = rng.integers(380, 490, 60)
    second_lengths = rng.integers(250, 260, 60)
    island = Island(
        np.sort(
            np.concatenate(
                [first_lengths, second_lengths, 1000 - first_lengths - second_lengths]
            )
        )[::-1],
        1000,
        rng,
    )
    best_fit = island.founders()[0]
    evolved = island.evolve([best_fit], size=5, children=200)[0]
    assert island.cost(best_fit)[0] >= 68 and island.cost(evolved)[0] <= 63


def test_sequence_packing_query_on_sample_documents(spark, sample_dir):
    rows = queries.sequence_packing(spark, sample_dir).collect()
    texts = [
        doc["text"] for doc in collect_sorted_by_id(read_documents(spark, sample_dir))
    ]
    expected = expected_pieces(tokenizer_file("byte_bpe_50k.json"), texts, 2048)
    actual = sorted((row.doc_id, row.piece, row.start, row.ids_crc32) for row in rows)
    assert actual == [(*piece[:3], zlib.crc32(piece[3])) for piece in expected]
    assert (
        count_gapless_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
