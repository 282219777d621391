import itertools

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from trendrank.llm import hyperminhash, near_dedup, queries
from trendrank.llm.arrays import sizes_to_offsets
from trendrank.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from trendrank.llm.tables import read_documents


def brute_force_components(texts, shingle_words):
    """Return the distinct shingle count and connected component of each text, using its list index as its id."""
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_words])
            for pos in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    components = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(map(len, shingle_sets), components))


def assert_matches_brute_force(rows, texts, shingle_words):
    rows = collect_sorted_by_id(rows)
    assert [
        (row["n_shingles"], row["component_id"]) for row in rows
    ] == brute_force_components(texts, shingle_words)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_handles_duplicates_transitive_matches_threshold_ties_and_edge_cases(spark):
    generator = TextGenerator()
    base_text = generator.text(200)
    long_text = generator.text(60_000)
    boundary_words = generator.words(103)
    edit_chain = list(
        itertools.accumulate(
            range(15),
            lambda text, _: generator.edited(text, 4),
            initial=generator.text(200),
        )
    )
    texts = [
        base_text,
        base_text.upper().replace("É", "é"),
        base_text.replace(" ", "\t\n"),
        *[base_text] * 40,
    ]
    texts += [long_text, generator.edited(long_text, 99)]
    texts += [
        *edit_chain,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b c",
        "a b",
        "a b c a b c a b c",
        "a b c a b c a",
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:83]),
        " ".join(boundary_words[21:]),
    ]
    generator.random.shuffle(texts)
    assert_matches_brute_force(
        find_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, texts)), shingle_words=4
        ),
        texts,
        4,
    )


def test_finds_all_matches_in_large_bucket_with_unmatched_leader(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 30_000)
    generator = TextGenerator(1)
    template = generator.text(300)
    unmatched_texts = [f"{template} {generator.text(60)}" for _ in range(60)]
    texts = unmatched_texts + [
        f"{template} {generator.text(generator.random.randint(34, 44))}"
        for _ in range(90)
    ]
    assert (
        60 < len({component for _, component in brute_force_components(texts, 5)}) < 140
    )
    assert_matches_brute_force(
        find_near_duplicates(make_documents_df(spark, texts)), texts, 5
    )


def test_dedup_keeps_one_row_per_group_and_all_ungrouped_rows(spark):
    text = TextGenerator().text(50)
    docs = make_documents_df(
        spark, [text, text, text, "other", text, None, None], [3, 3, 4, 4, None, 5, 6]
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert [
        (row["doc_id"], row["kept"]) for row in collect_sorted_by_id(deduped_df)
    ] == [(doc_id, "mine") for doc_id in (3, 5, 6, None)]


def test_skewed_doc_ids_keep_matches_from_all_their_rows(spark):
    generator = TextGenerator(2)
    first_text, second_text, unique_text = (generator.text(120) for _ in range(3))
    rows = [
        (1, first_text),
        (2, second_text),
        (3, unique_text),
        (3, None),
        *[(8, generator.edited(first_text, 1))] * 20_000,
    ]
    rows += [
        (9, text)
        for text in (
            first_text,
            generator.edited(second_text, 1),
            *(generator.text(20) for _ in range(20_000)),
        )
    ]
    docs = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    actual = [
        tuple(row.values()) for row in collect_sorted_by_id(find_near_duplicates(docs))
    ]
    assert actual == [
        (1, 116, 1, True),
        (2, 116, 1, False),
        (3, 116, 3, True),
        (8, 116, 1, False),
        (9, 116, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def build_sketches(hash_sets):
    return hyperminhash.compute_registers(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        sizes_to_offsets(list(map(len, hash_sets))),
    )


@pytest.mark.parametrize("size", [30, 600, 30_000])
def test_jaccard_estimates_are_unbiased(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(60, size), dtype=np.uint64
    )
    first = hashes[:, : size * 2 // 3]
    second = hashes[:, size // 3 :]
    sizes = np.full(len(hashes), first.shape[1])
    estimates, _ = hyperminhash.estimate_jaccard(
        build_sketches(first), build_sketches(second), sizes, sizes
    )
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.015)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        np.random.default_rng(0).integers(2**64, size=(300, 5000), dtype=np.uint64)
    )
    collisions = (registers[:, None] == registers).sum(axis=2)[np.triu_indices(300, 1)]
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(5000, 5000), rel=0.1
    )


def test_near_dedup_query_on_sample_documents(spark, sample_dir):
    texts = [
        doc["text"] for doc in collect_sorted_by_id(read_documents(spark, sample_dir))
    ]
    assert_matches_brute_force(queries.near_dedup(spark, sample_dir), texts, 4)
