import hashlib
import itertools

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    track_packed_row_counts,
    make_documents_df,
    with_conflicting_columns,
)
from trendrank.llm import anchors, prefix_doubling, queries, records, suffix_dedup
from trendrank.llm.suffix_dedup import remove_duplicate_substrings
from trendrank.llm.tables import read_documents
from trendrank.llm.ties import REGION_BITS, find_tied_pairs
from trendrank.session import configured


def brute_force_dedup(ids, texts, window):
    """Yield the expected removed spans and retained bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    min_id_by_substring = {}
    for doc_id, data in zip(ids, encoded_texts):
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            min_id_by_substring[data[start : start + window]] = min(
                min_id_by_substring.get(data[start : start + window], doc_id), doc_id
            )
    for doc_id, data in zip(ids, encoded_texts):
        removed_mask = [False] * len(data)
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_id_by_substring[data[start : start + window]] < doc_id:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in itertools.groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, window, ids=None):
    ids = list(range(len(texts))) if ids is None else ids
    rows = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, texts, ids)), window
    ).collect()
    assert len(rows) == len(texts) and all(
        row.spans == row.digest == "mine" for row in rows
    )
    actual = {
        (row.doc_id, row.text): (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    }
    assert actual == dict(zip(zip(ids, texts), brute_force_dedup(ids, texts, window)))
    return rows


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    generator = TextGenerator()
    page = generator.text(400)
    passage = generator.text(60)
    texts = [
        page,
        page,
        *(generator.edited(page, n_edits) for n_edits in (1, 5, 30, 60)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{generator.text(20)} {passage} {generator.text(5)}" for _ in range(60)]
    texts += [
        f"{delimiter}{passage[:size]}{delimiter}"
        for delimiter, size in zip("!#$%&()*+", range(44, 53))
    ]
    texts += [
        generator.text(30) * 3,
        page[:30],
        page[30:60],
        "ab" * 90_000,
        "ba" * 40,
        generator.text(60_000) + passage,
    ]
    ids = generator.random.sample(range(-(2**62), 2**62, 2**40), len(texts))
    texts += [page, texts[20], f"{passage} under a repeated id"]
    assert_matches_brute_force(spark, texts, 50, [*ids, None, ids[20], ids[21]])


@pytest.mark.parametrize("window", [16, 21, 70])
def test_handles_binary_alphabet_with_small_batches_and_multiple_passes(
    spark, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "MIN_SORT_ROWS", 9_000)
    rng = TextGenerator(window).random
    motifs = ["".join(rng.choices("ab", k=rng.randint(1, window))) for _ in range(12)]
    texts = ["".join(rng.choices(motifs, k=400 // window)) for _ in range(60)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        assert_matches_brute_force(spark, texts, window)


def test_handles_skewed_ids_with_identical_or_distinct_texts(spark):
    generator = TextGenerator(3)
    page = generator.text(12)
    texts = [
        page,
        *[page] * 5000,
        *[f"{page}!"] * 5000,
        *(f"{generator.text(3)} {page}" for _ in range(5000)),
    ]
    assert_matches_brute_force(
        spark, texts, 50, [1, *[2] * 5000, *[3] * 5000, *[4] * 5000]
    )


def test_splitting_multibyte_character_leaves_valid_text(spark):
    shared_text = "0123456789" * 5
    rows = {
        row.doc_id: row
        for row in assert_matches_brute_force(
            spark, [f"x{shared_text}é", f"y{shared_text}è!"], 50
        )
    }
    assert (rows[1].kept_bytes, rows[1].kept_text) == (b"y\xa8!", "y!")


@pytest.mark.parametrize("texts", [[], [TextGenerator().text(50), None]])
def test_handles_input_without_duplicates(spark, texts):
    assert_matches_brute_force(spark, texts, 50)


@pytest.mark.parametrize("least", [None, "position"])
def test_finds_ties_with_same_left_rank_across_arrow_batches(spark, least):
    pairs_df = spark.range(300).selectExpr(
        "id % 2 AS left", "if(id < 200, id % 4, id) AS right", "id AS position"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        ties = set(map(tuple, find_tied_pairs(pairs_df, least).collect()))
    assert sorted(position for position, _ in ties) == list(range(200))
    assert len({rank for _, rank in ties}) == 4 and all(
        rank % 4 == position % 4 for position, rank in ties
    )
    assert least is None or all(rank < 4 for _, rank in ties)


def test_suffix_dedup_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = collect_sorted_by_id(read_documents(spark, sample_dir))
    expected = brute_force_dedup(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs], 50
    )
    for row, (spans, kept_bytes) in zip(
        collect_sorted_by_id(queries.suffix_dedup(spark, sample_dir)),
        expected,
        strict=True,
    ):
        assert (row["n_spans"], row["n_bytes"] - row["n_removed"]) == (
            len(spans),
            len(kept_bytes),
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()


def test_cross_block_ties_shuffle_far_fewer_rows_than_positions(spark, monkeypatch):
    row_counts = []
    original_map_cogroups = prefix_doubling.map_cogroups

    def spy_map_cogroups(blocks_df, ties_df, *args):
        row_counts.append(ties_df.count())
        return original_map_cogroups(blocks_df, ties_df, *args)

    monkeypatch.setattr(prefix_doubling, "map_cogroups", spy_map_cogroups)
    generator = TextGenerator(5)
    passages = [generator.text(15) for _ in range(200)]
    texts = [" ".join(generator.random.sample(passages, 20)) for _ in range(400)]
    assert_matches_brute_force(spark, texts, 50)
    assert 0 < max(row_counts) < sum(map(len, passages)) / 20


def test_shared_anchors_avoid_one_packed_row_per_bucket_pair(spark, monkeypatch):
    generator, n_buckets = TextGenerator(6), 400
    passages = [generator.text(40) for _ in range(2000)]
    texts = [" ".join(generator.random.sample(passages, 4)) for _ in range(1200)]
    monkeypatch.setattr(
        anchors, "BUCKET_TEXT_BYTES", len("".join(texts).encode()) // n_buckets
    )
    row_counts = track_packed_row_counts(monkeypatch)
    assert_matches_brute_force(spark, texts, 50)
    assert 0 < sum(row_counts) < n_buckets**2 / 5


def test_ties_avoid_one_packed_row_per_bucket_and_region(spark, monkeypatch):
    n_pairs, n_regions = 100_000, 2000
    stride = (n_regions << REGION_BITS) // n_pairs
    pairs_df = spark.range(n_pairs).selectExpr(
        "id % 40000 AS left", "0L AS right", f"id * {stride} AS position"
    )
    row_counts = track_packed_row_counts(monkeypatch)
    ties = sorted(map(tuple, find_tied_pairs(pairs_df).collect()))
    assert ties == [(i * stride, i % 40_000 * stride) for i in range(n_pairs)]
    assert 0 < sum(row_counts) < n_pairs / 5


@pytest.mark.parametrize("fan_out", [2, 6])
def test_dedup_is_exact_regardless_of_shuffle_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(records, "MAX_FAN_OUT", fan_out)
    generator = TextGenerator(7)
    passages = [generator.text(15) for _ in range(200)]
    assert_matches_brute_force(
        spark,
        [
            *(" ".join(generator.random.sample(passages, 3)) for _ in range(150)),
            *EDGE_CASE_TEXTS,
        ],
        50,
    )
