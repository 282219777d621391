"""Prefilter a corpus to the candidate segments that may contain a duplicate byte window.

A window's anchor is the minimum hash of its k-grams (Schleimer et al., "Winnowing", 2003). Equal windows have equal
anchors, so a window whose anchor occurs once is unique and can be pruned without missing any duplicates.
Adjacent windows usually share an anchor, so this produces about one record per ten bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import (
    sliding_uint64,
    to_list_array,
    mix,
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_start_mask,
    run_offsets,
    unpack_list_array,
    unpack_strings,
)
from trendrank.llm.records import (
    BUCKETS_PER_TASK,
    PACKED_SCHEMA,
    to_records,
    pack_by_bucket,
    coalesce_batches,
    hash_to_buckets,
    map_buckets,
    records_of,
)
from trendrank.llm.tasks import (
    Columns,
    coalesce_for_write,
    map_groups,
    map_partitions,
    map_texts,
    iter_slices,
)
from trendrank.session import parallelism
from trendrank.storage import ScratchTables

ANCHOR_LENGTH_RATIO = 0.64
ANCHORS_PER_SEGMENT = 32
MAX_SEGMENT_WINDOWS = 1 << 16
BATCH_HOT_KEY_THRESHOLD = 4

# Anchors are shuffled as arrays of these records. Each bucket holds the anchors for about BUCKET_TEXT_BYTES of text,
# and each task processes a few buckets.
ANCHOR_DTYPE = np.dtype([("key", "<u8"), ("owner", "<i8"), ("start", "<i4")])
START_DTYPE = np.dtype([("owner", "<i8"), ("start", "<i4")])
BUCKET_TEXT_BYTES = 8 << 20

# Hashing makes many passes over the data, so it is fastest on chunks that fit in the CPU cache.
CACHED_BYTES = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``start`` is a byte offset from the start of the batch."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def find_candidate_segments(
    docs: DataFrame, key: str, n_bytes: int, window: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``doc_id, digest, start, text, anchor`` for segments of ``docs`` that cover every duplicate window.

    ``docs`` has ``doc_id``, ``digest`` and a binary ``text`` column totaling about ``n_bytes``. ``key`` names the
    column that identifies each row; a key collision can only produce extra candidate segments.

    Segments use content-defined chunking, so copies of a passage produce identical segments. ``anchor`` is the
    segment's minimum anchor, which similar segments tend to share.
    """
    n_buckets = max(
        n_bytes // BUCKET_TEXT_BYTES, BUCKETS_PER_TASK * parallelism(docs.sparkSession)
    )
    docs = docs.withColumn("owner", F.col(key))

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            _build_anchor_records(batch[row_slice], window)
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        return (
            pack_by_bucket(records, (records["key"].view(np.int64) >> 8) % n_buckets)
            for records in coalesce_batches(chunks)
        )

    def assign_owner_buckets(starts: np.ndarray) -> np.ndarray:
        return hash_to_buckets(starts["owner"], n_buckets)

    anchors = map_partitions(
        docs.select("owner", "text"), bucket_anchors, PACKED_SCHEMA
    )
    duplicates = map_buckets(
        anchors,
        _find_duplicate_anchor_starts,
        START_DTYPE,
        assign_owner_buckets,
        n_buckets,
        n_buckets,
    )
    starts = map_groups(
        duplicates,
        ["bucket"],
        _group_starts_by_owner,
        "owner BIGINT, starts ARRAY<INT>",
    )
    # Materialize the start offsets first to free the anchor shuffle files before the text is shuffled.
    starts = scratch.table(coalesce_for_write(starts))
    return map_texts(
        docs.join(starts.hint("merge"), "owner"),
        lambda batch: _extract_segments(batch, window),
        "doc_id BIGINT, digest BIGINT, start BIGINT, text BINARY, anchor BIGINT",
    )


def _build_anchor_records(batch: pa.RecordBatch, window: int) -> np.ndarray:
    data, offsets = unpack_strings(batch["text"])
    runs = _find_anchor_runs(data, offsets, window)
    owner = batch["owner"].to_numpy()

    # Salt hot anchors per batch to avoid skew. They are known duplicates, and their records still match each other
    # under the salted key. One record per hot anchor is also emitted unsalted so that other batches can match it.
    sorted_anchors = np.sort(runs.anchor)
    frequent_anchors = sorted_anchors[BATCH_HOT_KEY_THRESHOLD:][
        sorted_anchors[BATCH_HOT_KEY_THRESHOLD:]
        == sorted_anchors[:-BATCH_HOT_KEY_THRESHOLD]
    ]
    hot_indices = np.flatnonzero(pc.is_in(runs.anchor, pa.array(frequent_anchors)))
    hot_anchors, first_indices = np.unique(runs.anchor[hot_indices], return_index=True)
    keys = np.append(runs.anchor, hot_anchors)
    keys[hot_indices] = mix(keys[hot_indices], owner[:1].view(np.uint64))

    run_indices = np.append(np.arange(len(runs.anchor)), hot_indices[first_indices])
    rows = runs.row[run_indices]
    return to_records(
        ANCHOR_DTYPE, keys, owner[rows], runs.start[run_indices] - offsets[rows]
    )


def _find_duplicate_anchor_starts(bucket: pa.RecordBatch) -> np.ndarray:
    """Return the owners and start offsets of anchors that occur more than once."""
    records = records_of(bucket, ANCHOR_DTYPE)
    order = np.argsort(records["key"].copy())
    is_run_start = run_start_mask(records["key"][order])
    is_duplicate = np.zeros(len(records), bool)
    is_duplicate[order[~(is_run_start & np.roll(is_run_start, -1))]] = True
    duplicates = records.compress(is_duplicate)
    return to_records(START_DTYPE, duplicates["owner"], duplicates["start"])


def _group_starts_by_owner(bucket: pa.RecordBatch) -> Columns:
    records = records_of(bucket, START_DTYPE)
    records = records.take(np.argsort(records["owner"].copy()))
    offsets = run_offsets(run_start_mask(records["owner"]))
    return records["owner"][offsets[:-1]], to_list_array(
        records["start"].copy(), offsets
    )


def _extract_segments(batch: pa.RecordBatch, window: int) -> Columns:
    data, offsets = unpack_strings(batch["text"])
    runs = _find_anchor_runs(data, offsets, window)
    duplicate_starts, list_offsets = unpack_list_array(batch["starts"])
    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[
        np.minimum(
            duplicate_starts.to_numpy() + offsets[parent_indices(list_offsets)],
            len(data),
        )
    ] = True
    runs = AnchorRuns(*(column[is_duplicate[runs.start]] for column in runs))

    is_segment_start = (runs.anchor >> np.uint64(16)) % np.uint64(
        ANCHORS_PER_SEGMENT
    ) == 0
    is_segment_start |= runs.start != np.roll(runs.start + runs.windows, 1)
    first_runs = np.flatnonzero(is_segment_start)
    window_counts = np.add.reduceat(runs.windows, first_runs)

    # Periodic text has a single anchor regardless of its length, so also split segments at a maximum length.
    chunk_counts = -(-window_counts // MAX_SEGMENT_WINDOWS)
    segment_indices = parent_indices(sizes_to_offsets(chunk_counts))
    chunk_offsets = concat_ranges(0, chunk_counts) * MAX_SEGMENT_WINDOWS
    rows = runs.row[first_runs][segment_indices]
    starts = runs.start[first_runs][segment_indices] + chunk_offsets
    sizes = (
        np.minimum(window_counts[segment_indices] - chunk_offsets, MAX_SEGMENT_WINDOWS)
        + window
        - 1
    )
    return (
        batch["doc_id"].take(rows),
        batch["digest"].take(rows),
        starts - offsets[rows],
        pack_binary(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)),
        np.minimum.reduceat(runs.anchor, first_runs)[segment_indices].view(np.int64),
    )


def _find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> AnchorRuns:
    anchors = np.empty(max(len(data) - window + 1, 0), np.uint64)
    for start in range(0, len(anchors), CACHED_BYTES):
        anchors[start : start + CACHED_BYTES] = _compute_window_anchors(
            data[start : start + CACHED_BYTES + window - 1], window
        )

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    has_window = np.diff(offsets) >= window
    is_boundary[offsets[:-1][has_window]] = is_boundary[
        offsets[1:][has_window] - window + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    rows = parent_indices(np.searchsorted(starts, offsets))
    in_bounds = starts + window <= offsets[rows + 1]
    return AnchorRuns(
        anchors[starts[in_bounds]],
        rows[in_bounds],
        starts[in_bounds],
        np.diff(boundaries)[in_bounds],
    )


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    hashes = sliding_uint64(data)[:-7]
    covered_bytes = 8
    kgram_bytes = round(window * ANCHOR_LENGTH_RATIO)
    while covered_bytes < kgram_bytes:
        step = min(covered_bytes, kgram_bytes - covered_bytes)
        hashes = mix(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    while covered_bytes < window:
        step = min(covered_bytes - kgram_bytes + 1, window - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    return hashes
