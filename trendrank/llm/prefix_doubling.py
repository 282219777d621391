"""Distributed suffix ranking over text segments, using prefix doubling with discarding.

The initial rank of each position is its first eight bytes. Each step shuffles and sorts the pairs
``(rank[i], rank[i + offset])`` and assigns equal pairs the same new rank, which represents a prefix up to twice as long.
Suffixes are discarded once they are unique (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).

Duplicate detection depends only on which suffixes share a suffix array interval, not on the order of the intervals. A
rank is therefore a representative position from its interval or, in the last step, the minimum document id.

Segments are stored in blocks, so a task builds a block's pairs without a join and deduplicates them before the sort.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    to_list_array,
    mix,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
    find_true_runs,
    unpack_strings,
)
from trendrank.llm.records import to_records, records_of
from trendrank.llm.tasks import (
    BATCH_BYTES_SETTING,
    Columns,
    coalesce_for_write,
    map_cogroups,
    map_partitions,
    iter_slices,
)
from trendrank.llm.ties import (
    PAIR_DTYPE,
    REGION_BITS,
    TIE_DTYPE,
    VALUED_PAIR_DTYPE,
    find_packed_ties,
)
from trendrank.session import configured
from trendrank.storage import ScratchTables

INITIAL_PREFIX_BYTES = 8
BLOCK_BYTES = 1 << 18

# A position packs the partition id, the block index within the partition, and the byte offset within the block.
BLOCK_BITS = OFFSET_BITS = 20

UNIQUE_RANK = np.iinfo(np.int64).max

# ``doc_ids`` through ``variants`` are per segment, ``sizes`` is per distinct text, and ranks are per position in those texts.
BLOCK_SCHEMA = (
    "block BIGINT, doc_ids ARRAY<BIGINT>, digests ARRAY<BIGINT>, starts ARRAY<BIGINT>, variants ARRAY<BIGINT>, "
    "sizes ARRAY<BIGINT>, ranks BINARY, n_tied BIGINT"
)

SORT_SETTINGS = {
    # Checking an Arrow batch's byte size after every row is as slow as sorting the row, so limit by row count only.
    BATCH_BYTES_SETTING: str(2**31 - 1),
    # Read only a few blocks at a time to limit batch size and fan-out.
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "4",
    "spark.sql.files.maxPartitionBytes": str(4 << 20),
}


def find_repeated_spans(
    segments: DataFrame, window: int, max_sort_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``doc_id, digest, start, end`` for spans covered by windows that also occur in a document with a smaller id.

    Spans may overlap. A step with more than ``max_sort_rows`` positions runs in several passes, each sorting one hash
    partition of the pairs, which bounds the shuffle data on disk at any one time.
    """
    sorted_df = segments.repartitionByRange(
        "anchor", "doc_id", "start"
    ).sortWithinPartitions("anchor", "doc_id", "start")
    with configured(segments.sparkSession, SORT_SETTINGS):
        blocks = scratch.table(
            map_partitions(
                coalesce_for_write(sorted_df.drop("anchor")),
                _build_blocks,
                BLOCK_SCHEMA,
            )
        )
        region = F.shiftright("block", REGION_BITS - OFFSET_BITS)
        n_regions = blocks.agg(F.approx_count_distinct(region)).first()[0]
        prefix_bytes = INITIAL_PREFIX_BYTES
        while prefix_bytes < window and (
            n_tied := blocks.agg(F.sum("n_tied")).first()[0]
        ):
            step = _DoublingStep(prefix_bytes, window)
            n_passes = math.ceil(n_tied / max_sort_rows)
            pass_dfs = (
                step.sort_pairs(blocks, pass_index, n_passes, n_tied, n_regions)
                for pass_index in range(n_passes)
            )
            tie_dfs = [
                scratch.table(coalesce_for_write(pass_df)) for pass_df in pass_dfs
            ]
            bucketed = blocks.withColumn("bucket", region)
            reranked = map_cogroups(
                bucketed,
                reduce(DataFrame.union, tie_dfs),
                ["bucket"],
                step.rerank,
                BLOCK_SCHEMA,
            )
            previous_blocks, blocks = blocks, scratch.table(
                coalesce_for_write(reranked)
            )
            scratch.drop(previous_blocks, *tie_dfs)
            prefix_bytes += step.offset
    return map_partitions(
        blocks,
        lambda batches: (
            _extract_spans(block, window) for block in _iter_rows(batches)
        ),
        "doc_id BIGINT, digest BIGINT, start BIGINT, end BIGINT",
    )


@dataclass(frozen=True)
class _RankPairs:
    """A block's distinct rank pairs. Pair ``i`` occurs at ``places[offsets[i]:offsets[i + 1]]``, in ascending order.

    ``left`` is the left rank hashed with the right rank. The hash is invertible, so distinct pairs stay distinct, and
    a sort can distinguish nearly all of them by a single key.
    """

    left: np.ndarray
    right: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @property
    def first_places(self) -> np.ndarray:
        return self.places[self.offsets[:-1]]


@dataclass(frozen=True)
class _DoublingStep:
    """One prefix doubling iteration, which extends the ranked prefixes from ``prefix`` to ``prefix + offset`` bytes."""

    prefix: int
    window: int

    @property
    def offset(self) -> int:
        return min(self.prefix, self.window - self.prefix)

    @property
    def is_last(self) -> bool:
        return self.prefix + self.offset == self.window

    def sort_pairs(
        self,
        blocks: DataFrame,
        pass_index: int,
        n_passes: int,
        n_tied: int,
        n_regions: int,
    ) -> DataFrame:
        """Run one sort pass and return packed ties: the new rank of each pair that occurs in multiple blocks.

        ``n_tied`` is an upper bound on the number of pairs across all passes.
        """
        dtype = VALUED_PAIR_DTYPE if self.is_last else PAIR_DTYPE

        def build_pairs(block: pa.RecordBatch) -> np.ndarray:
            pairs = self._pairs(block, pass_index, n_passes)
            columns = [
                pairs.left,
                pairs.right,
                _first_position(block) + pairs.first_places,
            ]
            if self.is_last:
                columns.append(self._ranks_within(block, pairs))
            return to_records(dtype, *columns)

        max_pairs = n_tied // n_passes
        return find_packed_ties(
            blocks,
            lambda batches: map(build_pairs, _iter_rows(batches)),
            dtype,
            max_pairs,
            n_regions,
        )

    def rerank(self, blocks: pa.RecordBatch, packed_ties: pa.RecordBatch) -> Columns:
        """Return the blocks of one region with updated ranks."""
        ties = records_of(packed_ties, TIE_DTYPE)
        compressed_ranks = []
        n_tied = []
        tie_block_ids = ties["position"] >> OFFSET_BITS
        for block in _iter_rows([blocks]):
            ranks = self._new_ranks(
                block, ties.compress(tie_block_ids == block["block"][0].as_py())
            )
            # Ranks increase by one along a repeated substring, so they compress well after delta encoding.
            compressed_ranks.append(
                zstandard.compress(np.diff(ranks, prepend=0).tobytes(), level=1)
            )
            n_tied.append(np.count_nonzero(ranks != UNIQUE_RANK))
        return [
            *blocks.drop_columns(["ranks", "n_tied", "bucket"]).columns,
            compressed_ranks,
            n_tied,
        ]

    def _new_ranks(self, block: pa.RecordBatch, ties: np.ndarray) -> np.ndarray:
        """Compute a block's new ranks. A pair that occurs once in this block and in no other gets ``UNIQUE_RANK``."""
        pairs = self._pairs(block)
        counts = np.diff(pairs.offsets)
        ranks = np.full(_flatten_column(block, "sizes").sum(), UNIQUE_RANK)
        ranks[pairs.first_places] = np.where(
            counts > 1, self._ranks_within(block, pairs), UNIQUE_RANK
        )
        ranks[ties["position"] - _first_position(block)] = ties["rank"]
        ranks[pairs.places] = np.repeat(ranks[pairs.first_places], counts)

        # A repeated window cannot contain a unique prefix, so discard runs of tied positions too short to cover one.
        starts, ends = find_true_runs(ranks != UNIQUE_RANK)
        is_short = ends - starts <= self.window - self.prefix - self.offset
        ranks[concat_ranges(starts[is_short], (ends - starts)[is_short])] = UNIQUE_RANK
        return ranks

    def _pairs(
        self, block: pa.RecordBatch, pass_index: int = 0, n_passes: int = 1
    ) -> _RankPairs:
        if self.prefix == INITIAL_PREFIX_BYTES:
            ranks = sliding_uint64(unpack_strings(block["ranks"])[0]).view(np.int64)
            text_offsets = sizes_to_offsets(_flatten_column(block, "sizes"))
            starts = text_offsets[:-1]
            ends = text_offsets[1:] - INITIAL_PREFIX_BYTES + 1
        else:
            ranks = _decode_ranks(block)
            starts, ends = find_true_runs(ranks != UNIQUE_RANK)
        positions = concat_ranges(starts, ends - starts - self.offset)
        if n_passes > 1:
            # Filter to this pass before sorting, so that each position is sorted only once across all passes.
            hashes = ranks.view(np.uint64) * GOLDEN_RATIO_64
            hashes[: -self.offset] += ranks.view(np.uint64)[self.offset :]
            hashes *= GOLDEN_RATIO_64
            hashes >>= np.uint64(32)
            positions = positions.compress(
                (hashes.view(np.int64) * n_passes >> 32 == pass_index)[positions]
            )
        right = ranks[positions + self.offset]
        left = mix(ranks[positions].view(np.uint64), right.view(np.uint64)).view(
            np.int64
        )

        # Sorting by the high bits groups equal pairs. If a hash collision splits a group, Spark's sort merges it again.
        mask = (1 << OFFSET_BITS) - 1
        order = np.sort(left & ~mask | np.arange(len(left))) & mask
        left, right = left[order], right[order]
        offsets = run_offsets(run_start_mask(left, right))
        return _RankPairs(
            left[offsets[:-1]], right[offsets[:-1]], positions[order], offsets
        )

    def _ranks_within(self, block: pa.RecordBatch, pairs: _RankPairs) -> np.ndarray:
        """Return the block-local rank of each pair, which applies if the pair occurs in no other block."""
        if not self.is_last:
            return _first_position(block) + pairs.first_places
        doc_ids = np.repeat(_min_doc_ids(block), _flatten_column(block, "sizes"))
        return np.minimum.reduceat(doc_ids[pairs.places], pairs.offsets[:-1])


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], BLOCK_BYTES)
    )
    for block_id, segments in enumerate(
        chunks, TaskContext.get().partitionId() << BLOCK_BITS
    ):
        texts = segments["text"].dictionary_encode()
        data, offsets = unpack_strings(texts.dictionary)
        arrays = [
            segments["doc_id"],
            segments["digest"],
            segments["start"],
            texts.indices,
            np.diff(offsets),
        ]
        yield [
            [block_id],
            *(to_list_array(array, np.array([0, len(array)])) for array in arrays),
            [data.tobytes()],
            [len(data)],
        ]


def _extract_spans(block: pa.RecordBatch, window: int) -> Columns:
    doc_ids, text_indices, sizes = (
        _flatten_column(block, name) for name in ("doc_ids", "variants", "sizes")
    )
    text_offsets = sizes_to_offsets(sizes)
    min_doc_ids = np.minimum(
        _decode_ranks(block), np.repeat(_min_doc_ids(block), sizes)
    )
    min_doc_ids[
        concat_ranges(text_offsets[1:] - window + 1, np.full(len(sizes), window - 1))
    ] = UNIQUE_RANK

    segment_offsets = sizes_to_offsets(sizes[text_indices])
    segment_ids = parent_indices(segment_offsets)
    starts, ends = find_true_runs(
        min_doc_ids[concat_ranges(text_offsets[text_indices], sizes[text_indices])]
        < doc_ids[segment_ids]
    )
    span_segments = segment_ids[starts]
    shift = (_flatten_column(block, "starts") - segment_offsets[:-1])[span_segments]
    return (
        doc_ids[span_segments],
        _flatten_column(block, "digests")[span_segments],
        starts + shift,
        ends + shift + window - 1,
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _flatten_column(block: pa.RecordBatch, name: str) -> np.ndarray:
    return block[name].flatten().to_numpy()


def _first_position(block: pa.RecordBatch) -> int:
    return block["block"][0].as_py() << OFFSET_BITS


def _min_doc_ids(block: pa.RecordBatch) -> np.ndarray:
    """Return the minimum document id for each distinct text in a block."""
    min_ids = np.full(len(_flatten_column(block, "sizes")), UNIQUE_RANK)
    np.minimum.at(
        min_ids, _flatten_column(block, "variants"), _flatten_column(block, "doc_ids")
    )
    return min_ids


def _decode_ranks(block: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        zstandard.decompress(block["ranks"][0].as_py()), np.int64
    ).cumsum()
