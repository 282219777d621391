"""Find duplicate rank pairs (ties) at scale by hash-partitioning them into buckets and sorting each one in a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import mix, run_start_mask, run_offsets
from trendrank.llm.records import (
    BUCKETS_PER_TASK,
    PACKED_SCHEMA,
    to_records,
    pack_by_bucket,
    coalesce_batches,
    map_buckets,
    records_of,
)
from trendrank.llm.tasks import Columns, map_partitions
from trendrank.session import parallelism

# The rank of a group of equal pairs is the minimum of their last field.
PAIR_DTYPE = np.dtype([("left", "<i8"), ("right", "<i8"), ("position", "<i8")])
VALUED_PAIR_DTYPE = np.dtype([*PAIR_DTYPE.descr, ("value", "<i8")])
TIE_DTYPE = np.dtype([("position", "<i8"), ("rank", "<i8")])

PAIRS_PER_BUCKET = 1 << 20

# Ties whose positions differ only in this many low-order bits share an output bucket (a region).
REGION_BITS = 23


def find_packed_ties(
    df: DataFrame,
    extract_pairs: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    record: np.dtype,
    max_pairs: int,
    n_regions: int,
) -> DataFrame:
    """Return packed ``TIE_DTYPE`` records, bucketed by position region, for pairs with a duplicate ``left, right`` key.

    ``extract_pairs`` yields the pairs in a partition of ``df`` as arrays of dtype ``record``. ``max_pairs`` is an
    approximate upper bound on the total pair count. The number of buckets scales with it, so bucket size stays constant
    except for skew from duplicates of a single pair. ``n_regions`` is the approximate number of position regions.
    """
    n_buckets = max(
        max_pairs // PAIRS_PER_BUCKET, BUCKETS_PER_TASK * parallelism(df.sparkSession)
    )

    def bucket_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pairs in coalesce_batches(extract_pairs(batches)):
            hashes = mix(pairs["left"].view(np.uint64), pairs["right"].view(np.uint64))
            yield pack_by_bucket(
                pairs, (hashes >> np.uint64(33)).view(np.int64) * n_buckets >> 31
            )

    def rank_bucket_ties(bucket: pa.RecordBatch) -> np.ndarray:
        return _rank_ties(records_of(bucket, record))

    bucketed = map_partitions(df, bucket_by_hash, PACKED_SCHEMA)
    return map_buckets(
        bucketed,
        rank_bucket_ties,
        TIE_DTYPE,
        lambda ties: ties["position"] >> REGION_BITS,
        n_buckets,
        n_regions,
    )


def find_tied_pairs(pairs: DataFrame, value_col: str | None = None) -> DataFrame:
    """Return ``position, rank`` for rows with a duplicate ``left, right`` key, using ``find_packed_ties``.

    The rank of a group of equal pairs is their minimum ``value_col`` if given, otherwise their minimum position.
    All columns are non-null BIGINT.
    """
    record, names = (
        (VALUED_PAIR_DTYPE, [*PAIR_DTYPE.names, value_col])
        if value_col
        else (PAIR_DTYPE, PAIR_DTYPE.names)
    )

    def extract_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            to_records(record, *(batch[name].to_numpy() for name in names))
            for batch in batches
        )

    def unpack_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [records_of(batch, TIE_DTYPE)[name].copy() for name in TIE_DTYPE.names]
            for batch in batches
        )

    n_pairs, n_regions = pairs.agg(
        F.count("*"), F.approx_count_distinct(F.shiftright("position", REGION_BITS))
    ).first()
    ties = find_packed_ties(pairs, extract_pairs, record, n_pairs, n_regions)
    return map_partitions(ties, unpack_ties, "position BIGINT, rank BIGINT")


def _rank_ties(pairs: np.ndarray) -> np.ndarray:
    pairs = pairs.take(np.argsort(pairs["left"].copy()))
    is_run_start = run_start_mask(pairs["left"])
    if (run_start_mask(pairs["right"]) & ~is_run_start).any():
        pairs = pairs.take(np.lexsort((pairs["right"], pairs["left"])))
        is_run_start = run_start_mask(pairs["left"], pairs["right"])
    tie_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    offsets = run_offsets(is_run_start[tie_indices])
    ranks = np.minimum.reduceat(pairs[pairs.dtype.names[-1]][tie_indices], offsets[:-1])
    return to_records(
        TIE_DTYPE, pairs["position"][tie_indices], np.repeat(ranks, np.diff(offsets))
    )
