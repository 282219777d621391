"""Helpers for shuffling many small records as a few large rows, each packing the records for one bucket."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendrank.llm.arrays import (
    mix,
    pack_binary,
    run_start_mask,
    run_offsets,
    unpack_strings,
)
from trendrank.llm.tasks import Columns, map_groups

PACKED_SCHEMA = "bucket BIGINT, records BINARY"

# Buckets are hash-partitioned across tasks, so each task needs several to avoid skew.
BUCKETS_PER_TASK = 4
MIN_BATCH_RECORDS = 1 << 19

# Approximate limit on the rows that one bucket emits, regardless of the number of target buckets.
MAX_FAN_OUT = 256


def map_buckets(
    packed_df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    record: np.dtype,
    partitioner: Callable[[np.ndarray], np.ndarray],
    n_sources: int,
    n_targets: int,
) -> DataFrame:
    """Apply ``func`` to each bucket and repack its output, of dtype ``record``, into the buckets ``partitioner`` assigns.

    Emitting a row from every source bucket to each of about ``n_targets`` targets would produce a quadratic number of
    nearly empty rows. Above ``MAX_FAN_OUT`` targets, records are therefore routed through intermediate buckets, each
    connecting a subset of the sources to a subset of the targets and holding about as much data as a source or target.
    """
    n_hops = math.ceil(math.log(max(n_targets, 2), MAX_FAN_OUT))
    fan_out = math.ceil(n_targets ** (1 / n_hops))

    def route_records(
        get_records: Callable[[pa.RecordBatch], np.ndarray],
        group_size: int,
        bucket: pa.RecordBatch,
    ) -> Columns:
        records = get_records(bucket)
        targets = partitioner(records)
        if group_size > 1:
            # The target selects a group of intermediate buckets, and the source an offset within that group.
            # With few sources, only a few offsets are used.
            slots = hash_to_buckets(targets, fan_out**n_hops)
            offset = (
                bucket["bucket"][0].as_py()
                % group_size
                % math.ceil(group_size * n_sources / n_targets)
            )
            targets = slots - slots % group_size + offset
        return pack_by_bucket(records, targets)

    for hop in range(1, n_hops + 1):
        get_records = func if hop == 1 else partial(records_of, record=record)
        packed_df = map_groups(
            packed_df,
            ["bucket"],
            partial(route_records, get_records, fan_out ** (n_hops - hop)),
            PACKED_SCHEMA,
        )
    return packed_df


def hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each 64-bit key to one of ``n_buckets`` buckets."""
    return (mix(keys.view(np.uint64), 0) >> np.uint64(32)).view(np.int64) % n_buckets


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Group ``records`` into one ``PACKED_SCHEMA`` row per distinct bucket."""
    encoded = pa.array(buckets).dictionary_encode()
    sorted_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(records))
    )
    offsets = run_offsets(run_start_mask(sorted_keys >> 32))
    return encoded.dictionary, pack_binary(
        records.take(sorted_keys & 0xFFFFFFFF).view(np.uint8),
        offsets * records.itemsize,
    )


def records_of(rows: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into a single array of dtype ``record``."""
    return unpack_strings(rows["records"])[0].view(record)


def to_records(record: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine ``columns`` into a structured array of dtype ``record``."""
    records = np.empty(len(columns[0]), record)
    for name, column in zip(record.names, columns, strict=True):
        records[name] = column
    return records


def coalesce_batches(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches large enough to be worth partitioning across many buckets."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered >= MIN_BATCH_RECORDS:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
