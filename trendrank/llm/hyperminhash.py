"""Word shingles and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Shingles are bucketed by hash. Each bucket's register stores its minimum hash as a 16-bit float: the number of
leading zeros and the ten bits after the leading one. Zero marks an empty bucket.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from trendrank.llm.arrays import (
    mix,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from trendrank.llm.words import WHITESPACE, TokenizedBatch, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
VALUE_BITS = 64 - BUCKET_BITS

# Probe order for filling each empty bucket from the other buckets (Shrivastava, "Optimal Densification", 2017).
_DENSIFICATION_ORDER = np.argsort(
    mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64), np.uint64(1)).reshape(
        BUCKETS, -1
    ),
    axis=0,
)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and offsets."""
    words = split_words(texts, WHITESPACE)
    return _build_shingle_sets(words, words.hashes(), width, mix)


def dictionary_encode_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set as dictionary codes instead of hashes. Codes are only valid within this batch."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left.astype(np.int64) << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    words = split_words(texts, WHITESPACE)
    return _build_shingle_sets(words, words.codes + 1, width, encode_pairs)


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of sketch registers for each set of sorted hashes."""
    register_indices = parent_indices(offsets) * BUCKETS + (
        hashes >> np.uint64(VALUE_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(run_start_mask(register_indices))
    fraction, bit_length = np.frexp(
        hashes[min_indices] & np.uint64((1 << VALUE_BITS) - 1) | np.uint64(1)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        np.maximum(VALUE_BITS - bit_length, 0) + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``miss_rate`` at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers. Sketches are densified first so short texts do not all collide."""
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]

    n_bands = BUCKETS // width
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(registers), 1))
    for pos in range(width):
        keys = mix(keys, densified[:, pos : n_bands * width : width])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and the occupied bucket count for each pair of non-empty sets."""
    n_occupied = np.count_nonzero(left | right, axis=-1)
    n_matching = np.count_nonzero(left == right, axis=-1) - (BUCKETS - n_occupied)
    return (
        n_matching - expected_collisions(left_size, right_size)
    ) / n_occupied, n_occupied


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets due to limited precision.

    A bucket's minimum hash ``x`` is approximately exponentially distributed, with rate equal to the set's size per
    bucket. The values that round to the same register span ``x / (2^MANTISSA_BITS * 2 ln 2)`` on average. This
    function integrates that width over both densities.
    """
    left_rate = left_size / BUCKETS
    right_rate = right_size / BUCKETS
    total_rate = left_rate + right_rate
    integral = (
        left_rate
        * right_rate
        * (1 - (1 + total_rate) * np.exp(-total_rate))
        / total_rate**2
    )
    return BUCKETS * integral / ((1 << MANTISSA_BITS) * 2 * np.log(2))


def _build_shingle_sets(
    words: TokenizedBatch,
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    # Zero-pad each text so that one with fewer than ``width`` words still produces a single shingle.
    counts = words.counts
    starts = sizes_to_offsets(counts + width)
    padded = np.zeros(starts[-1], values.dtype)
    padded[concat_ranges(starts[:-1], counts)] = values
    combined = padded[: len(padded) - width + 1]
    for pos in range(1, width):
        combined = combine(combined, padded[pos : pos + len(combined)])

    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = combined[concat_ranges(starts[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]
