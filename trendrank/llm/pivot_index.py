"""Exact maximum inner product search (MIPS) using a pivot-distance index (Jagadish et al., "iDistance", 2005).

Vectors in a shard are augmented with an extra dimension that equalizes their norms, and queries are zero-padded. The
nearest augmented vector then has the highest inner product (Bachrach et al., 2014), so the triangle inequality applies.

Each vector is keyed by its nearest pivot and its distance from it, and a shard is sorted by that key. A query starts
at the annulus that matches its own distance from a pivot, and expands in both directions until bounds prune the rest.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm import shards
from trendrank.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from trendrank.llm.shards import Best, inner_products
from trendrank.llm.tasks import Columns

CLUSTERING_STEPS = 4
ANNULUS_ROWS = 128

# Bounds are computed in floating point, so relax them by this fraction of the squared norms involved.
ROUNDING_TOLERANCE = 1e-7

# Just under 2^63. Inner products of vectors with squared norms below this limit fit in a BIGINT.
MAX_SQUARED_NORM = 9.2e18


def quantize(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id, vector`` with each component ``x`` of ``embedding`` quantized to ``floor(scale * x)``.

    Drops rows with a null id, null vectors, vectors with null or non-finite components, and vectors whose norms are
    large enough for inner products to overflow 64 bits.
    """
    scaled = shards.select_finite_vectors(vectors).withColumn(
        "vector", F.transform("vector", lambda x: x * float(scale))
    )
    in_range = scaled.filter(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x) < MAX_SQUARED_NORM
    )
    return in_range.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def build_pivot_index(
    vectors: DataFrame, shard_rows: int = shards.SHARD_ROWS, pivot_rows: int = 512
) -> DataFrame:
    """Build an index over the output of ``quantize``, with about one pivot per ``pivot_rows`` rows.

    The index is an ordinary table that can be saved for reuse. For duplicate ids, the vector that sorts first is used.
    """
    return shards.build_shards(
        vectors,
        shard_rows,
        lambda points: _key_by_pivot(points, pivot_rows),
        "pivot INT, distance DOUBLE",
    )


def top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_rows: int = shards.BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's exact top ``k`` inner products, or all if fewer.

    ``queries`` must come from ``quantize``. Ties go to the smaller id, and matches on a query's own id are excluded.
    """
    neighbors = shards.search_shards(index, queries, k, block_rows, _search_shard)
    return neighbors.select(
        "query_id", "rank", "vec_id", (-F.col("cost")).alias("score")
    )


def _augment_to_equal_norm(points: np.ndarray) -> np.ndarray:
    squared_norms = inner_products(points, points)
    return np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])


def _find_nearest_indices(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (inner_products(targets, targets) - 2 * points @ targets.T).argmin(axis=1)


def _key_by_pivot(points: np.ndarray, pivot_rows: int) -> Columns:
    """Return the sort order by nearest pivot and distance, along with the sorted pivot ids and distances.

    Pivots are the vectors nearest to k-means centroids. Each sorts first in its cluster, so it is stored only once.
    """
    augmented = _augment_to_equal_norm(points)
    centroids = np.random.default_rng(0).choice(
        augmented, math.ceil(len(augmented) / pivot_rows), replace=False
    )
    for _ in range(CLUSTERING_STEPS):
        is_member = (
            _find_nearest_indices(augmented, centroids)
            == np.arange(len(centroids))[:, None]
        )
        is_member = is_member[is_member.any(axis=1)]
        centroids = is_member @ augmented / is_member.sum(axis=1, keepdims=True)

    pivots = np.unique(_find_nearest_indices(centroids, augmented))
    pivot_ids = _find_nearest_indices(augmented, augmented[pivots])
    pivot_ids[pivots] = np.arange(len(pivots))
    distances = np.linalg.norm(augmented - augmented[pivots[pivot_ids]], axis=1)
    order = np.lexsort((distances, pivot_ids))
    return order, pivot_ids[order], distances[order]


def _search_shard(shard: pa.RecordBatch, queries: np.ndarray, best: Best) -> None:
    ids = shard["vec_id"].to_numpy()
    points = shards.to_matrix(shard)
    distances = shard["distance"].to_numpy()
    augmented = _augment_to_equal_norm(points)
    padded_queries = np.column_stack([queries, np.zeros(len(queries))])

    cluster_offsets = run_offsets(run_start_mask(shard["pivot"].to_numpy()))
    n_annuli = -(-np.diff(cluster_offsets) // ANNULUS_ROWS)
    annulus_offsets = sizes_to_offsets(n_annuli)
    pivot_ids = parent_indices(annulus_offsets)
    annulus_ranks = concat_ranges(0, n_annuli)
    starts = cluster_offsets[pivot_ids] + annulus_ranks * ANNULUS_ROWS
    ends = np.minimum(starts + ANNULUS_ROWS, cluster_offsets[pivot_ids + 1])

    # For augmented vectors, distance^2 = squared_norm_sums - 2 * score. Cost is the negated score.
    squared_norm_sums = (
        inner_products(padded_queries, padded_queries) + augmented[0] @ augmented[0]
    )
    tolerance = ROUNDING_TOLERANCE * squared_norm_sums
    query_distances = np.sqrt(
        np.maximum(
            squared_norm_sums - 2 * augmented[cluster_offsets[:-1]] @ padded_queries.T,
            0,
        )
    )
    outer_gaps = query_distances[pivot_ids] - distances[ends - 1, None]
    gaps = np.maximum(
        np.maximum(distances[starts, None] - query_distances[pivot_ids], outer_gaps), 0
    )
    cost_lower_bounds = (gaps**2 - squared_norm_sums) / 2 - tolerance

    # Visit each query's starting annulus at its nearest pivot first, then expand stepwise from all its starting annuli.
    start_annuli = np.minimum(
        np.add.reduceat(outer_gaps > 0, annulus_offsets[:-1]), n_annuli[:, None] - 1
    )
    visit_steps = np.abs(annulus_ranks[:, None] - start_annuli[pivot_ids]) + (
        pivot_ids[:, None] != query_distances.argmin(axis=0)
    )

    all_queries = np.arange(len(queries))
    for step in range(visit_steps.max() + 1):
        is_pending = (visit_steps >= step) & (
            cost_lower_bounds <= best.limits(all_queries)
        )
        if not is_pending.any():
            break
        is_active = is_pending & (visit_steps == step)
        for annulus in np.flatnonzero(is_active.any(axis=1)):
            active_queries = np.flatnonzero(
                is_active[annulus]
                & (cost_lower_bounds[annulus] <= best.limits(all_queries))
            )
            approx_costs = (
                -padded_queries[active_queries]
                @ augmented[starts[annulus] : ends[annulus]].T
            )
            rows, columns = shards.select_top_k_candidates(
                approx_costs,
                tolerance[active_queries],
                best.limits(active_queries),
                best.k,
            )
            rows = active_queries[rows]
            point_indices = starts[annulus] + columns
            best.offer(
                rows,
                ids[point_indices],
                -shards.compute_pairs_in_chunks(
                    inner_products, queries, rows, points, point_indices
                ),
            )
