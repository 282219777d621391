"""Approximate nearest neighbour search with one vantage-point tree per shard (Yianilos, 1993).

Each node splits its vectors at their median distance from a vantage point. By the triangle inequality, a query's
distance to that sphere is a lower bound on its distance to any vector on the other side.

The tree is stored implicitly in the shard's row order. A node's first row holds its vantage point and ``radius``. The
first half of the remaining rows lie inside the sphere and the rest outside. Leaf rows have a null radius.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendrank.llm import shards
from trendrank.llm.shards import Best, inner_products
from trendrank.llm.tasks import Columns

VANTAGE_CANDIDATES = 8
SPREAD_SAMPLE_SIZE = 64

# Relative tolerance on distance bounds, so that floating-point error never prunes a tie.
ROUNDING_TOLERANCE = 1e-11


def build_trees(
    vectors: DataFrame, shard_rows: int = shards.SHARD_ROWS, leaf_rows: int = 128
) -> DataFrame:
    """Build an index over ``vec_id, embedding`` rows, as a regular DataFrame that can be saved and reloaded.

    Rows are dropped if the id is null, or if the vector is null, zero or has null or non-finite components. Duplicate
    ids are resolved by keeping the vector that sorts first.
    """
    return shards.build_shards(
        _select_valid_vectors(vectors),
        shard_rows,
        lambda points: _build_tree(points, leaf_rows),
        "radius DOUBLE",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.5,
    block_rows: int = shards.BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours found per query, or all if fewer exist.

    ``score`` is the double-precision Euclidean distance, with ties broken by the smaller id. A query's own id is
    excluded from its results. Queries are filtered and deduplicated as in ``build_trees``.

    A branch is pruned if its lower bound times ``relaxation`` exceeds the current k-th distance. At 1 the search is
    exact. Above 1 it is faster, and each returned distance is within that factor of the true distance at its rank.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")
    neighbours = shards.search_shards(
        index,
        _select_valid_vectors(queries),
        k,
        block_rows,
        lambda *search_args: _TreeSearch(*search_args, relaxation).run(),
    )
    return neighbours.withColumnRenamed("cost", "score")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return shards.select_finite_vectors(vectors).filter("exists(vector, x -> x <> 0)")


def _euclidean_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(first - second).sum(axis=-1))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _build_tree(points: np.ndarray, leaf_rows: int) -> Columns:
    rng = np.random.default_rng(0)
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start <= max(leaf_rows, 2):
            continue
        members = order[start:end]
        # Pick the candidate with the highest distance variance, which leaves the fewest vectors near the boundary.
        candidates = rng.choice(members, VANTAGE_CANDIDATES)
        sample = rng.choice(members, SPREAD_SAMPLE_SIZE)
        vantage = candidates[
            _euclidean_distances(points[candidates, None], points[sample])
            .std(axis=1)
            .argmax()
        ]
        remaining = members[members != vantage]
        distances = _euclidean_distances(points[remaining], points[vantage])
        distance_order = np.argsort(distances, kind="stable")
        middle = _split_index(start, end)
        order[start], order[start + 1 : end] = vantage, remaining[distance_order]
        radii[start] = distances[distance_order[middle - start - 1]]
        stack += [(start + 1, middle), (middle, end)]
    return order, pa.array(radii, mask=np.isnan(radii))


class _TreeSearch:
    """Searches one tree for a block of queries, processing all queries that reach a node as a batch."""

    def __init__(
        self, shard: pa.RecordBatch, queries: np.ndarray, best: Best, relaxation: float
    ):
        self.ids = shard["vec_id"].to_numpy()
        self.points = shards.to_matrix(shard)
        self.radii = shard["radius"].to_numpy(zero_copy_only=False)
        self.queries = queries
        self.best = best
        self.relaxation = relaxation
        self.own_leaf = np.zeros(len(queries), np.int64)

    def run(self) -> None:
        query_indices = np.arange(len(self.queries))
        self._descend(0, len(self.ids), query_indices)
        self._visit(0, len(self.ids), query_indices, np.zeros(len(query_indices)))

    def _descend(self, start: int, end: int, query_indices: np.ndarray) -> None:
        """Scan the leaf that each query falls into to initialise its pruning distance."""
        if np.isnan(self.radii[start]):
            self.own_leaf[query_indices] = start
            self._scan(start, end, query_indices)
        elif len(query_indices):
            is_inside = (
                _euclidean_distances(self.queries[query_indices], self.points[start])
                < self.radii[start]
            )
            self._descend(start + 1, _split_index(start, end), query_indices[is_inside])
            self._descend(_split_index(start, end), end, query_indices[~is_inside])

    def _visit(
        self, start: int, end: int, query_indices: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        """Search a subtree, skipping the queries whose distance ``lower_bounds`` allow it to be pruned."""
        is_active = ~(lower_bounds * self.relaxation > self.best.limits(query_indices))
        query_indices = query_indices[is_active]
        lower_bounds = lower_bounds[is_active]
        if np.isnan(self.radii[start]):
            self._scan(start, end, query_indices[self.own_leaf[query_indices] != start])
        elif len(query_indices):
            distances = _euclidean_distances(
                self.queries[query_indices], self.points[start]
            )
            self.best.offer(
                query_indices, np.full(len(query_indices), self.ids[start]), distances
            )
            margin = distances - self.radii[start]
            tolerance = ROUNDING_TOLERANCE * (distances + self.radii[start])
            self._visit(
                start + 1,
                _split_index(start, end),
                query_indices,
                np.maximum(lower_bounds, margin - tolerance),
            )
            self._visit(
                _split_index(start, end),
                end,
                query_indices,
                np.maximum(lower_bounds, -margin - tolerance),
            )

    def _scan(self, start: int, end: int, query_indices: np.ndarray) -> None:
        """Select candidates from a leaf with one matrix multiplication, then compute their exact distances."""
        if not len(query_indices):
            return
        query_points = self.queries[query_indices]
        leaf_points = self.points[start:end]
        sq_norm_sums = inner_products(query_points, query_points)[
            :, None
        ] + inner_products(leaf_points, leaf_points)
        rows, columns = shards.select_top_k_candidates(
            sq_norm_sums - 2 * query_points @ leaf_points.T,
            ROUNDING_TOLERANCE * sq_norm_sums.max(axis=1),
            self.best.limits(query_indices) ** 2,
            self.best.k,
        )
        distances = shards.compute_pairs_in_chunks(
            _euclidean_distances, query_points, rows, leaf_points, columns
        )
        self.best.offer(query_indices[rows], self.ids[start + columns], distances)
