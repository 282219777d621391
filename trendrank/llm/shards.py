"""Shared vector search utilities: index sharding, query blocking, and merging the top-k results of each tile.

A task processes a tile of one shard and one query block, both of bounded size. Vectors are hash-partitioned by id, so
a large group of identical vectors does not cause skew. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.llm.tasks import Columns, map_cogroups, map_groups
from trendrank.storage import materialize

SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192


def select_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, vector`` in double precision for rows with a non-null id and only finite components."""
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )


def build_shards(
    vectors: DataFrame,
    shard_rows: int,
    layout_fn: Callable[[np.ndarray], Columns],
    key_schema: str,
) -> DataFrame:
    """Build a materialized index with ``dim, shard, slot, vec_id, vector`` and the columns of ``key_schema``.

    ``layout_fn`` takes a shard's vectors and returns their storage order, followed by the key columns in that order.
    """

    def build_shard(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by("vec_id")
        order, *keys = layout_fn(to_matrix(shard))
        shard = shard.take(order)
        return (
            shard["dim"],
            shard["shard"],
            np.arange(len(shard)),
            shard["vec_id"],
            shard["vector"],
            *keys,
        )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"dim INT, shard INT, slot INT, vec_id BIGINT, vector {vector_type}, {key_schema}"
    sharded_df, _ = _partition_vectors(vectors, "shard", shard_rows)
    return materialize(map_groups(sharded_df, ["dim", "shard"], build_shard, schema))


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_fn: Callable[[pa.RecordBatch, np.ndarray, "Best"], None],
) -> DataFrame:
    """Return ``query_id, rank, vec_id, cost`` for each query's ``k`` lowest-cost matches across all shards.

    Ties are broken by the smaller id. ``search_fn`` takes a shard in slot order, a query matrix and a ``Best``
    accumulator, to which it adds its candidates. Costs have the same type as the vector elements.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_tile(shard: pa.RecordBatch, block: pa.RecordBatch) -> Columns:
        if not len(shard) or not len(block):
            return [], [], []
        query_matrix = to_matrix(block)
        top_k = Best(block["vec_id"].to_numpy(), min(k, len(shard)), query_matrix.dtype)
        search_fn(shard.sort_by("slot"), query_matrix, top_k)
        return top_k.rows()

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    queries, n_blocks = _partition_vectors(queries, "block", block_rows)
    candidates = map_cogroups(
        index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))),
        queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        ),
        ["dim", "shard", "block"],
        search_tile,
        f"query_id BIGINT, vec_id BIGINT, cost {index.schema['vector'].dataType.elementType.simpleString()}",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "cost").filter(
        F.col("rank") <= k
    )


class Best:
    """Accumulator of the ``k`` lowest-cost candidates for each query in a block, excluding self-matches."""

    def __init__(self, query_ids: np.ndarray, k: int, cost_dtype: np.dtype):
        self.k = k
        self._query_ids = query_ids
        self._unfilled = np.inf if cost_dtype.kind == "f" else np.iinfo(cost_dtype).max
        self._costs = np.full((len(query_ids), k), self._unfilled, cost_dtype)
        self._ids = np.zeros((len(query_ids), k), np.int64)

    def limits(self, query_rows: np.ndarray) -> np.ndarray:
        """Return each query's pruning threshold: the cost above which a candidate cannot enter its top k."""
        return self._costs[query_rows, -1]

    def offer(self, query_rows: np.ndarray, ids: np.ndarray, costs: np.ndarray) -> None:
        """Update the top k with one candidate per entry of ``query_rows``. Each pair must be offered at most once."""
        is_eligible = (costs <= self.limits(query_rows)) & (
            ids != self._query_ids[query_rows]
        )
        affected = np.unique(query_rows[is_eligible])
        query_rows = np.append(query_rows[is_eligible], np.repeat(affected, self.k))
        ids = np.append(ids[is_eligible], self._ids[affected])
        costs = np.append(costs[is_eligible], self._costs[affected])
        order = np.lexsort((ids, costs, query_rows))
        top_indices = order[
            np.searchsorted(query_rows[order], affected)[:, None] + np.arange(self.k)
        ]
        self._ids[affected], self._costs[affected] = (
            ids[top_indices],
            costs[top_indices],
        )

    def rows(self) -> Columns:
        """Return the query id, vector id and cost of every retained candidate."""
        query_rows, ranks = np.nonzero(self._costs != self._unfilled)
        return (
            self._query_ids[query_rows],
            self._ids[query_rows, ranks],
            self._costs[query_rows, ranks],
        )


def select_top_k_candidates(
    approx_costs: np.ndarray, max_error: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the costs that may be in their row's top ``k``, given a per-row bound of ``max_error``."""
    # Use the (k + 1)th lowest cost, since the row may include the query itself.
    if approx_costs.shape[1] > k:
        thresholds = np.minimum(
            thresholds, np.partition(approx_costs, k, axis=1)[:, k] + max_error
        )
    return np.nonzero(~(approx_costs > (thresholds + max_error)[:, None]))


def compute_pairs_in_chunks(
    metric: Callable,
    left: np.ndarray,
    rows: np.ndarray,
    right: np.ndarray,
    columns: np.ndarray,
):
    """Compute ``metric(left[rows], right[columns])`` in chunks, as ties can produce too many pairs to copy at once."""
    chunk_starts = range(0, max(len(rows), 1), BLOCK_ROWS)
    return np.concatenate(
        [
            metric(left[rows[i:][:BLOCK_ROWS]], right[columns[i:][:BLOCK_ROWS]])
            for i in chunk_starts
        ]
    )


def inner_products(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the row-wise inner products of two matrices."""
    return np.einsum("ij,ij->i", first, second)


def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the vectors of one shard or block to a matrix."""
    return (
        batch["vector"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), batch["dim"][0].as_py())
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and add ``dim`` and a hash partition id. Return the result and the partition count."""
    n_partitions = max(math.ceil(vectors.count() / partition_rows), 1)
    deduplicated = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    return (
        deduplicated.withColumns(
            {"dim": F.size("vector"), partition_col: partition_id}
        ),
        n_partitions,
    )
