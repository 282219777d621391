"""Bin packing of document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into pools of bounded size, each with roughly the corpus's length distribution. Each pool is
optimized by an island-model genetic algorithm, with one Spark group per island. Between epochs, a shuffle migrates each
island's best packing to the next island.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import sizes_to_offsets
from trendrank.llm.grouping_ga import Island
from trendrank.llm.tasks import Columns, map_cogroups, map_groups, unique_column_name
from trendrank.storage import materialize

PACKING_SCHEMA = "pool BIGINT, island INT, lengths ARRAY<INT>, bins ARRAY<INT>, n_bins INT, evenness BIGINT"

# Maximum pool size, as a multiple of the target number of pieces.
MAX_POOL_LOAD = 2


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each of a pool's ``islands`` generates ``children`` packings per epoch."""

    pool_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children: int = 40
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack ``pieces`` into sequences without gaps, adding ``sequence_id`` and the ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and ``length``, as produced by ``tokenize_into_pieces``. Every row is placed exactly
    once, including duplicates and rows with a null id. A null length counts as 0, and a length outside 0 to
    ``capacity`` fails the job. No pool uses more sequences than best-fit decreasing would. The result is independent of
    how ``pieces`` is partitioned, unless enough rows share those three column values to overfill a pool.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    pool = unique_column_name()
    pooled = _assign_pools(materialized, pool, evolution.pool_pieces)

    sizes = pooled.select(
        F.col(pool).alias("pool"), F.expr("int(coalesce(length, 0)) AS length")
    )
    # Full-length pieces get their own sequence, so exclude them from the search.
    sizes = sizes.filter(F.col("length") != capacity)
    packings = sizes.groupBy("pool").agg(
        F.sort_array(F.collect_list("length"), asc=False).alias("lengths")
    )
    packings = packings.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
    )
    for epoch in range(max(evolution.epochs, 1)):
        run_epoch = partial(
            _run_epoch, capacity=capacity, evolution=evolution, epoch=epoch
        )
        packings = map_groups(packings, ["pool", "island"], run_epoch, PACKING_SCHEMA)

    best = (
        packings.groupBy("pool")
        .agg(F.min(F.struct("n_bins", "evenness", "bins"))["bins"])
        .toDF(pool, "bins")
    )
    schema = (
        f"{materialized.schema.toNullable().toDDL()}, sequence_id BIGINT, offset BIGINT"
    )
    return map_cogroups(
        pooled,
        best,
        [pool],
        partial(_assign_sequence_positions, capacity=capacity, pool=pool),
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into training rows of ``sequence_id, ids, doc_ids, offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _assign_pools(pieces: DataFrame, pool: str, pool_pieces: int) -> DataFrame:
    """Add the column named by ``pool`` from a content hash, falling back to a row-position hash if that is skewed."""
    n_pools = F.lit(max(math.ceil(pieces.count() / pool_pieces), 1))
    by_content = pieces.withColumn(
        pool, F.pmod(F.xxhash64("doc_id", "piece", "length"), n_pools)
    )
    if (
        by_content.groupBy(pool)
        .count()
        .filter(F.col("count") > MAX_POOL_LOAD * pool_pieces)
        .isEmpty()
    ):
        return by_content
    return materialize(
        pieces.withColumn(
            pool, F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_pools)
        )
    )


def _run_epoch(
    residents: pa.RecordBatch, capacity: int, evolution: EvolutionConfig, epoch: int
) -> Columns:
    pool = residents["pool"][0].as_py()
    island_id = residents["island"][0].as_py()
    lengths = residents["lengths"][0].values.to_numpy()
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"every piece must have between 0 and {capacity} tokens")
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, pool, island_id, epoch]),
    )
    if epoch == 0:
        population = island.founders()
    else:
        population = sorted(
            (bins.values.to_numpy() for bins in residents["bins"]),
            key=np.ndarray.tobytes,
        )
    survivors = island.evolve(population, evolution.population, evolution.children)

    packings = [*survivors, survivors[0]]
    target_islands = [island_id] * len(survivors) + [
        (island_id + 1) % evolution.islands
    ]
    n_bins, evenness = zip(*map(island.cost, packings))
    bins = [packing.astype(np.int32) for packing in packings]
    return (
        [pool] * len(packings),
        target_islands,
        [lengths] * len(packings),
        bins,
        n_bins,
        evenness,
    )


def _assign_sequence_positions(
    pieces: pa.RecordBatch, best: pa.RecordBatch, capacity: int, pool: str
) -> Columns:
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = pieces["length"].fill_null(0).to_numpy()
    n_full = np.count_nonzero(lengths == capacity)
    bins = np.append(np.arange(n_full), n_full + best["bins"].flatten().to_numpy())

    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    offsets = sizes_to_offsets(lengths[order])[:-1]
    sequence_ids = pieces[pool][0].as_py() << 32 | bins
    return (
        *pieces.drop_columns(pool).take(order).columns,
        sequence_ids,
        offsets - offsets[np.searchsorted(bins, bins)],
    )
