"""Iterative graph algorithms on an edge table. Each iteration is written to shared storage to truncate lineage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trendrank.operators.joins import (
    fits_broadcast,
    join_materialized,
    joined_repeatedly,
)
from trendrank.storage import materialize, scratch_tables


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run fixed-iteration PageRank on distinct ``src, dst, weight`` edges and return ``node, score, weight_in``.

    Scores sum to 1, so any mass not propagated along edges is redistributed uniformly across all nodes. This takes
    one scalar per iteration and also accounts for dangling nodes.
    """
    with scratch_tables(edges.sparkSession) as scratch:
        edges = scratch.table(edges.withColumnRenamed("src", "node"))
        weights = edges.selectExpr(
            "stack(2, node, weight, 0L, dst, 0L, weight) AS (node, weight_out, weight_in)"
        )
        nodes = scratch.table(
            weights.groupBy("node").agg(
                *[F.sum(name).alias(name) for name in weights.columns[1:]]
            )
        )
        node_count = max(nodes.count(), 1)

        # Zero-weight self-loops keep nodes without incoming edges in each iteration's output.
        self_loops = nodes.filter(F.col("weight_in") == 0).selectExpr(
            "node", "node AS dst", "0D AS share"
        )
        links = join_materialized(edges, nodes, ["node"], max_rows=node_count)
        links = links.select(
            "node", "dst", (F.col("weight") / F.col("weight_out")).alias("share")
        )
        links = links.unionByName(self_loops)
        # When scores are broadcast, partitioning links by destination makes nearly all aggregation map-side.
        links = scratch.table(
            links.hint("rebalance", "dst")
            if fits_broadcast(nodes, node_count)
            else links
        )

        scores, stale_table = (
            nodes.select("node", F.lit(1 / node_count).alias("score")),
            edges,
        )
        with joined_repeatedly(links, ["node"], node_count) as join_links:
            for _ in range(iterations):
                contributions = (
                    join_links(scores)
                    .groupBy("dst")
                    .agg(F.expr("sum(score * share) AS inflow"))
                )
                observation = Observation()
                inflows = scratch.table(
                    contributions.observe(
                        observation, F.expr("coalesce(sum(inflow), 0) AS total")
                    )
                )
                scratch.drop(stale_table)
                base_score = (
                    1 - damping * observation.get.get("total", 0.0)
                ) / node_count
                scores = inflows.select(
                    "dst", base_score + damping * F.col("inflow")
                ).toDF("node", "score")
                stale_table = inflows
        return materialize(
            nodes.join(scores, "node").select("node", "score", "weight_in")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected ``a, b`` edges, labelling each component with its minimum node id.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). The edge count never grows, and a chain of n nodes takes O(log n) iterations.
    """
    links = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with scratch_tables(edges.sparkSession) as scratch:
        links = scratch.table(links.filter("high <> low").distinct())
        while not _is_star_forest(links):
            previous_links, large_star_links = links, scratch.table(_large_star(links))
            links = scratch.table(_small_star(large_star_links))
            scratch.drop(previous_links, large_star_links)
        roots = links.select(F.col("low").alias("high"), "low").distinct()
        return materialize(links.unionByName(roots).toDF("node", "component"))


def _min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    # Give the aggregate its own shuffle; otherwise AQE cannot split a hub's skewed partition in the next join.
    return (
        links.groupBy(F.col("high").alias(node_col))
        .agg(F.min("low").alias("least"))
        .hint("rebalance")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour."""
    relinked = links.join(_min_neighbours(links, "low"), "low", "left")
    return relinked.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    relinked = links.join(_min_neighbours(links, "high"), "high")
    return relinked.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        nodes.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )
