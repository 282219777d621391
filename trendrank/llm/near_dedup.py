"""Near-duplicate clustering using HyperMinHash LSH banding and exact verification on the full shingle sets.

Documents that share a band form a bucket. A bucket may hold much of the corpus, so its pairs are never fully enumerated:

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that one proceeds.
2. Each bucket member is compared with the bucket's leader (smallest id). This connects most clusters in linear time.
3. Members still in different components are compared in tiles of bounded size, so no candidate edge is dropped.

Elsewhere, skewed keys are only aggregated or joined with a materialized table, where AQE splits them across tasks.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.llm import hyperminhash
from trendrank.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    segment_sums,
    unpack_list_array,
    unpack_strings,
)
from trendrank.llm.tables import has_duplicate_ids
from trendrank.llm.tasks import (
    Columns,
    coalesce_for_write,
    map_groups,
    map_texts,
    text_bytes,
)
from trendrank.operators.graph import connected_components
from trendrank.operators.joins import broadcast_if_small
from trendrank.storage import ScratchTables, materialize, scratch_tables

# A pair is verified exactly unless its Jaccard estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.5

# Target weight of one side of a tile. A document's weight is its shingle count plus a fixed overhead.
BLOCK_WEIGHT = 400_000
DOCUMENT_WEIGHT = 1_500


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-8,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each document.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or all its words as one shingle if it has fewer. Two documents share an edge if the Jaccard
    similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for that document. There are no false positives; an edge exactly at the threshold is missed
    with a probability of about ``miss_rate``.

    A null or blank text has an empty set and no edges. Rows with the same ``doc_id`` count as one document, with the
    union of their edges and their largest shingle count. Rows with a null id are dropped.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator()
    matcher = _Matcher(
        shingle_words, exact_threshold, hyperminhash.band_width(threshold, miss_rate)
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes()
    ).filter("doc_id IS NOT NULL")

    with scratch_tables(docs.sparkSession) as scratch:
        cluster_fn = (
            _cluster_with_surrogate_ids if has_duplicate_ids(texts) else _cluster_texts
        )
        clustered = cluster_fn(texts, matcher, scratch)
        return materialize(
            clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` cluster, and deduplicate rows on id and text.

    Rows with a null id or no words belong to no cluster and are retained.
    """
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    # Deduplicate first: partial aggregation shrinks the shuffle, and AQE can split a skewed id if the join comes last.
    deduped = (
        docs.dropDuplicates(["doc_id", "text"]) if has_duplicate_ids(docs) else docs
    )
    return deduped.join(
        duplicate_ids.hint("merge"),
        deduped["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _cluster_texts(
    texts: DataFrame, matcher: "_Matcher", scratch: ScratchTables
) -> DataFrame:
    """Cluster texts with unique ids and return ``doc_id, n_shingles, component_id``."""
    sketches = scratch.table(map_texts(texts, matcher.sketch, matcher.SKETCHES))
    duplicate_edges, unique_sketches = _deduplicate_shingle_sets(sketches, scratch)
    followers = _get_bucket_followers(unique_sketches, scratch)

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = map_groups(
            tiles.join(unique_sketches, "doc_id"),
            ["tile"],
            matcher.screen,
            matcher.PLAUSIBLE,
        )
        candidates = scratch.table(coalesce_for_write(candidates))
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("doc_id"), candidates.count()),
            "doc_id",
            "left_semi",
        )
        with_texts = candidates.hint("merge").join(candidate_texts, "doc_id")
        edges = map_groups(with_texts, ["tile"], matcher.confirm, "a BIGINT, b BIGINT")
        return scratch.table(coalesce_for_write(edges))

    components = connected_components(find_edges(_build_leader_tiles(followers)))
    cross_component_edges = find_edges(
        _build_cross_component_tiles(followers, components, scratch)
    )
    edges = (
        components.toDF("a", "b").union(cross_component_edges).union(duplicate_edges)
    )
    return _with_component_id(sketches.select("doc_id", "n_shingles"), edges)


def _cluster_with_surrogate_ids(
    texts: DataFrame, matcher: "_Matcher", scratch: ScratchTables
) -> DataFrame:
    """Cluster texts with duplicate ids. Each distinct row gets a surrogate id, so no tile gets all rows of an id."""
    keyed = texts.distinct().selectExpr(
        "doc_id AS owner", "monotonically_increasing_id() AS doc_id", "text"
    )
    keyed = scratch.table(keyed)
    clustered = scratch.table(
        _cluster_texts(keyed.drop("owner"), matcher, scratch).join(
            keyed.drop("text"), "doc_id"
        )
    )
    representatives = clustered.filter("doc_id = component_id").selectExpr(
        "component_id", "owner AS b"
    )
    edges = clustered.join(representatives, "component_id").selectExpr(
        "owner AS a", "b"
    )
    return _with_component_id(
        clustered.groupBy("owner")
        .agg(F.max("n_shingles"))
        .toDF("doc_id", "n_shingles"),
        edges,
    )


def _with_component_id(docs: DataFrame, edges: DataFrame) -> DataFrame:
    joined = docs.join(
        connected_components(edges).toDF("doc_id", "component_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _deduplicate_shingle_sets(
    sketches: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return edges from duplicates to the smallest id with the same shingle set, and the deduplicated sketches."""
    non_empty = sketches.filter("n_shingles > 0")
    id_ranges = non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = non_empty.join(
        scratch.table(id_ranges.filter("first_id < last_id")), "fingerprint"
    ).filter("doc_id > first_id")
    duplicates = scratch.table(duplicates.select("doc_id", "fingerprint", "first_id"))
    unique_sketches = non_empty.join(
        broadcast_if_small(duplicates, duplicates.count()),
        ["doc_id", "fingerprint"],
        "left_anti",
    )
    return duplicates.select("doc_id", "first_id"), unique_sketches.drop("fingerprint")


def _get_bucket_followers(sketches: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``bucket, doc_id, weight, leader, bucket_weight`` for bucket members except the leader (smallest id)."""
    members = sketches.select(
        F.explode("bands").alias("bucket"),
        "doc_id",
        (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last_id"),
        F.sum("weight").alias("bucket_weight"),
    )
    buckets = scratch.table(buckets.filter("leader < last_id").drop("last_id"))
    return scratch.table(members.join(buckets, "bucket").filter("doc_id > leader"))


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build tiles with a leader on the left and a block of its followers, from any band, on the right."""
    pairs = followers.groupBy("leader", "doc_id").agg(
        _block_count(F.max("bucket_weight")).alias("blocks")
    )
    pairs = pairs.withColumn(
        "tile",
        F.struct("leader", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")),
    )
    sides = pairs.selectExpr(
        "tile", "stack(2, leader, true, doc_id, false) AS (doc_id, is_left)"
    ).distinct()
    return sides.selectExpr("*", "NOT is_left AS is_right", "doc_id AS component")


def _build_cross_component_tiles(
    followers: DataFrame, components: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Build tiles covering every pair of followers that share a bucket but are in different components.

    A duplicate cluster fills a bucket in every band, so buckets with the same heaviest component (the hub) are tiled
    together. Members outside the hub go in the first blocks, and only those blocks appear on the left. A very large
    cluster with a few unrelated documents in its buckets is therefore shuffled once and processed in linear time.
    """
    members = followers.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = scratch.table(
        members.selectExpr(
            "bucket", "doc_id", "weight", "nvl(component, doc_id) AS component"
        )
    )
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    heaviest_component = F.max(F.struct("weight", "component"))["component"]
    hubs = component_weights.groupBy("bucket").agg(
        heaviest_component.alias("hub"), F.count("*").alias("n")
    )
    members = members.join(scratch.table(hubs.filter("n > 1")), "bucket").groupBy(
        "hub", "doc_id", "weight", "component"
    )
    members = scratch.table(members.agg(F.collect_list("bucket").alias("buckets")))

    block_counts = members.groupBy("hub").agg(
        _block_count(F.expr("sum(weight) FILTER (WHERE component = hub)")).alias(
            "inner_blocks"
        ),
        _block_count(F.expr("sum(weight) FILTER (WHERE component <> hub)")).alias(
            "outer_blocks"
        ),
    )
    block_assignments = members.join(scratch.table(block_counts), "hub").selectExpr(
        "*",
        """if(component = hub,
              outer_blocks + pmod(xxhash64(doc_id), inner_blocks),
              pmod(xxhash64(doc_id), outer_blocks)) AS block""",
        "explode(sequence(0, outer_blocks + if(component = hub, 0, inner_blocks) - 1)) AS other",
    )
    return block_assignments.selectExpr(
        "struct(hub, least(block, other) AS low, greatest(block, other) AS high) AS tile",
        "doc_id",
        "block <= other AS is_left",
        "block >= other AS is_right",
        "component",
        "buckets",
    )


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT)


@dataclass(frozen=True)
class _Matcher:
    """Executor-side sketching, candidate filtering and exact verification."""

    SKETCHES = "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, registers BINARY, bands ARRAY<BIGINT>"
    PLAUSIBLE = "tile BINARY, doc_id BIGINT, component BIGINT, partners ARRAY<BIGINT>"

    shingle_words: int
    threshold: Fraction
    band_width: int

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        hashes, offsets = hyperminhash.hash_shingles(docs["text"], self.shingle_words)
        registers = hyperminhash.compute_registers(hashes, offsets)
        bands = hyperminhash.compute_band_keys(registers, self.band_width)
        row_offsets = np.arange(len(docs) + 1)
        return (
            docs["doc_id"],
            np.diff(offsets),
            [
                xxhash.xxh3_128_digest(shingles)
                for shingles in np.split(hashes, offsets[1:-1])
            ],
            pack_binary(registers.ravel(), row_offsets * registers[0].nbytes),
            to_list_array(bands.ravel(), row_offsets * bands.shape[1]),
        )

    def screen(self, tile: pa.RecordBatch) -> Columns:
        """Filter a tile's pairs by their sketches and return the remaining documents with their candidate ids."""
        doc_ids, components, sizes = (
            tile[name].to_numpy() for name in ("doc_id", "component", "n_shingles")
        )
        is_left, is_right = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("is_left", "is_right")
        )
        registers = (
            unpack_strings(tile["registers"])[0].view(np.uint16).reshape(len(tile), -1)
        )
        bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
        threshold = float(self.threshold)

        candidate_ids = [doc_ids[:0]] * len(tile)
        needs_verification = np.zeros(len(tile), bool)
        for row in np.flatnonzero(is_left):
            is_eligible = (
                is_right
                & (components != components[row])
                & (~is_left | (doc_ids > doc_ids[row]))
            )
            passes_size_filter = self._is_similar(
                np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
            )
            candidates = np.flatnonzero(is_eligible & passes_size_filter)
            if "buckets" in tile.schema.names:
                # A pair may share many buckets, so compare it only in the first one.
                is_tile_bucket = np.isin(
                    bands[row], tile["buckets"][row].values.to_numpy()
                )
                is_shared = bands[candidates] == bands[row]
                candidates = candidates[
                    is_shared.any(axis=1) & is_tile_bucket[is_shared.argmax(axis=1)]
                ]
            estimate, n_occupied = hyperminhash.estimate_jaccard(
                registers[row], registers[candidates], sizes[row], sizes[candidates]
            )
            # Allow one extra register of error, since the correction for random collisions is only an average.
            margin = (
                ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / n_occupied)
                + 1 / n_occupied
            )
            candidates = candidates[estimate >= threshold - margin]
            if len(candidates):
                candidate_ids[row] = doc_ids[candidates]
                needs_verification[row] = needs_verification[candidates] = True
        rows = np.flatnonzero(needs_verification)
        tile_key = xxhash.xxh3_128_digest(str(tile["tile"][0]))
        return (
            [tile_key] * len(rows),
            doc_ids[rows],
            components[rows],
            [candidate_ids[row] for row in rows],
        )

    def confirm(self, tile: pa.RecordBatch) -> Columns:
        """Verify a tile's candidate pairs by exact Jaccard similarity and return a spanning forest of the matches."""
        doc_ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        candidate_ids, candidate_offsets = unpack_list_array(tile["partners"])
        candidate_ids = candidate_ids.to_numpy()
        shingles, offsets = hyperminhash.dictionary_encode_shingles(
            tile["text"], self.shingle_words
        )
        sizes = np.diff(offsets)
        last_seen_row = np.full(shingles.max(initial=0) + 1, -1)

        sources, targets = [], []
        for row in np.flatnonzero(np.diff(candidate_offsets) * sizes):
            is_candidate = np.isin(
                doc_ids,
                candidate_ids[candidate_offsets[row] : candidate_offsets[row + 1]],
            )
            candidates = np.flatnonzero(is_candidate & (components != components[row]))
            last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
            intersection = segment_sums(
                last_seen_row[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row,
                sizes_to_offsets(sizes[candidates]),
            )
            matches = candidates[
                self._is_similar(
                    intersection, sizes[row] + sizes[candidates] - intersection
                )
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            sources += [doc_ids[row]] * len(first_indices)
            targets += doc_ids[matches[first_indices]].tolist()
        return sources, targets

    def _is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
