"""Detect rings, groups of accounts that view the same items in the same hours, with a set-similarity join.

Each user is represented by a set of tokens ("marks" in column names): the distinct (item, clock hour) pairs they viewed.
Users with a high Jaccard similarity are linked. Two filters limit the candidate pairs:

- Prefix filtering: with all tokens ordered from rare to common, two similar users must share one of their first few
  (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). Only users in the same prefix token bucket are
  compared, which has no false negatives and avoids pairing up all viewers of popular items.
- Positional filtering: two users cannot share more tokens than either has remaining from their first common token
  onward, which prunes more pairs before verification (Xiao et al., "Efficient Similarity Joins for Near Duplicate
  Detection", 2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import HOUR_S, floor_to
from trendrank.operators.events import select_signed_in_views
from trendrank.operators.graph import connected_components
from trendrank.operators.joins import join_materialized, salted_join
from trendrank.operators.ranking import top_n
from trendrank.storage import ScratchTables, materialize, scratch_tables

ITEM_HOUR_KEYS = ["item_id", "hour_s"]
MEMBER_COLUMNS = ["user_id", "mark_count", "marks_left"]

# Tokens are ordered by frequency level, floor(log2(user count)), then hashed into this many classes per level.
CLASSES_PER_LEVEL = 256


def find_rings(
    actions: DataFrame, min_tokens: int = 5, min_similarity_pct: int = 70
) -> DataFrame:
    """Return ``user_id, mark_count, ring_id, ring_size, top_item_id, top_item_views`` for every linked user.

    Two users with at least ``min_tokens`` tokens each are linked if their Jaccard similarity is at least
    ``min_similarity_pct`` percent. A ring is a connected component, identified by its lowest user id. Its top item is
    the one its users viewed most, with ties broken by the lowest item id.
    """
    grouped_views = select_signed_in_views(actions).groupBy(
        "user_id", "item_id", floor_to("ts_s", HOUR_S).alias("hour_s")
    )
    with scratch_tables(actions.sparkSession) as scratch:
        tokens = scratch.table(grouped_views.agg(F.count("*").alias("views")))
        users = tokens.groupBy("user_id").agg(
            F.count("*").alias("mark_count"),
            F.bit_xor(F.xxhash64(*ITEM_HOUR_KEYS)).alias("bucket"),
        )
        users = scratch.table(users.filter(F.col("mark_count") >= min_tokens))
        tokens = scratch.table(
            join_materialized(tokens, users.drop("bucket"), ["user_id"])
        )
        # Users with identical token sets also share a dedicated bucket, so the first pass links them all.
        exact_match_members = users.withColumn("marks_left", F.col("mark_count"))
        members = scratch.table(
            _build_prefix_index(tokens, min_similarity_pct, scratch).unionByName(
                exact_match_members
            )
        )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return _verify_candidate_pairs(pairs, tokens, min_similarity_pct, scratch)

        rings = connected_components(
            verify_pairs(_pair_with_bucket_representatives(members, scratch))
        )
        cross_ring_edges = verify_pairs(
            _generate_cross_ring_pairs(
                members, rings.toDF("user_id", "ring_id"), scratch
            )
        )
        rings = connected_components(cross_ring_edges.union(rings)).toDF(
            "user_id", "ring_id"
        )
        return materialize(_summarize_rings(rings, users, tokens, scratch))


def _build_prefix_index(
    tokens: DataFrame, min_similarity_pct: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``user_id, mark_count, marks_left, bucket`` for each token in a user's prefix.

    The prefix holds the user's rarest tokens: one more than a linked user can be missing. Tokens are selected by whole
    classes, so no task has to sort a crawler's full history. ``marks_left`` counts the user's tokens in the same or a
    more common class that are shared with at least one other user.
    """
    token_frequencies = (
        tokens.groupBy(*ITEM_HOUR_KEYS)
        .agg(F.count("*").alias("users"))
        .filter("users > 1")
    )
    token_class = F.floor(F.log2("users")) * CLASSES_PER_LEVEL + F.pmod(
        F.xxhash64(*ITEM_HOUR_KEYS), F.lit(CLASSES_PER_LEVEL)
    )
    shared_tokens = scratch.table(
        join_materialized(
            tokens,
            scratch.table(
                token_frequencies.select(*ITEM_HOUR_KEYS, token_class.alias("class"))
            ),
            ITEM_HOUR_KEYS,
        )
    )

    class_counts = shared_tokens.groupBy("user_id", "mark_count", "class").count()
    remaining_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(F.desc("class"))
    )
    prefix_classes = class_counts.withColumn("marks_left", remaining_count).filter(
        f"100 * marks_left >= {min_similarity_pct} * mark_count"
    )
    prefix_tokens = shared_tokens.join(
        prefix_classes, ["user_id", "mark_count", "class"]
    )
    return prefix_tokens.select(
        *MEMBER_COLUMNS, F.xxhash64(*ITEM_HOUR_KEYS).alias("bucket")
    )


def _pair_with_bucket_representatives(
    members: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Pair each bucket member with the bucket's lowest user id, which connects a ring of any size in linear time."""
    buckets = members.groupBy("bucket").agg(
        F.min(F.struct(*MEMBER_COLUMNS)).alias("other"), F.count("*")
    )
    return join_materialized(
        members,
        scratch.table(buckets.toDF("bucket", "other", "size").filter("size > 1")),
        ["bucket"],
    )


def _generate_cross_ring_pairs(
    members: DataFrame, rings: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Generate same-bucket pairs that could merge two rings. Each pair has a user outside the bucket's largest ring."""
    labeled_members = join_materialized(members, rings, ["user_id"], "left").withColumn(
        "ring_id", F.coalesce("ring_id", "user_id")
    )
    member_counts = labeled_members.groupBy("bucket", "ring_id").count()
    bucket_stats = member_counts.groupBy("bucket").agg(
        F.max_by("ring_id", "count").alias("largest"), F.count("*").alias("rings")
    )
    labeled_members = scratch.table(
        join_materialized(
            labeled_members, scratch.table(bucket_stats.filter("rings > 1")), ["bucket"]
        )
    )
    other_ring_members = labeled_members.filter("ring_id <> largest").select(
        "bucket", F.struct(*MEMBER_COLUMNS, "ring_id").alias("other")
    )
    return salted_join(labeled_members, other_ring_members, ["bucket"]).filter(
        "ring_id = largest OR ring_id < other.ring_id"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, tokens: DataFrame, min_similarity_pct: int, scratch: ScratchTables
) -> DataFrame:
    """Return edges ``a, b`` for the ``user_id, other`` pairs whose full token sets meet the Jaccard threshold."""

    def meets_threshold(overlap: Column, size_sum: Column) -> Column:
        return 100 * overlap >= min_similarity_pct * (size_sum - overlap)

    id_cols = ("user_id", "other.user_id")
    size_sum = F.expr("mark_count + other.mark_count")
    pairs = pairs.filter(
        meets_threshold(F.least("marks_left", "other.marks_left"), size_sum)
    ).select(
        F.least(*id_cols).alias("a"),
        F.greatest(*id_cols).alias("b"),
        size_sum.alias("both"),
    )
    tokens = tokens.select("user_id", *ITEM_HOUR_KEYS)
    pairs_with_b_tokens = join_materialized(
        tokens.toDF("b", *ITEM_HOUR_KEYS),
        scratch.table(pairs.filter("a < b").distinct()),
        ["b"],
    )
    overlap_counts = (
        salted_join(
            pairs_with_b_tokens,
            tokens.toDF("a", *ITEM_HOUR_KEYS),
            ["a", *ITEM_HOUR_KEYS],
        )
        .groupBy("a", "b", "both")
        .count()
    )
    return overlap_counts.filter(meets_threshold(F.col("count"), F.col("both"))).select(
        "a", "b"
    )


def _summarize_rings(
    rings: DataFrame, users: DataFrame, tokens: DataFrame, scratch: ScratchTables
) -> DataFrame:
    item_view_counts = (
        join_materialized(tokens, rings, ["user_id"])
        .groupBy("ring_id", "item_id")
        .agg(F.sum("views").alias("cnt"))
    )
    top_items = top_n(item_view_counts, 1, ["ring_id"]).selectExpr(
        "ring_id", "item_id AS top_item_id", "cnt AS top_item_views"
    )
    summaries = scratch.table(
        rings.groupBy("ring_id")
        .agg(F.count("*").alias("ring_size"))
        .join(top_items, "ring_id")
    )
    ring_members = join_materialized(
        rings.join(users, "user_id"), summaries, ["ring_id"]
    )
    return ring_members.select("user_id", "mark_count", *summaries.columns)
