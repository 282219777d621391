"""Item-to-item recommendations for each user, based on what other viewers of the same items viewed next.

Each item has a neighbour list ranked by gain: the transition probability to the neighbour minus the neighbour's
popularity (its share of viewers). A global popularity list ranks all items by that share. An item's score for a user
is a weighted sum over the popularity list and the neighbour lists of the items that the user has viewed.

Lists are scanned to increasing depth until a user's top items beat the upper bound on all unscanned entries (Fagin et
al., "Optimal Aggregation Algorithms for Middleware", 2001). This avoids joining every viewer of a hub item with all of
its neighbours. Scanned items that could still reach the top N are then scored in full. The result is identical to
scoring every item for every user.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import DAY_S, floor_div
from trendrank.operators.events import select_signed_in_views
from trendrank.operators.joins import Salting, join_materialized
from trendrank.operators.ranking import compute_key_bounds, rank_all_rows, top_n
from trendrank.operators.sessions import build_item_transitions
from trendrank.session import configured, parallelism
from trendrank.storage import ScratchTables, materialize, scratch_tables

USER_ITEM_KEYS = ["user_id", "item_id"]
LIST_KEYS = ["is_personal", "source_id"]

# Pseudocounts that smooth estimates based on few observations.
PRIOR_TRANSITIONS = 10
PRIOR_COOCCURRENCES = 2
PRIOR_VIEWS = 3

# Initial scan depth, its growth per iteration, and pruning limits. These affect performance only, not results.
INITIAL_DEPTH_PER_RANK = 3
DEPTH_GROWTH_FACTOR = 8
CANDIDATES_PER_DEPTH = 3
SHARE_LOOKUP_SIZE = 5000

# List entries are joined to users as one page per row. Users who may exceed the per-task limit are split across tasks.
PAGE_ENTRIES = 128
ENTRIES_PER_TASK = 2_000_000

# Scores are rounded before comparison so that floating-point summation order does not affect ties.
SCORE_DIGITS = 12


def recommend(history: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's top ``n`` unseen items as ``user_id, row_num, item_id``, given signed-in views.

    An item's score estimates the probability that the user views it next: its popularity, plus the mean, over the
    user's views, of how far the transition probability from the viewed item exceeds that popularity.
    """
    with scratch_tables(history.sparkSession) as scratch:
        seen = scratch.table(
            history.groupBy(*USER_ITEM_KEYS).agg(F.count("*").alias("views"))
        )
        lists = _build_ranked_lists(history, seen, scratch)
        user_lists = _build_user_list_weights(seen, scratch)
        scored = _generate_candidates(user_lists, lists, n, scratch)
        return materialize(
            top_n(scored, n, ["user_id"], by="score").select(
                "user_id", "row_num", "item_id"
            )
        )


def backtest_recommendations(
    actions: DataFrame, cutoff_s: int, n: int = 5
) -> DataFrame:
    """Build recommendations from views before ``cutoff_s`` and flag those the user viewed within the next day."""
    views = select_signed_in_views(actions)
    next_day = views.filter(
        (F.col("ts_s") >= cutoff_s) & (F.col("ts_s") < cutoff_s + DAY_S)
    )
    labels = next_day.select(
        *USER_ITEM_KEYS, F.lit(True).alias("viewed_next_day")
    ).distinct()
    recs = recommend(views.filter(F.col("ts_s") < cutoff_s), n)
    return (
        recs.join(labels, USER_ITEM_KEYS, "left")
        .fillna(False)
        .select(*recs.columns, "viewed_next_day")
    )


def _build_ranked_lists(
    history: DataFrame, seen: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Build the neighbour and popularity lists, where ``place`` ranks each ``item_id`` by descending ``gain``."""
    item_pairs = build_item_transitions(history).selectExpr(
        "stack(2, src, dst, dst, src) AS (source_id, item_id)"
    )
    pair_counts = scratch.table(
        item_pairs.groupBy("source_id", "item_id").agg(F.count("*").alias("cnt"))
    )
    totals = scratch.table(
        pair_counts.groupBy("source_id").agg(F.sum("cnt").alias("total"))
    )
    viewer_counts = (
        seen.groupBy("item_id")
        .agg(F.count("*").alias("cnt"))
        .withColumn("total", F.lit(seen.count()))
    )

    # Discount low counts, since any two items may co-occur once or twice by chance.
    discounted_count = (
        F.col("cnt") / (F.col("cnt") + PRIOR_COOCCURRENCES) * F.col("cnt")
    )
    probability = discounted_count / (F.col("total").cast("bigint") + PRIOR_TRANSITIONS)
    shares = scratch.table(viewer_counts.select("item_id", probability.alias("share")))

    # A neighbour whose transition probability does not exceed its popularity contributes nothing to any score.
    edges = join_materialized(
        scratch.table(join_materialized(pair_counts, shares, ["item_id"])),
        totals,
        ["source_id"],
    )
    personal = edges.select(
        F.lit(True), "source_id", "item_id", probability - F.col("share")
    )
    gains = personal.union(shares.selectExpr("false", "0L", "item_id", "share")).toDF(
        *LIST_KEYS, "item_id", "gain"
    )
    gains = scratch.table(gains.filter("gain > 0"))
    ranked = rank_all_rows(
        gains, compute_key_bounds(shares, "item_id"), LIST_KEYS, by="gain"
    )
    return scratch.table(ranked.withColumnRenamed("row_num", "place"))


def _build_user_list_weights(seen: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the lists that contribute to each user's scores, with the ``weight`` of each list."""
    totals = scratch.table(seen.groupBy("user_id").agg(F.sum("views").alias("total")))
    weight = F.col("views") / (F.col("total") + PRIOR_VIEWS)
    personal = join_materialized(seen, totals, ["user_id"]).select(
        "user_id", F.lit(True), "item_id", weight
    )
    popular = totals.selectExpr("user_id", "false", "0L", "1D")
    return scratch.table(personal.union(popular).toDF("user_id", *LIST_KEYS, "weight"))


def _generate_candidates(
    user_lists: DataFrame, lists: DataFrame, n: int, scratch: ScratchTables
) -> DataFrame:
    """Return each user's unseen items with their full ``score``, pruning those that cannot reach the top ``n``."""
    partial_scores = user_lists.selectExpr(
        "user_id", "source_id AS item_id", "0D AS score"
    ).limit(0)
    depth = INITIAL_DEPTH_PER_RANK * n
    while not user_lists.isEmpty():
        scanned = _scan_to_depth(depth, user_lists, lists, n, scratch)
        list_rows = scanned.filter("weight IS NOT NULL")
        candidates = scanned.filter("weight IS NULL AND is_settled")
        list_rows = list_rows.withColumns(
            {
                "is_personal": F.isnotnull("item_id"),
                "source_id": F.zeroifnull("item_id"),
            }
        )

        # The remainder of a candidate's score can only come from lists with an unscanned tail.
        unfinished = list_rows.filter("is_settled AND rest > 0").select(
            "user_id", *LIST_KEYS, "weight"
        )
        candidate_items = candidates.groupBy("user_id").agg(
            F.collect_list("item_id").alias("items")
        )
        requests = join_materialized(
            unfinished, candidate_items, ["user_id"], max_rows=candidates.count()
        )
        tail_scores = _lookup_tail_scores(
            requests, unfinished, lists.filter(F.col("place") > depth), scratch
        )
        partial_scores = partial_scores.union(
            candidates.select(*USER_ITEM_KEYS, "score")
        ).union(tail_scores)
        user_lists = scratch.table(
            list_rows.filter("NOT is_settled").select(*user_lists.columns)
        )
        depth *= DEPTH_GROWTH_FACTOR
    return partial_scores.groupBy(*USER_ITEM_KEYS).agg(
        F.round(F.sum("score"), SCORE_DIGITS).alias("score")
    )


def _lookup_tail_scores(
    requests: DataFrame, user_lists: DataFrame, ends: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Look up the requested ``items`` in the list tails (``ends``) and return their ``score`` contributions.

    Items are shuffled as one array per user and list. A list is partitioned by item only if it has too many entries
    or users for one task.
    """
    salting = Salting.of(
        user_lists.select(*LIST_KEYS).union(ends.select(*LIST_KEYS)), LIST_KEYS
    )
    hot_keys = F.broadcast(scratch.table(salting.hot))
    num_partitions = max(
        ends.count() // ENTRIES_PER_TASK, parallelism(ends.sparkSession)
    )

    def mark_hot(df: DataFrame) -> DataFrame:
        return df.select("*", salting.key_hash).join(hot_keys, "key_hash", "left")

    batch = F.expr(
        "explode(if(salts IS NULL, array(items), transform(items, item -> array(item))))"
    )
    probes = (
        mark_hot(requests)
        .withColumn("items", batch)
        .withColumn("lane", F.expr("if(salts IS NULL, 0L, items[0])"))
    )
    tails = mark_hot(ends).withColumn("lane", F.expr("if(salts IS NULL, 0L, item_id)"))
    probes, tails = (
        side.repartition(num_partitions, *LIST_KEYS, "lane") for side in (probes, tails)
    )
    probes = probes.select(
        "user_id", "weight", *LIST_KEYS, "lane", F.explode("items").alias("item_id")
    )
    matched = probes.join(tails.hint("shuffle_hash"), [*LIST_KEYS, "lane", "item_id"])
    with configured(
        ends.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        return scratch.table(
            matched.selectExpr(*USER_ITEM_KEYS, "weight * gain AS score")
        )


def _scan_to_depth(
    depth: int, user_lists: DataFrame, lists: DataFrame, n: int, scratch: ScratchTables
) -> DataFrame:
    """Compute partial scores to ``depth`` and return each user's list rows, plus candidates for settled users.

    ``is_settled`` is true once no item unscanned in all of the user's lists can reach the top ``n``, and the number
    of remaining candidates is within the limit.
    """
    heads = lists.filter(F.col("place") <= depth + 1)
    pages = scratch.table(_paginate_lists(heads, depth))
    num_entries = heads.count()
    next_popular = heads.filter(
        ~F.col("is_personal") & (F.col("place") > depth)
    ).first()
    list_counts = user_lists.groupBy("user_id").count()
    hot_users = scratch.table(
        list_counts.filter(F.col("count") > ENTRIES_PER_TASK // depth)
    )
    marked = join_materialized(user_lists, hot_users, ["user_id"], "left")

    def join_pages(predicate: str) -> DataFrame:
        return join_materialized(
            marked.filter(predicate).drop("count"),
            pages,
            LIST_KEYS,
            "left",
            max_rows=num_entries,
        )

    tasks = max(
        marked.filter("count IS NULL").count() * depth // ENTRIES_PER_TASK,
        parallelism(user_lists.sparkSession),
    )
    scores = _with_partition_local_bounds(
        _compute_partial_scores(
            join_pages("count IS NULL").repartition(tasks, "user_id")
        ),
        n,
    )
    if not hot_users.isEmpty():
        hot_scores = scratch.table(
            _compute_partial_scores(join_pages("count IS NOT NULL"))
        )
        scores = scores.unionByName(
            join_materialized(
                hot_scores,
                scratch.table(_compute_score_bounds(hot_scores, n)),
                ["user_id"],
            )
        )

    is_settled = F.lit(True)
    if next_popular:
        scores = _tighten_share_bound(scores, lists, next_popular.gain)
        # An unscanned item can only tie with the bound if it is as popular as next_popular, so its id is no lower.
        beats_unscanned = f"to_beat > unread OR (to_beat = unread AND last_id < {next_popular.item_id})"
        is_settled = F.expr(f"coalesce({beats_unscanned}, false)")
    # Only lists in which an item has not appeared yet can raise its score. The tolerance covers rounding error.
    upper_bound = (
        F.col("score")
        + F.col("unread")
        - F.col("ruled_out")
        + 10.0 ** (1 - SCORE_DIGITS)
    )
    pruned = scores.filter(
        F.isnotnull("weight") | (is_settled & (upper_bound >= F.zeroifnull("to_beat")))
    )
    pruned = scratch.table(
        pruned.select(
            *USER_ITEM_KEYS, "score", "weight", "rest", is_settled.alias("is_settled")
        )
    )

    # With too many candidates, scanning deeper is cheaper than looking each one up in every list.
    candidate_counts = pruned.filter("weight IS NULL").groupBy("user_id").count()
    users_over_limit = candidate_counts.filter(
        F.col("count") > CANDIDATES_PER_DEPTH * depth
    )
    scanned = join_materialized(
        pruned, scratch.table(users_over_limit), ["user_id"], "left"
    )
    return scanned.withColumn(
        "is_settled", F.expr("is_settled AND count IS NULL")
    ).drop("count")


def _tighten_share_bound(
    scores: DataFrame, lists: DataFrame, next_share: float
) -> DataFrame:
    """Add the known gap between ``next_share`` and each item's share to ``ruled_out``, using a lookup of top items."""
    popular = lists.filter(
        ~F.col("is_personal") & (F.col("place") <= SHARE_LOOKUP_SIZE)
    ).select("item_id", "gain")
    max_share = F.coalesce("gain", F.lit(popular.agg(F.min("gain")).first()[0]))
    ruled_out = F.col("ruled_out") + F.greatest(next_share - max_share, F.lit(0))
    return (
        scores.join(F.broadcast(popular), "item_id", "left")
        .withColumn("ruled_out", ruled_out)
        .drop("gain")
    )


def _paginate_lists(heads: DataFrame, depth: int) -> DataFrame:
    """Pack the first ``depth`` entries of each list into bounded arrays, with the next entry's gain as ``rest``."""
    last_page = (depth - 1) // PAGE_ENTRIES
    is_scanned = F.col("place") <= depth
    page_ids = F.when(is_scanned, F.array(floor_div(F.col("place") - 1, PAGE_ENTRIES)))
    paged = heads.withColumn(
        "page", F.explode(page_ids.otherwise(F.expr(f"sequence(0L, {last_page}L)")))
    )
    entries = F.collect_list(F.when(is_scanned, F.struct("item_id", "gain"))).alias(
        "entries"
    )
    packed = paged.groupBy(*LIST_KEYS, "page").agg(
        entries, F.max(F.when(~is_scanned, F.col("gain"))).alias("rest")
    )
    return packed.selectExpr(
        *LIST_KEYS, "entries.item_id AS items", "entries.gain AS gains", "rest"
    )


def _compute_partial_scores(user_pages: DataFrame) -> DataFrame:
    """Aggregate pages into a partial ``score`` per user and item, and the amount ``ruled_out`` of its upper bound.

    Rows with a non-null ``weight`` and ``rest`` represent lists: the neighbour list of a viewed item, or the
    popularity list if ``item_id`` is null.
    """
    source_item = F.array(F.when(F.col("is_personal"), F.col("source_id")))
    items = F.coalesce(F.concat(source_item, "items"), source_item)
    entries = user_pages.fillna(0, ["rest"]).select(
        "*", F.posexplode(items).alias("line", "item_id")
    )
    scores = entries.groupBy(*USER_ITEM_KEYS).agg(
        F.expr("sum(if(line > 0, weight * gains[line - 1], 0)) AS score"),
        F.expr("sum(if(line > 0, weight * rest, 0)) AS ruled_out"),
        *[
            F.expr(f"max(if(line = 0, {name}, NULL)) AS {name}")
            for name in ("weight", "rest")
        ],
    )
    return scores.withColumn("score", F.when(F.isnull("weight"), F.col("score")))


def _compute_score_bounds(scores: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n``-th best partial score (``to_beat``) and maximum unscanned contribution (``unread``)."""
    unscanned_bound = F.round(F.expr("sum(weight * rest)"), SCORE_DIGITS).alias(
        "unread"
    )
    unseen = scores.filter("weight IS NULL").withColumn(
        "score", F.round("score", SCORE_DIGITS)
    )
    nth_best = top_n(unseen, n, ["user_id"], by="score").filter(F.col("row_num") == n)
    bounds = scores.groupBy("user_id").agg(unscanned_bound)
    return bounds.join(
        nth_best.selectExpr("user_id", "score AS to_beat", "item_id AS last_id"),
        "user_id",
        "left",
    )


def _with_partition_local_bounds(scores: DataFrame, n: int) -> DataFrame:
    """Add the ``_compute_score_bounds`` columns to scores already partitioned by user, without a shuffle."""
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("rounded"), "item_id")
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds = {
        "unread": F.round(F.expr("sum(weight * rest)").over(user_window), SCORE_DIGITS),
        "to_beat": F.nth_value("rounded", n).over(user_window),
        "last_id": F.nth_value("item_id", n).over(user_window),
    }
    return (
        scores.withColumn("rounded", F.round("score", SCORE_DIGITS))
        .withColumns(bounds)
        .drop("rounded")
    )
