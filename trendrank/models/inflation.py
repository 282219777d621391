"""Detect ranking positions that appear to be inflated by fake views.

Three fraud patterns are covered: repeated reloads by one account, floods of signed-out requests, and throwaway accounts
(no purchases and active for under a day, regardless of what else they view). All three also occur in legitimate
traffic, so a baseline for each is estimated from the data. An item's views above the baseline in a window count as
excess, and the rest are its plausible views.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.time import DAY_S
from trendrank.operators.joins import join_lookup
from trendrank.operators.ranking import top_n_of_spans
from trendrank.operators.windows import SPAN_COLUMNS, sum_overlapping_spans, count_spans
from trendrank.spec import BUY, DEFAULT_SPEC, RankingSpec
from trendrank.storage import materialize

REPEAT_QUANTILE = 0.995
OUTLIER_DEVIATIONS = 4


@dataclass(frozen=True)
class AudienceBaseline:
    """The cap on legitimate views per user, item and window, and an item's typical shares of suspicious views."""

    repeat_limit: int
    signed_out_share: float
    throwaway_share: float


def build_viewer_spans(
    actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count views per item and user as window spans. ``is_throwaway`` flags short-lived accounts with no purchases."""
    is_throwaway = (F.max("ts_s") - F.min("ts_s") < DAY_S) & (
        F.count_if(F.col("behavior") == BUY) == 0
    )
    users = (
        actions.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(is_throwaway.alias("is_throwaway"))
    )
    spans = count_spans(actions, spec, ["item_id", "user_id"])
    return join_lookup(spans, users.filter("is_throwaway"), ["user_id"], "left").fillna(
        False
    )


def fit_audience_baseline(viewer_spans: DataFrame) -> AudienceBaseline:
    """Fit on ``build_viewer_spans`` output, counting each viewer and item once so fake volume cannot skew the baseline."""
    peak_views = viewer_spans.groupBy("item_id", "user_id", "is_throwaway").agg(
        F.max("cnt").alias("peak")
    )
    signed_in_peak = F.when(F.col("user_id").isNotNull(), F.col("peak"))
    (repeat_limit,) = peak_views.agg(
        F.percentile_approx(signed_in_peak, REPEAT_QUANTILE)
    ).first()

    def compute_share(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("peak")).otherwise(0)) / F.sum("peak")

    item_shares = peak_views.groupBy("item_id").agg(
        compute_share(F.col("user_id").isNull()).alias("signed_out"),
        compute_share(F.col("is_throwaway")).alias("throwaway"),
    )
    signed_out_share, throwaway_share = item_shares.agg(
        F.avg("signed_out"), F.avg("throwaway")
    ).first()
    return AudienceBaseline(
        repeat_limit or 1, signed_out_share or 0.0, throwaway_share or 0.0
    )


def audit_ranking(
    actions: DataFrame,
    spec: RankingSpec = DEFAULT_SPEC,
    min_excess: int = 10,
    min_excess_share: float = 0.5,
) -> DataFrame:
    """Return each ranking entry with its viewer count, plausible view count and inflation flag.

    ``fair_row_num`` is the item's rank by plausible views, or null if outside the top N. ``is_inflated`` is true if
    excess views reach both ``min_excess`` and ``min_excess_share`` of all views; ``reason`` then names the main source.
    """
    viewer_spans = materialize(build_viewer_spans(actions, spec))
    baseline = fit_audience_baseline(viewer_spans)
    cnt = F.col("cnt")
    is_signed_in = F.col("user_id").isNotNull()
    capped_cnt = F.least(cnt, F.lit(baseline.repeat_limit))
    audience_counts = viewer_spans.groupBy("item_id", *SPAN_COLUMNS).agg(
        F.sum(cnt).alias("cnt"),
        F.count("user_id").alias("viewers"),
        F.sum(F.when(is_signed_in, cnt - capped_cnt).otherwise(0)).alias("reloads"),
        F.sum(F.when(is_signed_in, 0).otherwise(cnt)).alias("signed_out"),
        F.sum(F.when(F.col("is_throwaway"), capped_cnt).otherwise(0)).alias(
            "throwaway"
        ),
    )

    trusted_cnt = cnt - F.col("reloads") - F.col("signed_out") - F.col("throwaway")
    trusted_share = max(1 - baseline.signed_out_share - baseline.throwaway_share, 1e-9)

    def compute_excess(count_col: str, baseline_share: float) -> Column:
        expected = (trusted_cnt + 1) * (baseline_share / trusted_share)
        threshold = (
            F.ceil(expected + OUTLIER_DEVIATIONS * F.sqrt(expected))
            + baseline.repeat_limit
        )
        return F.greatest(F.col(count_col) - threshold, F.lit(0))

    excess_cols = {
        "reloads": F.col("reloads"),
        "signed_out_flood": compute_excess("signed_out", baseline.signed_out_share),
        "throwaway_accounts": compute_excess("throwaway", baseline.throwaway_share),
    }
    excess_cnt = sum(F.col(reason) for reason in excess_cols)
    spans = (
        sum_overlapping_spans(audience_counts, ["item_id"], spec.slide_ms)
        .withColumns(excess_cols)
        .drop("signed_out", "throwaway")
    )
    spans = materialize(spans.withColumn("plausible_cnt", cnt - excess_cnt))

    adjusted_ranking = top_n_of_spans(
        spans, spec.top_n, spec.slide_ms, by="plausible_cnt"
    )
    adjusted_ranking = adjusted_ranking.select(
        "item_id", "window_end_ms", F.col("row_num").alias("fair_row_num")
    )
    is_inflated = (excess_cnt >= min_excess) & (excess_cnt >= min_excess_share * cnt)
    top_reason = F.greatest(
        *[
            F.struct(F.col(reason).alias("views"), F.lit(reason).alias("kind"))
            for reason in excess_cols
        ]
    )
    ranking = top_n_of_spans(spans, spec.top_n, spec.slide_ms).join(
        adjusted_ranking, ["item_id", "window_end_ms"], "left"
    )
    return ranking.select(
        *[
            "item_id",
            "window_end_ms",
            "row_num",
            "cnt",
            "viewers",
            "plausible_cnt",
            "fair_row_num",
        ],
        is_inflated.alias("is_inflated"),
        F.when(is_inflated, top_reason["kind"]).alias("reason"),
    )
