"""Predict each active item's view count and probability of ranking in the top N in the next hour.

Both models train on the hours before a cut-off and predict the following 24 hours. A prediction for the hour starting
at ``H`` uses only views before ``H``. An item is active if it was viewed in the preceding hour.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import DAY_S, HOUR_S, floor_to, utc_hour_of_day
from trendrank.operators.events import select_behavior
from trendrank.operators.joins import materialize_lookup
from trendrank.operators.ranking import top_n
from trendrank.storage import cached, materialize

# Just enough regularisation to keep the fit well defined with collinear features or perfectly separable classes.
L2_PENALTY = 1e-6


def build_hourly_features(actions: DataFrame, cutoff_s: int) -> DataFrame:
    """Build features for each active item as of the hour starting at ``hour_s``, with its views as ``actual_cnt``."""
    if cutoff_s % HOUR_S:
        raise ValueError(f"the cut-off must be a full hour, got {cutoff_s}")
    views = select_behavior(actions).filter(F.col("ts_s") < cutoff_s + DAY_S)
    hour_s = floor_to("ts_s", HOUR_S) + HOUR_S
    hourly_counts = views.groupBy("item_id", hour_s.alias("hour_s")).agg(
        F.count("*").alias("last_cnt"),
        F.count_if(hour_s - F.col("ts_s") <= 900).alias("quarter_cnt"),
        F.count_if(hour_s - F.col("ts_s") <= 300).alias("recent_cnt"),
        F.count_distinct("user_id").alias("viewers"),
    )
    item_window = Window.partitionBy("item_id").orderBy("hour_s")
    past_day_window = item_window.rangeBetween(-DAY_S, -HOUR_S)
    has_next_hour = F.lead("hour_s").over(item_window) == F.col("hour_s") + HOUR_S
    return materialize(
        hourly_counts.withColumns(
            {
                "day_cnt": F.coalesce(
                    F.sum("last_cnt").over(past_day_window), F.lit(0)
                ),
                "active_hours": F.count("*").over(past_day_window),
                "actual_cnt": F.when(
                    has_next_hour, F.lead("last_cnt").over(item_window)
                ).otherwise(0),
            }
        )
    )


def forecast_views(actions: DataFrame, cutoff_s: int) -> DataFrame:
    """Return ``predicted_cnt`` and ``actual_cnt`` for the 24 hours from ``cutoff_s``, using Poisson regression.

    Items viewed throughout the day follow the site's daily seasonality while others decay, so each feature has an
    interaction term with the fraction of the past day's hours in which the item was viewed. Training uses all hours
    before the cut-off. An item whose views accelerate within the hour is forecast to rise.
    """
    df = build_hourly_features(actions, cutoff_s)
    seasonality = F.lit(
        _estimate_daily_seasonality(df.filter(F.col("hour_s") <= cutoff_s))
    )
    last_share = seasonality[utc_hour_of_day(F.col("hour_s") - HOUR_S)]
    next_share = seasonality[utc_hour_of_day("hour_s")]
    df = df.withColumns(
        {"usual_cnt": F.col("day_cnt") * next_share, "swing": next_share / last_share}
    )

    log_counts = map(F.log1p, ["quarter_cnt", "recent_cnt", "viewers", "usual_cnt"])
    base_features = [F.log("last_cnt"), F.log("swing"), *log_counts]
    active_ratio = F.col("active_hours") / 24
    features = [
        *base_features,
        active_ratio,
        *(feature * active_ratio for feature in base_features),
    ]
    estimator = GeneralizedLinearRegression(
        family="poisson", regParam=L2_PENALTY, tol=1e-4
    )
    prediction = _fit(
        estimator, df.filter(F.col("hour_s") < cutoff_s), features, "actual_cnt"
    )
    return _select_predictions(
        df, cutoff_s, prediction.alias("predicted_cnt"), "actual_cnt"
    )


def predict_leaders(actions: DataFrame, cutoff_s: int, n: int = 5) -> DataFrame:
    """Return each item's logistic regression ``probability`` of being in the hourly top ``n``, and the actual label."""
    df = build_hourly_features(actions, cutoff_s)
    top_items = top_n(
        df.select("hour_s", "item_id", "last_cnt"), n, ["hour_s"], by="last_cnt"
    )
    last_hour_top = materialize_lookup(
        top_items.groupBy("hour_s").agg(
            F.collect_list("item_id").alias("led"), F.min("last_cnt").alias("entry_cnt")
        )
    )
    next_hour_top = last_hour_top.select(
        (F.col("hour_s") - HOUR_S).alias("hour_s"), F.col("led").alias("will_lead")
    )
    df = df.join(last_hour_top, "hour_s").join(next_hour_top, "hour_s", "left")
    df = df.withColumn(
        "in_next_top", F.array_contains("will_lead", F.col("item_id")).eqNullSafe(True)
    )

    features = [
        *[
            F.log1p(name)
            for name in ("last_cnt", "quarter_cnt", "viewers", "day_cnt", "entry_cnt")
        ],
        F.col("active_hours") / 24,
        F.array_contains("led", F.col("item_id")).cast("double"),
    ]
    train_df = df.filter(F.col("hour_s") < cutoff_s)
    probability = _fit(
        LogisticRegression(regParam=L2_PENALTY, maxIter=20),
        train_df,
        features,
        "in_next_top",
    )
    return _select_predictions(
        df, cutoff_s, probability.alias("probability"), "in_next_top"
    )


def _estimate_daily_seasonality(df: DataFrame) -> list[float]:
    """Estimate each UTC hour's share of daily views, using medians for robustness to outliers."""
    totals = df.groupBy("hour_s").agg(F.sum("last_cnt").alias("views"))
    median_by_hour = dict(
        totals.groupBy(utc_hour_of_day(F.col("hour_s") - HOUR_S))
        .agg(F.median("views"))
        .collect()
    )
    smoothed_counts = [median_by_hour.get(hour, 0) + 1 for hour in range(24)]
    return [count / sum(smoothed_counts) for count in smoothed_counts]


def _fit(
    estimator: GeneralizedLinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: list[Column],
    label_col: str,
) -> Column:
    """Fit a model and return its prediction as a column expression, or a constant if the labels do not vary."""
    vector = array_to_vector(F.array(*features))
    examples = train_df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    with cached(examples):
        model = estimator.fit(examples)
    weights = model.coefficients.toArray().tolist()
    score = sum(
        (weight * feature for weight, feature in zip(weights, features)),
        F.lit(model.intercept),
    )
    return (
        1 / (1 + F.exp(-score))
        if isinstance(estimator, LogisticRegression)
        else F.exp(score)
    )


def _select_predictions(
    df: DataFrame, cutoff_s: int, prediction: Column, label_col: str
) -> DataFrame:
    in_horizon = (F.col("hour_s") >= cutoff_s) & (F.col("hour_s") < cutoff_s + DAY_S)
    hour_start_ms = (F.col("hour_s") * 1000).alias("hour_start_ms")
    return df.filter(in_horizon).select(
        "item_id", hour_start_ms, "last_cnt", prediction, label_col
    )
