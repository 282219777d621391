"""Queries for ranking variants, rank changes over time and ranking quality."""

from pyspark.sql import DataFrame, SparkSession

from trendrank.analytics import dynamics, rankings
from trendrank.jobs.boards import publish_boards
from trendrank.operators.ranking import top_items
from trendrank.sinks.output import publish_table
from trendrank.sources.json_events import parse_actions
from trendrank.sources.tables import read_actions, read_table
from trendrank.spec import RankingSpec
from trendrank.storage import create_scratch_dir

SHOP_TIME_ZONE = "Europe/Berlin"


def trending_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rankings for each valid board in ``board_settings``, using its own key, behavior, windows and top N."""
    settings = read_table(spark, data_dir, "board_settings")
    return publish_boards(
        read_actions(spark, data_dir), settings, create_scratch_dir(spark, "boards")
    )


def trending_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and window."""
    return rankings.top_per_category(read_actions(spark, data_dir))


def trending_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top five items by distinct viewers."""
    return rankings.top_by_viewers(read_actions(spark, data_dir))


def trending_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top five by a weighted score of views, favorites, cart additions and purchases."""
    return rankings.top_by_engagement(read_actions(spark, data_dir))


def trending_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in each window's top five ranks, including ties."""
    return rankings.top_with_ties(read_actions(spark, data_dir))


def trending_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top five excluding crawlers, which are detected by view rate and written to a side table."""
    actions = read_actions(spark, data_dir)
    crawlers = publish_table(
        rankings.find_crawlers(actions), create_scratch_dir(spark, "crawlers")
    )
    return rankings.top_excluding_users(actions, crawlers)


def trending_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top five among the items first seen within the past day."""
    return rankings.top_new_items(read_actions(spark, data_dir))


def trending_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top five over the ``view`` rows of ``events``, reading the item ID from JSON field ``k``."""
    return top_items(
        parse_actions(read_table(spark, data_dir, "events")),
        RankingSpec(behavior="view"),
    )


def daily_top_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per calendar day in the shop's time zone."""
    return rankings.top_per_day(read_actions(spark, data_dir), SHOP_TIME_ZONE)


def decayed_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every item by exponentially decayed views with a six-hour half-life, for sorting full listings."""
    return rankings.compute_decayed_scores(read_actions(spark, data_dir))


def fastest_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top five items by hour-over-hour growth in views."""
    return rankings.top_by_growth(read_actions(spark, data_dir))


def ranking_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add and retract rows between hourly refreshes of all rankings, including late-data corrections."""
    return dynamics.build_refresh_changelog(read_actions(spark, data_dir))


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that entered, exited or changed rank between consecutive rankings."""
    return dynamics.compute_rank_changes(top_items(read_actions(spark, data_dir)))


def top_five_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top five."""
    return dynamics.find_ranking_streaks(top_items(read_actions(spark, data_dir)))


def ranking_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of views that each ranking's top five items receive in the five minutes it is displayed."""
    return dynamics.backtest_hit_rates(read_actions(spark, data_dir))
