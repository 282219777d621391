"""Queries for item metrics, audiences and navigation between items."""

from pyspark.sql import DataFrame, SparkSession

from trendrank.analytics import audience, browsing, dynamics
from trendrank.jobs.ring_review import publish_rings
from trendrank.sources.tables import read_actions, read_table
from trendrank.storage import create_scratch_dir


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an item's views spiked relative to the preceding 24 hours."""
    return dynamics.detect_spikes(read_actions(spark, data_dir))


def item_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's peak one-hour window, at five-minute resolution, and its total views."""
    return dynamics.find_peak_windows(read_actions(spark, data_dir))


def trailing_hour_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every view with its item's exact trailing one-hour count, as shown on a 'viewed N times' badge."""
    return dynamics.compute_trailing_counts(read_actions(spark, data_dir))


def window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each window's views, distinct items, distinct viewers and top-five share of views."""
    return audience.summarize_traffic(read_actions(spark, data_dir))


def view_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct viewers per day, category and item, with subtotals."""
    return audience.rollup(read_actions(spark, data_dir))


def trending_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers of each top-five item who added it to their cart or bought it within a day."""
    return audience.compute_funnel(read_actions(spark, data_dir))


def viewed_with_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most co-viewed items for each item in the daily top five."""
    return audience.find_co_viewed_items(read_actions(spark, data_dir))


def item_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank over browsing transitions."""
    return browsing.compute_item_pagerank(read_actions(spark, data_dir))


def browsed_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of close substitutes: items that shoppers frequently switch between."""
    return browsing.find_substitute_groups(read_actions(spark, data_dir))


def find_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that view the same items in the same hours, across shop and referral actions."""
    actions = read_actions(spark, data_dir).union(
        read_table(spark, data_dir, "referral_actions")
    )
    return publish_rings(actions, create_scratch_dir(spark, "rings"))
