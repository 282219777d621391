"""Rank trending items from clickstream data in Spark batch and streaming jobs."""

from trendrank.spec import RankingSpec

__all__ = ["RankingSpec"]
