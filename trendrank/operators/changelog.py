"""Changelogs: a table's history as row additions (``is_add``) and retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two duplicate-free snapshots: retract rows only in ``before`` and add rows only in ``after``."""
    combined = as_additions(after).unionByName(
        before.select(F.lit(False).alias("is_add"), *after.columns)
    )
    changed = _compute_net_counts(combined).filter(F.col("balance") != 0)
    return changed.select((F.col("balance") > 0).alias("is_add"), *after.columns)


def as_additions(df: DataFrame) -> DataFrame:
    """Return a changelog with every row of ``df`` marked as an addition."""
    return df.select(F.lit(True).alias("is_add"), "*")


def materialize_changelog(changelog: DataFrame) -> DataFrame:
    """Collapse a changelog into a snapshot of the rows added more often than retracted."""
    return _compute_net_counts(changelog).filter(F.col("balance") > 0).drop("balance")


def _compute_net_counts(changelog: DataFrame) -> DataFrame:
    columns = [name for name in changelog.columns if name != "is_add"]
    return changelog.groupBy(*columns).agg(
        F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("balance")
    )
