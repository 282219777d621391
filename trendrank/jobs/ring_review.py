"""Publish suspected fraud rings for manual review."""

from pyspark.sql import DataFrame

from trendrank.analytics.rings import find_rings
from trendrank.sinks.output import publish_table


def publish_rings(
    actions: DataFrame, output: str, min_marks: int = 5, min_percent: int = 70
) -> DataFrame:
    """Find groups of accounts that view the same items in the same hours, and the item that each group promotes.

    Writes one row per ring to ``output/rings`` and one per account to ``output/accounts``. Returns the accounts table.
    """
    accounts = publish_table(
        find_rings(actions, min_marks, min_percent), f"{output}/accounts"
    )
    publish_table(
        accounts.filter("user_id = ring_id").drop("user_id", "mark_count"),
        f"{output}/rings",
    )
    return accounts
