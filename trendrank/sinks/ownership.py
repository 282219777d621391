"""Ownership checks that restrict a table's writes to a single streaming query."""

from trendrank.storage import Folder

OWNER_FILE = "_stream.json"
QUERY_ID_PROPERTY = "sql.streaming.queryId"


def claim_for_stream(table_dir: Folder) -> None:
    """Within a micro-batch, refuse a table that a stream with another checkpoint has written.

    A new checkpoint numbers its batches from 0 again, and they would silently be taken for repeats.
    """
    query_id = table_dir.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
    if query_id is not None:
        claim_table(table_dir, query_id)


def claim_table(table_dir: Folder, query_id: str) -> None:
    """Record ``query_id`` as the table's owner, or raise ``ValueError`` if another query already owns it."""
    if (
        table_dir.settle(OWNER_FILE, lambda: {"query_id": query_id})["query_id"]
        != query_id
    ):
        raise ValueError(
            f"{table_dir.path} was written from another checkpoint; resume that one or choose a new table"
        )
