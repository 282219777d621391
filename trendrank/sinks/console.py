"""Console output. Rows are fetched to the driver one partition at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame) -> None:
    """Print each row as comma-separated values, prefixed with ``label> `` if it has a ``label``."""
    value_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in df.columns
        if name != "label"
    ]
    label_cols = [F.col("label")] if "label" in df.columns else []
    for (line,) in df.select(
        F.concat_ws("> ", *label_cols, F.concat_ws(",", *value_cols))
    ).toLocalIterator():
        print(line)


def print_reports(reports: DataFrame) -> None:
    """Print text reports in window order, with a blank line after each."""
    print_rows(reports.orderBy("window_end_ms").select("report"))


def print_changes(changelog: DataFrame) -> None:
    """Print a batch of ranking changes in window order, retractions first."""
    print_rows(changelog.orderBy("window_end_ms", "is_add", "row_num"))
