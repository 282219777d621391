"""Read and write text report files. A blank line follows each report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.text import parse_report_window_end_ms
from trendrank.sinks.output import current_path, publish_files


def write_reports(reports: DataFrame, output_path: str) -> None:
    """Publish reports as UTF-8 text files whose names and contents are in window order."""
    publish_files(
        reports.orderBy("window_end_ms").select("report"), output_path, "text"
    )


def read_reports(
    spark: SparkSession, output_path: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read published reports as ``window_end_ms`` and ``report``, parsing their timestamps in ``time_zone``."""
    text_df = spark.read.text(current_path(output_path), lineSep="\n\n")
    return text_df.select(
        parse_report_window_end_ms(F.col("value"), time_zone).alias("window_end_ms"),
        F.concat("value", F.lit("\n")).alias("report"),
    )
