"""Quarantine for invalid lines and messages, so that they can be fixed at the source."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendrank.operators.events import EVENT_FIELDS, select_invalid_lines, parse_lines
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.output import publish_table
from trendrank.sources.lines import compute_line_offsets, with_line_numbers

QUARANTINE_SCHEMA = (
    "source STRING, file_name STRING, line_no BIGINT, topic STRING, partition_no BIGINT, msg_offset BIGINT, "
    "msg_value BINARY, line_text STRING, reason STRING"
)


class InvalidInputError(ValueError):
    """Raised in strict mode when a line or message cannot be parsed."""


def select_quarantine_rows(lines: DataFrame) -> DataFrame:
    """Return invalid file lines or decoded messages in the quarantine schema. Columns the source lacks are null."""
    return _with_source(select_invalid_lines(lines)).to(
        StructType.fromDDL(QUARANTINE_SCHEMA)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate lines in one pass: valid rows get the five event fields, invalid rows a ``reject`` quarantine struct."""
    parsed_df = _with_source(parse_lines(lines))
    is_valid = F.col("reason").isNull()
    reject_cols = [
        (
            F.col(field.name)
            if field.name in parsed_df.columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in StructType.fromDDL(QUARANTINE_SCHEMA)
    ]
    return parsed_df.select(
        *lines.drop("line_text", "msg_value").columns,
        *(F.when(is_valid, F.col(name)).alias(name) for name in EVENT_FIELDS),
        F.when(~is_valid, F.struct(*reject_cols)).alias("reject"),
    )


def extract_rejects(validated_df: DataFrame) -> DataFrame:
    """Extract quarantine rows from ``validate_lines`` output, including any ``line_no`` added after validation."""
    if "line_no" in validated_df.columns:
        validated_df = validated_df.withColumn(
            "reject", F.col("reject").withField("line_no", F.col("line_no"))
        )
    return validated_df.filter("reject IS NOT NULL").select("reject.*")


def extract_numbered_rejects(validated_df: DataFrame) -> DataFrame:
    """Extract quarantine rows from ``validate_lines`` output and compute their line numbers.

    The input must be stored or cached, cover whole files, and have ``split`` and ``row_id`` columns.
    """
    return extract_rejects(
        with_line_numbers(
            validated_df.filter("reject IS NOT NULL"),
            compute_line_offsets(validated_df),
        )
    )


def publish_quarantine(
    rejected_df: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Publish a batch job's quarantine rows. In strict mode, raise after publishing if there are any."""
    published_df = publish_table(rejected_df, quarantine_path)
    if strict:
        fail_on_rejects(published_df)
    return published_df


def quarantine_log(spark: SparkSession, quarantine_path: str) -> BatchLog:
    """Return the quarantine table of a streaming job."""
    return BatchLog(spark, quarantine_path, QUARANTINE_SCHEMA)


def make_quarantine_handler(
    spark: SparkSession, quarantine_path: str, strict: bool = False
) -> Callable[[DataFrame, int], None]:
    """Return a micro-batch handler that quarantines rejected rows, or raises on them in strict mode."""
    batch_log = quarantine_log(spark, quarantine_path)

    def handle_rejects(rejected_df: DataFrame, batch_id: int) -> None:
        if strict:
            fail_on_rejects(rejected_df)
        batch_log.append(rejected_df.hint("rebalance"), batch_id)

    return handle_rejects


def fail_on_rejects(rejected_df: DataFrame) -> None:
    """Raise ``InvalidInputError`` with the location and reason of one quarantine row, if any exist."""
    row = rejected_df.first()
    if row is None:
        return
    location = (
        row.file_name
        if row.source == "file"
        else f"{row.topic}/{row.partition_no} at offset {row.msg_offset}"
    )
    line_suffix = f" at line {row.line_no}" if row.line_no else ""
    raise InvalidInputError(
        f"{row.reason} in {location}{line_suffix}: {row.line_text!r}"
    )


def _with_source(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "source", F.lit("topic" if "topic" in lines.columns else "file")
    )
