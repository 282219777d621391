"""Read and write log files as rows of ``file_name`` and ``line_text``.

A log file is either a plain text file or, when written in parallel, a ``file_name=<name>`` folder of part files.
Names that are not path-safe are replaced by their digest, and the originals are stored in an adjacent lookup table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.operators.joins import broadcast_if_small
from trendrank.sources.tables import folder_stream_reader
from trendrank.storage import Folder

PARTS_FOLDER_PREFIX = "file_name="
PART_LINE_BITS = 18
BYTE_ORDER_MARK = "\ufeff"

SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"
DIGEST_MARKER = "-"
NAMES_TABLE = "_file_names/data"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from a single log file or from all log files under a folder."""
    return _with_file_name(
        spark.read.text(str(folder), recursiveFileLookup=True), folder
    )


def read_lines_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but add each line's input ``split`` and a ``row_id`` that increases within the split."""
    text_df = spark.read.text(str(folder), recursiveFileLookup=True)
    return with_row_ids(_with_file_name(text_df, folder, _input_split()))


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``row_id``. The lines must have a ``split`` and still be in read order."""
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def compute_line_offsets(lines: DataFrame) -> DataFrame:
    """Compute the per-split offset that converts row IDs to line numbers.

    ``lines`` must be a materialized table of all lines, with ``split`` and ``row_id`` columns.
    """
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    return line_offsets_from_splits(splits)


def line_offsets_from_splits(splits: DataFrame) -> DataFrame:
    """Compute line offsets from the ``file_name``, ``size`` (line count) and ``last_id`` of every ``split``."""
    file_window = Window.partitionBy("file_name")
    part_no = F.regexp_extract(
        "split.file_path", "/part=(-?[0-9]+)/[^/]*$", 1
    ).try_cast("bigint")
    offset = F.sum("size").over(file_window.orderBy(part_no, "split")) - F.col(
        "last_id"
    )
    return splits.select(
        "split", offset.alias("shift"), F.sum("size").over(file_window).alias("length")
    )


def with_line_numbers(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` and ``is_last`` to any subset of the lines that ``offsets`` was computed from."""
    line_no = F.col("row_id") + F.col("shift")
    return lines.join(offsets, "split").select(
        *lines.drop("split", "row_id").columns,
        line_no.alias("line_no"),
        (line_no == F.col("length")).alias("is_last"),
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    with_split: bool = False,
) -> DataFrame:
    """Stream lines from log files as they arrive under a folder, reading each file once, oldest first.

    Micro-batches contain whole files, so ``with_row_ids`` can be applied to a batch when ``with_split`` is set.
    """
    text_df = folder_stream_reader(spark, max_files).text(str(folder))
    return _with_file_name(text_df, folder, *([_input_split()] if with_split else []))


def write_lines(lines: DataFrame, folder: str) -> str:
    """Write a table of lines as log files in a new folder, splitting long files into parts, and return the folder."""
    is_safe = F.col("file_name").rlike(SAFE_NAME_PATTERN)
    digest = F.concat(F.lit(DIGEST_MARKER), F.sha2("file_name", 256))
    parts_df = lines.withColumn("part", F.shiftright("line_no", PART_LINE_BITS))
    parts_df = parts_df.withColumn(
        "file_name", F.when(is_safe, F.col("file_name")).otherwise(digest)
    )
    is_first = (
        F.row_number().over(Window.partitionBy("file_name", "part").orderBy("line_no"))
        == 1
    )
    text_df = parts_df.select(
        "file_name", "part", escape_leading_bom(F.col("line_text"), is_first)
    )
    text_df.write.partitionBy("file_name", "part").text(folder)
    if Folder(lines.sparkSession, folder).holds(
        f"{PARTS_FOLDER_PREFIX}{DIGEST_MARKER}*"
    ):
        unsafe_names = lines.filter(~is_safe).select("file_name").distinct()
        unsafe_names.select(digest, "file_name").toDF(
            "file_name", "real_name"
        ).write.parquet(f"{folder}/{NAMES_TABLE}")
    return folder


def escape_leading_bom(line_text: Column, is_first_in_file: Column) -> Column:
    """Double a byte order mark at the start of a file so that it survives a round trip, since readers strip one."""
    needs_escape = is_first_in_file & line_text.startswith(BYTE_ORDER_MARK)
    return (
        F.when(needs_escape, F.concat(F.lit(BYTE_ORDER_MARK), line_text))
        .otherwise(line_text)
        .alias("line_text")
    )


def _input_split() -> Column:
    return F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")


def _with_file_name(
    text_df: DataFrame, root_path: str, *extra_cols: Column
) -> DataFrame:
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -3), "/", 1
    )
    partition_value = F.substr(folder, F.lit(len(PARTS_FOLDER_PREFIX) + 1))
    name = F.when(folder.startswith(PARTS_FOLDER_PREFIX), partition_value).otherwise(
        _decode_file_name(F.col("_metadata.file_name"))
    )
    lines = text_df.select(
        name.alias("file_name"), F.col("value").alias("line_text"), *extra_cols
    )

    lookup_dir = Folder(text_df.sparkSession, root_path) / NAMES_TABLE
    if not lookup_dir.exists():
        return lines
    lookup_df = text_df.sparkSession.read.parquet(lookup_dir.path)
    joined_df = lines.join(
        broadcast_if_small(lookup_df, lookup_df.count()), "file_name", "left"
    )
    return joined_df.withColumn("file_name", F.coalesce("real_name", "file_name")).drop(
        "real_name"
    )


def _decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name, preserving literal plus signs."""
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
