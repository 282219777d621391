"""Replay historical data through a streaming job, to backfill its output or test it before deployment."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.functions.time import floor_div
from trendrank.operators.events import with_valid_ts
from trendrank.sources.lines import escape_leading_bom
from trendrank.sources.tables import folder_stream_reader
from trendrank.sources.topics import decode_messages
from trendrank.storage import Folder, create_scratch_dir

SLICE_ROWS_SETTING = "spark.trendrank.sliceRows"
SLICE_ROWS = 4_000_000
ROWS_PER_FILE = 500_000
MIN_SLICES = 2

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
ROWS_PER_PARTITION_ID = 2**33


class Replay:
    """Split a table into consecutive slices by ``order_col`` and deliver them to the ``inbox`` folder one at a time.

    Each slice contains the files for one micro-batch and is limited to roughly ``spark.trendrank.sliceRows`` rows,
    regardless of table size. For jobs whose results depend on batch boundaries, set ``span_s`` to split a timestamp
    column at multiples of that many seconds instead. Slices are written as Parquet, or as text files of ``line_text``
    if ``as_log_files`` is set.
    """

    def __init__(
        self,
        df: DataFrame,
        order_col: str,
        as_log_files: bool = False,
        span_s: int | None = None,
    ):
        spark = df.sparkSession
        work_dir = Folder(spark, create_scratch_dir(spark, "replay"))
        self._waiting = work_dir / "waiting"
        self._inbox = (work_dir / "inbox").create()
        self._schema = df.schema

        rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))
        num_slices = math.ceil(df.count() / rows_per_slice)
        files_per_slice = math.ceil(rows_per_slice / ROWS_PER_FILE)
        # Break ties by input partition so that a heavily skewed timestamp can also be split.
        partitioned_df = df.repartitionByRange(
            max(num_slices, MIN_SLICES) * files_per_slice,
            order_col,
            F.spark_partition_id(),
        )
        slice_by_size = floor_div(F.spark_partition_id(), files_per_slice)
        sliced_df = partitioned_df.withColumn(
            "slice",
            floor_div(F.unix_seconds(order_col), span_s) if span_s else slice_by_size,
        )
        if as_log_files:
            numbered_df = sliced_df.withColumn(
                "row_no", F.monotonically_increasing_id() % ROWS_PER_PARTITION_ID
            )
            line_text = escape_leading_bom(F.col("line_text"), F.col("row_no") == 0)
            sliced_df = numbered_df.sortWithinPartitions("slice", "row_no").select(
                "slice", line_text
            )
        sliced_df.write.format("text" if as_log_files else "parquet").partitionBy(
            "slice"
        ).save(self._waiting.path)
        self._slices = sorted(map(int, self._waiting.values_of("slice")))

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Replay":
        """Create a log file replay of ``lines`` in event-time order. Invalid lines have no timestamp and sort first."""
        return cls(with_valid_ts(lines), "ts_s", as_log_files=True)

    @classmethod
    def of_messages(cls, messages: DataFrame) -> "Replay":
        """Create a replay of ``messages`` in event-time order. Invalid messages have no timestamp and sort first."""
        timestamped_df = with_valid_ts(decode_messages(messages)).drop("line_text")
        return cls(timestamped_df, "ts_s")

    @property
    def inbox(self) -> str:
        return self._inbox.path

    def stream(self) -> DataFrame:
        """Stream the rows of a Parquet replay as slices are delivered."""
        return (
            folder_stream_reader(self._inbox.spark)
            .schema(self._schema)
            .parquet(self.inbox)
        )

    def deliver(self) -> bool:
        """Atomically move the next slice into the inbox. Return ``False`` if there was none left to deliver."""
        if not self._slices:
            return False
        slice_name = f"slice={self._slices.pop(0)}"
        (self._waiting / slice_name).move_to(self._inbox / slice_name)
        return True
