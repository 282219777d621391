"""Event-time helpers for streams: watermarks and end-of-input signaling."""

from pyspark.sql import DataFrame, SparkSession

from trendrank.operators.events import with_event_time
from trendrank.spec import MAX_TS_S
from trendrank.storage import Folder

END_OF_TIME_S = 2 * MAX_TS_S


class EndOfInput:
    """Signals that a stream's input is complete, which Spark does not support natively.

    The signal is a marker file next to the checkpoint. It is read as a sentinel event with no item or behavior and a
    timestamp after all real events, so it closes every window without being counted. This is irreversible: the job
    treats all subsequent events as late.
    """

    MARKER = "marker.json"

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._folder = (Folder(spark, checkpoint) / "end-of-input").create()

    def follow(self, events: DataFrame) -> DataFrame:
        """Union ``events`` with a stream that emits the marker once end of input is declared."""
        marker = events.sparkSession.readStream.schema("ts_s BIGINT").json(
            self._folder.path
        )
        return events.unionByName(marker, allowMissingColumns=True)

    def is_declared(self) -> bool:
        return (self._folder / self.MARKER).exists()

    def declare(self) -> None:
        if not self.is_declared():
            self._folder.write_json(self.MARKER, {"ts_s": END_OF_TIME_S})


def with_watermark(events: DataFrame, delay_s: int = 0) -> DataFrame:
    """Add ``event_time`` with a watermark that closes a window once any event is at least ``delay_s`` past its end.

    A late event is excluded from closed windows but still counts in open ones. Spark advances the watermark
    between micro-batches, so it may accept an event that a row-by-row replay would treat as late.
    """
    return with_event_time(events).withWatermark("event_time", f"{delay_s} seconds")
