"""Streaming job definition and its execution modes."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendrank.session import configured, stream_defaults
from trendrank.sources.replay import Replay
from trendrank.storage import cached
from trendrank.streaming.event_time import EndOfInput

ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"
REPORT_INTERVAL_S = 5

BatchWriter = Callable[[DataFrame, int], None]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch of ``rows`` to ``publish``.

    After a crash, Spark retries the last batch with the same batch ID, so ``publish`` must be idempotent.

    Evaluating a batch of a ``stateful`` stream updates the state store, so the batch must be fully evaluated exactly
    once, even if ``publish`` reads it twice or not at all. Stateful batches are therefore cached and materialized
    first. Most close no window and are empty, in which case ``publish`` is skipped.
    """

    rows: DataFrame
    publish: BatchWriter
    checkpoint: str
    stateful: bool = True
    end_of_input: EndOfInput | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job without blocking. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        return self._start(self._handle, **trigger)

    def run(self, **trigger) -> None:
        """Run the job until it terminates, logging a warning whenever the watermark drops updates."""
        query = self.start(**trigger)
        last_reported_batch_id = -1
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(REPORT_INTERVAL_S)
            for progress in query.recentProgress:
                dropped_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if dropped_count and progress.batchId > last_reported_batch_id:
                    logger.warning(
                        "%d updates came after their windows had closed and were dropped",
                        dropped_count,
                    )
                    last_reported_batch_id = progress.batchId

    def catch_up(self) -> None:
        """Process all available input, then stop. Open windows remain in the checkpoint."""
        self.run(availableNow=True)

    def finish(self) -> None:
        """Process all available input, then signal end of input to flush open windows and sessions."""
        end_of_input = self._end_of_input()
        self.catch_up()
        end_of_input.declare()
        self.catch_up()

    def play(self, replay: Replay, finish: bool = False) -> None:
        """Process the remaining replay slices, one per micro-batch, then signal end of input if ``finish`` is set."""

        def handle_and_advance_replay(batch_df: DataFrame, batch_id: int) -> None:
            self._handle(batch_df, batch_id)
            replay.deliver()

        query = self._start(handle_and_advance_replay)
        try:
            # Complete any unfinished batch from a previous run first, so that no two slices share a batch.
            query.processAllAvailable()
            if replay.deliver():
                query.processAllAvailable()
            if finish:
                self._end_of_input().declare()
                query.processAllAvailable()
        finally:
            query.stop()

    def _end_of_input(self) -> EndOfInput:
        if self.end_of_input is None:
            raise ValueError(
                "this job cannot be finished; it has nothing open, or only event time closes it"
            )
        return self.end_of_input

    def _start(self, batch_handler: BatchWriter, **trigger) -> StreamingQuery:
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.option(
            "checkpointLocation", str(self.checkpoint)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with configured(spark, stream_defaults(spark)):
            return writer.foreachBatch(batch_handler).start()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams. Restore the setting, as this is batch work.
        with configured(
            batch_df.sparkSession,
            {ADAPTIVE_EXECUTION: self.rows.sparkSession.conf.get(ADAPTIVE_EXECUTION)},
        ):
            if not self.stateful:
                self.publish(batch_df, batch_id)
                return
            with cached(batch_df):
                if batch_df.count():
                    self.publish(batch_df, batch_id)
