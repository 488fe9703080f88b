"""Start streaming queries in backlog (``availableNow``) or live (``processingTime``) mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.session import session_settings

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. A new run resumes from the offsets and state in ``checkpoint``.

    By default a job processes the backlog without a watermark, so no message is late, and then stops. A
    ``live`` job keeps running, commits a micro-batch every ``interval`` and closes windows with a watermark
    ``watermark_delay`` behind the latest event time. ``close_windows`` applies the watermark to a backlog
    job too, which bounds the state of a recurring job. A checkpoint must always be used with the same
    target, and cannot switch between closing windows and keeping them open.

    Aggregates are kept in ``state_partitions`` state stores, one per core by default. Each store writes
    files on every micro-batch, so the thousands of shuffle partitions that suit batch jobs would severely
    slow a stream. The partition count is fixed by the first run that uses a checkpoint.
    """

    checkpoint: str
    live: bool = False
    watermark_delay: str = "5 seconds"
    interval: str = "10 seconds"
    state_partitions: int | None = None
    close_windows: bool = False

    @property
    def watermark(self) -> str | None:
        return self.watermark_delay if self.live or self.close_windows else None

    def start(
        self, writer: DataStreamWriter, table: str | None = None
    ) -> StreamingQuery:
        """Start and return the query. In backlog mode, block until it finishes."""
        writer = self._configured(writer)
        return self._finished_unless_live(
            writer.toTable(table) if table else writer.start()
        )

    def start_aggregation(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a query like :meth:`start`, with settings for stateful aggregation."""
        default_partitions = max(
            spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        num_partitions = self.state_partitions or min(
            default_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS))
        )
        settings = {
            _SHUFFLE_PARTITIONS: str(num_partitions),
            # Merge sessions within each partition before the shuffle to reduce skew from the busiest location.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        with session_settings(spark, settings):
            query = self._configured(writer).start()
        return self._finished_unless_live(query)

    def _configured(self, writer: DataStreamWriter) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval} if self.live else {"availableNow": True}
        )
        return writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)

    def _finished_unless_live(self, query: StreamingQuery) -> StreamingQuery:
        if not self.live:
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return query
