"""Count the late events each window would drop if the watermark advanced after every message.

Spark advances its watermark between micro-batches, so the events it drops depend on batch boundaries.
These counts depend only on arrival order, which makes them suitable for choosing a watermark delay.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.times import to_instant, to_wall_clock
from tripflow.operators.frames import cached, create_literal_df
from tripflow.operators.lookups import broadcast_if_small
from tripflow.operators.ranking import percentage
from tripflow.operators.running import reverse_cumulative_min
from tripflow.sinks import loads
from tripflow.sinks.tables import Table
from tripflow.streaming.jobs import PICKUP_COUNT_KEY
from tripflow.streaming.logs import MessageLog
from tripflow.streaming.messages import decode_messages
from tripflow.streaming.runs import StreamRun
from tripflow.workspace import materialize, scratch_space

_PROGRESS = "tripflow.watermark_progress"
_COUNTS = ("num_trips", "dropped_trips")
_STORED_COLUMNS = {
    "window_start": "timestamp_ntz",
    "pulocationid": "bigint",
    "num_trips": "bigint",
    "dropped_trips": "bigint",
    "batch_id": "bigint",
}


@dataclass(frozen=True)
class _WatermarkProgress:
    """The last committed batch ID and the highest window index closed as of that batch."""

    batch_id: int = -1
    closed_window: int | None = None


@dataclass(frozen=True)
class LatenessCounts:
    """A table of on-time and dropped pickup counts per window and location.

    The log must have ``arrived_at`` and ``message_id`` columns and deliver batches ordered by them.
    """

    table: Table
    window_seconds: int = 300
    delay_seconds: int = 5

    def consume(self, log: MessageLog, run: StreamRun) -> StreamingQuery:
        if not self.table.exists():
            self.table.replace(create_literal_df(self.table.spark, [], _STORED_COLUMNS))
        return run.start(
            log.read_stream(self.table.spark).writeStream.foreachBatch(self.apply_batch)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the counts. The watermark is stored as a table property, so it survives restarts."""
        self.table.recover()
        progress = _WatermarkProgress(
            **json.loads(self.table.properties().get(_PROGRESS, "{}"))
        )
        if batch_id <= progress.batch_id:
            return
        with scratch_space(self.table.spark) as scratch, cached(
            self._events(messages)
        ) as events:
            closing_arrivals = scratch.store(_find_window_closing_arrivals(events))
            self._accumulate(
                scratch.store(
                    self._count(events, closing_arrivals, progress.closed_window)
                ),
                batch_id,
            )
            last_closed_window = F.greatest(
                F.max("window"), F.lit(progress.closed_window)
            )
            progress = _WatermarkProgress(
                batch_id,
                closing_arrivals.filter("closed_by IS NOT NULL")
                .agg(last_closed_window)
                .first()[0],
            )
        self.table.set_properties({_PROGRESS: json.dumps(asdict(progress))})

    def _events(self, messages: DataFrame) -> DataFrame:
        """Return each message's arrival, its window index and the index of the last window it closes."""
        return _extract_arrivals(messages).select(
            "pulocationid",
            "arrival",
            F.floor(F.col("second") / self.window_seconds).alias("window"),
            (
                F.floor((F.col("second") - self.delay_seconds) / self.window_seconds)
                - 1
            ).alias("closes"),
        )

    def _count(
        self,
        events: DataFrame,
        closing_arrivals: DataFrame,
        last_closed_window: int | None,
    ) -> DataFrame:
        is_late = (F.col("closed_by") < F.col("arrival")) | (
            F.col("window") <= F.lit(last_closed_window)
        )
        window_start = to_wall_clock(
            F.timestamp_seconds(F.col("window") * self.window_seconds)
        )
        return (
            events.filter("pulocationid IS NOT NULL")
            .join(broadcast_if_small(closing_arrivals), "window")
            .groupBy("window", "pulocationid")
            .agg(
                (F.count("*") - F.count_if(is_late)).alias("num_trips"),
                F.count_if(is_late).alias("dropped_trips"),
            )
            .select(window_start.alias("window_start"), "pulocationid", *_COUNTS)
        )

    def _accumulate(self, counts: DataFrame, batch_id: int) -> None:
        """Increment the stored counts, skipping rows that an interrupted run already updated for this batch."""
        existing = self.table.read(self.table.layout.partitions_of(counts))
        totals = (
            counts.alias("new")
            .join(existing.alias("old"), list(PICKUP_COUNT_KEY), "left")
            .filter(f"old.batch_id IS DISTINCT FROM {batch_id}")
            .selectExpr(
                *PICKUP_COUNT_KEY,
                *(f"new.{name} + zeroifnull(old.{name}) AS {name}" for name in _COUNTS),
                f"{batch_id}L AS batch_id",
            )
        )
        loads.delete_insert(self.table, totals, PICKUP_COUNT_KEY)


def count_dropped_by_delay(
    messages: DataFrame, delays_seconds: Sequence[int], window_seconds: int = 300
) -> DataFrame:
    """Return total pickups, dropped pickups and the percentage dropped per ``delay_seconds`` for a recorded log.

    A window is closed by the first message whose event time is at or after the window end plus the delay.
    These messages are found for all delays at once, after aggregating to one row per second of event time.
    """
    with scratch_space(messages.sparkSession) as scratch:
        window_end = (F.floor(F.col("second") / window_seconds) + 1) * window_seconds
        events = scratch.store(_extract_arrivals(messages)).withColumn(
            "window_end", window_end
        )
        deadlines = (
            events.select("window_end")
            .distinct()
            .withColumn("delay_seconds", F.explode(F.lit(sorted(set(delays_seconds)))))
            .withColumn("second", F.col("window_end") + F.col("delay_seconds"))
        )
        events_and_deadlines = events.unionByName(deadlines, allowMissingColumns=True)
        first_arrivals = scratch.store(
            events_and_deadlines.groupBy("second").agg(
                F.min("arrival").alias("closed_by")
            )
        )
        closing_arrivals = scratch.store(
            deadlines.join(
                reverse_cumulative_min(first_arrivals, "second", "closed_by"), "second"
            )
        )
        drop_stats = (
            events.filter("pulocationid IS NOT NULL")
            .join(broadcast_if_small(closing_arrivals), "window_end")
            .groupBy("delay_seconds")
            .agg(
                F.count("*").alias("pickups"),
                F.expr("count_if(closed_by < arrival) AS dropped_pickups"),
            )
            .withColumn(
                "percentage", percentage(F.col("dropped_pickups"), F.col("pickups"))
            )
        )
        return materialize(drop_stats, "delay_losses")


def _extract_arrivals(messages: DataFrame) -> DataFrame:
    """Return the epoch ``second`` and a sortable ``arrival`` key for each message that has an event time."""
    return (
        decode_messages(messages, ["event_time", "pulocationid"])
        .filter("event_time IS NOT NULL")
        .select(
            "pulocationid",
            F.struct("arrived_at", "message_id").alias("arrival"),
            F.unix_seconds(to_instant(F.col("event_time"))).alias("second"),
        )
    )


def _find_window_closing_arrivals(events: DataFrame) -> DataFrame:
    """For each window, return the first arrival that closes it or a later window, or null if it is still open.

    A message is late if and only if it arrives after that point. This avoids sorting all messages by
    arrival: only one row per window is sorted.
    """
    candidates = events.selectExpr(
        "stack(2, closes, arrival, window, NULL) AS (window, closed_by)"
    )
    first_arrivals = candidates.groupBy("window").agg(
        F.min("closed_by").alias("closed_by")
    )
    return reverse_cumulative_min(first_arrivals, "window", "closed_by")
