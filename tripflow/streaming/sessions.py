"""Sessionization without state expiry: each micro-batch is merged into the target table, which holds the state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import time_literal, to_wall_clock_seconds
from tripflow.streaming.messages import decode_messages
from tripflow.streaming.targets import KeyedTarget
from tripflow.streaming.windows import SESSION_GAP, session_id
from tripflow.workspace import scratch_space

SESSION_KEY = ("session_id", "pulocationid")
SESSION_COLUMNS = {
    "session_id": "string",
    "pulocationid": "bigint",
    "trip_count": "bigint",
    "session_start": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "last_batch": "string",
}


def merge_sessions(
    messages: DataFrame,
    batch_name: str,
    target: KeyedTarget,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Upsert the sessions that the messages start or extend, and delete only those merged into another session.

    Each session records the last ``batch_name`` that updated it, so replaying a batch is idempotent.
    """
    new_spans = _aggregate_spans(messages, gap)
    if not target.exists():
        target.upsert(
            _aggregate_sessions(_with_session_start(new_spans, gap), batch_name),
            SESSION_KEY,
        )
        return
    with scratch_space(messages.sparkSession) as scratch:
        new_spans = scratch.store(new_spans)
        min_event_time, max_event_time = new_spans.agg(
            F.min("session_start"), F.max("last_pickup")
        ).first()
        if min_event_time is None:
            return
        candidate_sessions = target.read().filter(
            (F.col("last_pickup") >= time_literal(min_event_time) - F.lit(gap))
            & (F.col("session_start") <= time_literal(max_event_time) + F.lit(gap))
        )
        spans = candidate_sessions.select(*SESSION_COLUMNS).unionByName(
            new_spans, allowMissingColumns=True
        )
        session_window = Window.partitionBy("pulocationid", "first_pickup")
        is_stored = F.col("session_id").isNotNull()
        is_batch_applied = F.bool_or(F.col("last_batch").eqNullSafe(batch_name)).over(
            session_window
        )
        flagged_spans = _with_session_start(spans, gap).withColumn(
            "changes", F.bool_or(~is_stored).over(session_window) & ~is_batch_applied
        )
        changed_spans = scratch.store(flagged_spans.filter("changes"))
        obsolete_sessions = changed_spans.filter(
            is_stored & (F.col("session_start") > F.col("first_pickup"))
        )
        target.upsert(
            _aggregate_sessions(changed_spans, batch_name),
            SESSION_KEY,
            obsolete=obsolete_sessions.select(*SESSION_COLUMNS),
        )


def _aggregate_spans(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate pickups by location and ``gap``-sized time bucket. The pickups in each group share a session.

    Map-side partial aggregation limits skew: even the busiest location yields under 9,000 rows per month.
    """
    time_bucket = F.floor(
        to_wall_clock_seconds(F.col("event_time")) / gap.total_seconds()
    ).alias("stretch")
    return (
        decode_messages(messages, ["event_time", "pulocationid"])
        .filter("event_time IS NOT NULL AND pulocationid IS NOT NULL")
        .groupBy("pulocationid", time_bucket)
        .agg(
            F.count("*").alias("trip_count"),
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_pickup"),
        )
        .drop("stretch")
    )


def _with_session_start(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``first_pickup``, the start time of the session that each span of pickups belongs to."""
    location_window = Window.partitionBy("pulocationid").orderBy("session_start")
    previous_end = F.max("last_pickup").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    new_session_start = F.when(
        previous_end.isNull() | (F.col("session_start") > previous_end),
        F.col("session_start"),
    )
    return spans.withColumn("first_pickup", new_session_start).withColumn(
        "first_pickup", F.max("first_pickup").over(location_window)
    )


def _aggregate_sessions(spans: DataFrame, batch_name: str) -> DataFrame:
    return (
        spans.groupBy("pulocationid", F.col("first_pickup").alias("session_start"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.max("last_pickup").alias("last_pickup"),
        )
        .withColumns(
            {
                "session_id": session_id(F.col("session_start")),
                "last_batch": F.lit(batch_name),
            }
        )
        .select(*SESSION_COLUMNS)
    )
