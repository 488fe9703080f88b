"""Count the late-arriving trips that incremental fact loads would miss, to help choose a lookback window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.lookups import broadcast_if_small
from tripflow.schemas import METERED_SERVICES
from tripflow.sources.raw_tables import RawTables
from tripflow.workspace import materialize

_RAW_TRIP_KEY = ("pickup_datetime", "vendorid", "pulocationid", "service")


def count_missed_trips_by_lookback(
    raw: RawTables, lookback_days: Sequence[int]
) -> DataFrame:
    """Count total ``trips`` and ``missed_trips`` per ``lookback_days``, assuming one load after each month's files.

    The watermark (the fact table's latest pickup) never decreases and is independent of the lookback.
    A trip is therefore either loaded with the first file that contains it, or never loaded.
    """
    raw_trips = raw.combined(METERED_SERVICES, *_RAW_TRIP_KEY, "file_month").filter(
        "vendorid IS NOT NULL"
    )
    first_arrivals = raw_trips.groupBy(*_RAW_TRIP_KEY).agg(
        F.min("file_month").alias("file_month")
    )
    is_loaded = F.expr(
        "latest_stored IS NULL OR pickup_datetime > latest_stored - make_dt_interval(lookback_days)"
    )
    return (
        first_arrivals.join(
            broadcast_if_small(_get_monthly_watermarks(raw_trips)), "file_month"
        )
        .withColumn("lookback_days", F.explode(F.lit(sorted(set(lookback_days)))))
        .groupBy("lookback_days")
        .agg(
            F.count("*").alias("trips"),
            (F.count("*") - F.count_if(is_loaded)).alias("missed_trips"),
        )
    )


def _get_monthly_watermarks(raw_trips: DataFrame) -> DataFrame:
    """Return the latest pickup in all earlier files for each file month. The window sorts only one row per month."""
    prior_months_window = Window.orderBy("file_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    monthly_max_pickups = raw_trips.groupBy("file_month").agg(
        F.max("pickup_datetime").alias("latest")
    )
    watermark = F.max("latest").over(prior_months_window).alias("latest_stored")
    return materialize(
        monthly_max_pickups.select("file_month", watermark), "latest_pickups"
    )
