"""Analytical queries on raw trips, without deduplication.

The functions accept trips from any service, with timestamp columns named ``pickup_datetime`` and
``dropoff_datetime``. They aggregate by location before joining the zone lookup. Ties are broken
deterministically, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.casts import to_amount, sum_amounts
from tripflow.functions.sketches import distinct_sketch
from tripflow.functions.times import TimeWindow, date_of, month_start
from tripflow.operators.lookups import broadcast_if_small, join_lookup
from tripflow.operators.ranking import rank_top_k, percentage, top_k

UNKNOWN_BOROUGH = "Unknown"


def count_short_trips(
    trips: DataFrame, month: date, max_miles: float = 1.0
) -> DataFrame:
    """Return one row with the month's total trip count and the count of trips of at most ``max_miles``."""
    return trips.filter(TimeWindow.of_month(month).contains("pickup_datetime")).agg(
        F.count("*").alias("month_trips"),
        F.count_if(F.col("trip_distance") <= max_miles).alias("short_trips"),
    )


def find_longest_trip_day(
    trips: DataFrame, month: date, cutoff_miles: float = 100.0
) -> DataFrame:
    """Return the date and distance of the month's longest trip under ``cutoff_miles``, which excludes meter errors."""
    valid_trips = trips.filter(
        TimeWindow.of_month(month).contains("pickup_datetime")
    ).filter(F.col("trip_distance") < cutoff_miles)
    longest_trip = top_k(
        valid_trips, [F.desc("trip_distance"), F.asc("pickup_datetime")]
    )
    return longest_trip.select(
        date_of("pickup_datetime").alias("pickup_date"), "trip_distance"
    )


def find_highest_grossing_zone(
    trips: DataFrame, zones: DataFrame, day: date
) -> DataFrame:
    """Return the pickup zone name with the highest revenue (``total_sum``) on the given day."""
    revenue_by_location = (
        trips.filter(TimeWindow.of_day(day).contains("pickup_datetime"))
        .groupBy("pulocationid")
        .agg(F.sum(to_amount("total_amount")).alias("total"))
    )
    revenue_by_zone = (
        join_lookup(
            revenue_by_location,
            "pulocationid",
            zones,
            "locationid",
            {"pickup_zone": "zone"},
            "inner",
        )
        .groupBy("pickup_zone")
        .agg(sum_amounts("total").alias("total_sum"))
    )
    return top_k(
        revenue_by_zone,
        [F.desc_nulls_last("total_sum"), F.asc_nulls_last("pickup_zone")],
    )


def find_largest_tip_dropoff(
    trips: DataFrame, zones: DataFrame, pickup_zone: str, month: date
) -> DataFrame:
    """Return the dropoff zone and tip amount of the month's highest-tipped trip from ``pickup_zone``."""
    pickup_locations = broadcast_if_small(
        zones.filter(F.col("zone") == pickup_zone).select("locationid")
    )
    max_tips = (
        trips.filter(TimeWindow.of_month(month).contains("pickup_datetime"))
        .join(
            pickup_locations, F.col("pulocationid") == F.col("locationid"), "left_semi"
        )
        .groupBy("dolocationid")
        .agg(F.max(F.nanvl("tip_amount", F.lit(None))).alias("tip_amount"))
    )
    tips_with_zone = join_lookup(
        max_tips, "dolocationid", zones, "locationid", {"dropoff_zone": "zone"}, "inner"
    )
    sort_order = [F.desc_nulls_last("tip_amount"), F.asc_nulls_last("dropoff_zone")]
    return top_k(tips_with_zone.select("dropoff_zone", "tip_amount"), sort_order)


def count_daily_and_monthly_trips(trips: DataFrame) -> DataFrame:
    """Count trips per ``service`` and pickup date, adding the service's monthly total to each row."""
    month_window = Window.partitionBy("service", month_start("pickup_date"))
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("service", date_of("pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("day_trips"))
        .withColumn("month_trips", F.sum("day_trips").over(month_window))
    )


def find_least_frequent_pickup_locations(
    trips: DataFrame, zones: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` locations in the zone lookup with the fewest pickups, excluding those with none."""
    counts = trips.groupBy(F.col("pulocationid").alias("location_id")).agg(
        F.count("*").alias("trip_count")
    )
    counts_with_zone = join_lookup(
        counts, "location_id", zones, "locationid", {"pickup_zone": "zone"}, "inner"
    )
    sort_order = [F.asc("trip_count"), F.asc("location_id")]
    return rank_top_k(
        counts_with_zone.select("location_id", "pickup_zone", "trip_count"),
        sort_order,
        k,
    )


def count_trips_by_zone(
    trips: DataFrame, zones: DataFrame, zone_names: Sequence[str]
) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` for each location whose zone is in ``zone_names``."""
    selected_zones = zones.filter(F.col("zone").isin(*zone_names)).selectExpr(
        "locationid AS location_id", "zone AS zone_name"
    )
    counts = (
        trips.selectExpr(
            "stack(2, pulocationid, true, dolocationid, false) AS (location_id, is_pickup)"
        )
        .groupBy("location_id")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    return selected_zones.join(counts, "location_id", "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def compute_service_shares(staged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each ``service_type``'s count and percentage of staged pickups per borough and month."""
    counts_by_location = (
        staged_trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "pickup_location_id",
            month_start("pickup_datetime").alias("pickup_month"),
            "service_type",
        )
        .count()
    )
    borough_month_total = F.sum("trip_count").over(
        Window.partitionBy("borough", "pickup_month")
    )
    return (
        join_lookup(
            counts_by_location,
            "pickup_location_id",
            zones,
            "locationid",
            {"borough": "borough"},
        )
        .groupBy(
            F.coalesce("borough", F.lit(UNKNOWN_BOROUGH)).alias("borough"),
            "pickup_month",
            "service_type",
        )
        .agg(F.sum("count").alias("trip_count"))
        .withColumn("percentage", percentage(F.col("trip_count"), borough_month_total))
    )


def estimate_trips_and_routes(trips: DataFrame) -> DataFrame:
    """Estimate distinct trip and route counts per ``service_type`` and month, and over ``all`` months.

    Only HyperLogLog sketches are shuffled. The overall estimates merge the monthly sketches to avoid a second scan.
    """
    has_route = F.expr("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
    monthly_sketches = (
        trips.filter("vendorid IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy("service_type", month_start("pickup_datetime").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("vendorid", "pickup_datetime", "pulocationid").alias(
                "trips"
            ),
            distinct_sketch("pulocationid", "dolocationid", where=has_route).alias(
                "routes"
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "pickup_period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("service_type", "pickup_period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("trip_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_estimate"),
        )
    )
