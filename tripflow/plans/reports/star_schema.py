"""Analytical queries on the fact table and the revenue mart, whether materialized or computed on the fly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.casts import sum_amounts
from tripflow.operators.flow_rank import rank_by_flow
from tripflow.operators.lookups import broadcast_if_small
from tripflow.operators.ranking import top_k
from tripflow.workspace import materialize

MEASURES = ("trip_duration_minutes", "trip_distance", "total_amount")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_top_revenue_zone(
    revenue: DataFrame, service_type: str, year: int
) -> DataFrame:
    """Return the pickup zone with the highest revenue for the given service and year."""
    revenue_by_zone = (
        revenue.filter(
            (F.col("service_type") == service_type) & (F.year("revenue_month") == year)
        )
        .groupBy("pickup_zone")
        .agg(sum_amounts("revenue_monthly_total_amount").alias("total_revenue"))
    )
    return top_k(
        revenue_by_zone, [F.desc_nulls_last("total_revenue"), F.asc("pickup_zone")]
    )


def monthly_trip_totals(revenue: DataFrame) -> DataFrame:
    """Return the number of trips and pickup zones per service and calendar month."""
    return (
        revenue.filter("revenue_month IS NOT NULL")
        .groupBy(
            "service_type",
            F.year("revenue_month").alias("revenue_year"),
            F.month("revenue_month").alias("month_of_year"),
        )
        .agg(
            F.sum("total_monthly_trips").alias("total_trips"),
            F.count("*").alias("zone_rows"),
        )
    )


def compute_trip_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles per service, pickup borough and measure using mergeable sketches."""
    return (
        facts.groupBy("service_type", "pickup_borough")
        .agg(F.array(*map(_summarize_measure, MEASURES)).alias("distributions"))
        .select("service_type", "pickup_borough", F.inline("distributions"))
        .filter("value_count > 0")
    )


def _summarize_measure(measure: str) -> Column:
    percentiles = F.percentile_approx(
        F.col(measure).cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return F.struct(
        F.lit(measure).alias("measure"),
        F.count(measure).alias("value_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def rank_zones_by_flow(
    facts: DataFrame, zones: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute a PageRank-style score per location: its probability in a random walk weighted by trip count.

    Trips are scanned once and aggregated into counts per route; the iterations only read those counts.
    """
    nodes = zones.select(F.col("location_id").alias("node"))
    route_counts = facts.groupBy(
        F.col("pickup_location_id").alias("source"),
        F.col("dropoff_location_id").alias("target"),
    ).agg(F.count("*").alias("volume"))
    for endpoint in ("source", "target"):
        route_counts = route_counts.join(
            broadcast_if_small(nodes), F.col(endpoint) == F.col("node"), "left_semi"
        )
    edges = materialize(route_counts, "flows")
    node_trip_counts = (
        edges.selectExpr(
            "stack(2, source, volume, 0L, target, 0L, volume) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in"))
    )
    return (
        rank_by_flow(nodes, edges, iterations)
        .join(node_trip_counts, "node", "left")
        .fillna(0, ["trips_out", "trips_in"])
        .select(F.col("node").alias("location_id"), "trips_out", "trips_in", "score")
    )
