"""Predefined reports for a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import TimeWindow
from tripflow.operators.frames import union_all
from tripflow.plans.reports import fare_model, raw_trips, star_schema
from tripflow.plans.warehouse.models import LazyModels
from tripflow.plans.warehouse.staging import STAGING_MODELS
from tripflow.schemas import ALL_SERVICES, GREEN, METERED_SERVICES, YELLOW, Service
from tripflow.sources.raw_tables import RawFolder, standardize_time_columns
from tripflow.workspace import materialize

REPORT_MONTH = date(2025, 11, 1)
REPORT_DAY = date(2025, 11, 18)
REVENUE_YEAR = 2020
TIP_PICKUP_ZONE = "Marrow Quay North"
WATCHED_ZONES = (
    "Marrow Quay North",
    "Marrow Quay South",
    "Lantern Exchange",
    "Skerrow Airfield",
    "Tern Islets",
    "Nowhere Green",
)


def _trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    return standardize_time_columns(RawFolder(spark, data_dir).trips(service), service)


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawFolder(spark, data_dir).zones()


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all green trips in the report month and those of at most one mile."""
    return raw_trips.count_short_trips(_trips(spark, data_dir, GREEN), REPORT_MONTH)


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and distance of the longest plausible green trip in the report month."""
    return raw_trips.find_longest_trip_day(_trips(spark, data_dir, GREEN), REPORT_MONTH)


def top_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zone with the highest green trip revenue on the report day."""
    return raw_trips.find_highest_grossing_zone(
        _trips(spark, data_dir, GREEN), _read_zones(spark, data_dir), REPORT_DAY
    )


def largest_tip_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff zone of the report month's highest-tipped green trip from ``TIP_PICKUP_ZONE``."""
    trips = _trips(spark, data_dir, GREEN)
    return raw_trips.find_largest_tip_dropoff(
        trips, _read_zones(spark, data_dir), TIP_PICKUP_ZONE, REPORT_MONTH
    )


def trips_per_day_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per pickup day and month for each of the three services."""
    trips = RawFolder(spark, data_dir).combined(
        ALL_SERVICES, "service", "pickup_datetime"
    )
    return raw_trips.count_daily_and_monthly_trips(trips)


def least_frequent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the fewest yellow pickups."""
    return raw_trips.find_least_frequent_pickup_locations(
        _trips(spark, data_dir, YELLOW), _read_zones(spark, data_dir)
    )


def trips_in_listed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green pickups and dropoffs in ``WATCHED_ZONES``."""
    return raw_trips.count_trips_by_zone(
        _trips(spark, data_dir, GREEN), _read_zones(spark, data_dir), WATCHED_ZONES
    )


def service_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the green, yellow and for-hire shares of pickups per borough and month."""
    models = LazyModels(RawFolder(spark, data_dir))
    pickups = union_all(
        models.staged(staging).select(
            "pickup_datetime",
            "pickup_location_id",
            F.lit(staging.service.label).alias("service_type"),
        )
        for staging in STAGING_MODELS
    )
    return raw_trips.compute_service_shares(pickups, models.raw.zones())


def approx_distinct_trips_and_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and route counts without the cost of building the fact table."""
    columns = (
        "service_type",
        "vendorid",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
    )
    return raw_trips.estimate_trips_and_routes(
        RawFolder(spark, data_dir).combined(METERED_SERVICES, *columns)
    )


def best_zone_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone with the highest green revenue in ``REVENUE_YEAR``. Only that year's trips are read."""
    year_window = TimeWindow.between(
        date(REVENUE_YEAR, 1, 1), date(REVENUE_YEAR + 1, 1, 1)
    )
    revenue = LazyModels(
        RawFolder(spark, data_dir), year_window, needed=["total_amount"]
    ).revenue
    return star_schema.find_top_revenue_zone(revenue, GREEN.label, REVENUE_YEAR)


def service_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per service and calendar month from the revenue mart."""
    return star_schema.monthly_trip_totals(
        LazyModels(RawFolder(spark, data_dir), needed=[]).revenue
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of duration, distance and total amount, which are robust to outliers."""
    return star_schema.compute_trip_percentiles(
        LazyModels(RawFolder(spark, data_dir)).facts
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a PageRank-style score for each zone in the pickup-to-dropoff graph."""
    models = LazyModels(RawFolder(spark, data_dir), needed=["dropoff_location_id"])
    return star_schema.rank_zones_by_flow(models.facts, models.zones)


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tariff per service and year on standard-rate trips."""
    return fare_model.fit_tariffs(LazyModels(RawFolder(spark, data_dir)).facts)


def flag_unusual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard-rate trips whose metered fare is an outlier relative to the fitted tariff."""
    facts = LazyModels(RawFolder(spark, data_dir)).facts
    trips = materialize(fare_model.filter_standard_trips(facts), "standard_trips")
    return fare_model.find_fare_outliers(
        trips, materialize(fare_model.fit_tariffs(trips), "tariffs")
    )
