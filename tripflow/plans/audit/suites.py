"""Data quality check definitions for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.plans.warehouse.build import REVENUE_KEY
from tripflow.quality.checks import (
    AcceptedValues,
    Models,
    NonNegative,
    NotNull,
    Positive,
    Relationship,
    Unique,
    UniqueCombination,
)
from tripflow.quality.suite import CustomCheck, Suite, run_suite
from tripflow.sinks.tables import Table

SERVICE_TYPE_CHECK = AcceptedValues("service_type", ("Green", "Yellow"))

_STAGED_TRIP_CHECKS = [NotNull("vendor_id"), NotNull("pickup_datetime")]
_TRIP_CHECKS = [
    Unique("trip_id"),
    *map(
        NotNull,
        ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"),
    ),
    SERVICE_TYPE_CHECK,
]

WAREHOUSE_SUITE: Suite = {
    "stg_green_trips": _STAGED_TRIP_CHECKS,
    "stg_yellow_trips": _STAGED_TRIP_CHECKS,
    "trips_deduplicated": _TRIP_CHECKS,
    "fact_trips": [
        *_TRIP_CHECKS,
        Relationship("pickup_location_id", "dim_zones", "location_id"),
        Relationship("dropoff_location_id", "dim_zones", "location_id"),
    ],
    "dim_zones": [Unique("location_id"), NotNull("location_id")],
    "dim_vendors": [Unique("vendor_id"), NotNull("vendor_id")],
    "payment_type_lookup": [Unique("payment_type"), NotNull("payment_type")],
    "monthly_zone_revenue": [
        *map(
            NotNull,
            (*REVENUE_KEY, "revenue_monthly_total_amount", "total_monthly_trips"),
        ),
        SERVICE_TYPE_CHECK,
        UniqueCombination.of(*REVENUE_KEY),
    ],
}

# Stricter checks that real source data is known to fail. They are non-blocking and only report rows for follow-up.
REQUIRED_VALUE_CHECKS = [
    NotNull("pickup_datetime"),
    NotNull("dropoff_datetime"),
    NotNull("pickup_location_id"),
    NotNull("dropoff_location_id"),
    NotNull("fare_amount"),
    NotNull("total_amount"),
]

SIGN_CHECKS = [
    Positive("passenger_count"),
    Positive("trip_distance"),
    NonNegative("fare_amount"),
    NonNegative("tip_amount"),
    NonNegative("total_amount"),
]

ACCEPTED_CODE_CHECKS = [
    AcceptedValues("payment_type", (1, 2, 3, 4, 5)),
    AcceptedValues("store_and_fwd_flag", ("Y", "N")),
    SERVICE_TYPE_CHECK,
]

INVARIANT_CHECKS = [
    CustomCheck(
        "dropoff_before_pickup",
        "SELECT count_if(dropoff_datetime < pickup_datetime) FROM {fact_trips}",
    ),
    CustomCheck(
        "total_below_fare",
        "SELECT count_if(total_amount < fare_amount) FROM {fact_trips}",
    ),
    CustomCheck(
        "repeated_trip_ids",
        "SELECT count(*) - count(DISTINCT trip_id) FROM {fact_trips}",
    ),
    CustomCheck(
        "mart_trip_gap",
        """SELECT sum(trips) FROM (
               SELECT total_monthly_trips AS trips FROM {monthly_zone_revenue}
               UNION ALL SELECT -count(*) FROM {fact_trips})""",
    ),
]


def write_test_report(
    models: Models, report_table: Table, suite: Suite = WAREHOUSE_SUITE
) -> DataFrame:
    """Run all checks, overwrite ``report_table`` with the results, and return its contents."""
    return report_table.replace(run_suite(models, suite).hint("rebalance")).read()
