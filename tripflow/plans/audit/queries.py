"""Entry points for checks and audits on a directory of raw tables. Checks that list violations pass when empty."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import AMOUNT_TYPE
from tripflow.operators.conform import conform_to_schema
from tripflow.operators.frames import create_literal_df, union_all
from tripflow.plans.audit import late_trips, quarantine, reconciliation, suites
from tripflow.plans.interval.steps import RAW_COLUMNS, STAGED_KEY, standardize
from tripflow.plans.warehouse import models
from tripflow.plans.warehouse.build import Warehouse
from tripflow.plans.warehouse.fact_loads import build_facts_from_raw, replace_facts
from tripflow.plans.warehouse.staging import GREEN_STAGING, YELLOW_STAGING
from tripflow.quality.checks import (
    find_row_violations,
    find_orphan_rows,
    find_duplicate_keys,
    find_unaccepted_values,
)
from tripflow.quality.profile import profile_columns
from tripflow.quality.schema import SchemaMismatchError, compare_schema
from tripflow.quality.suite import run_custom_checks
from tripflow.schemas import ALL_SERVICES, GREEN, METERED_SERVICES, YELLOW
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawFolder
from tripflow.workspace import create_scratch_namespace, scratch_space

logger = logging.getLogger(__name__)

FRESHNESS_CHECK_TIMES = [datetime(2025, 12, day, 12) for day in (1, 2, 3)]
CANDIDATE_LOOKBACK_DAYS = (0, 1, 7, 30, 90)

_SCHEMA_REPORT_COLUMNS = {
    "candidate": "string",
    "column_name": "string",
    "declared_type": "string",
    "actual_type": "string",
    "status": "string",
    "write_allowed": "boolean",
}


def _create_lazy_models(
    spark: SparkSession,
    data_dir: str,
    needed: Collection[str] = models.TIEBREAK_COLUMNS,
) -> models.LazyModels:
    return models.LazyModels(RawFolder(spark, data_dir), needed=needed)


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse test suite and save the results. Trips are deduplicated once for all tests."""
    lazy_models = _create_lazy_models(
        spark, data_dir, needed=["total_amount", "dropoff_location_id"]
    )
    with scratch_space(spark) as scratch:
        # Read and materialize only the tested columns. The rest are null in the models derived here.
        materialized = scratch.store(
            lazy_models.deduplicated.select(
                "trip_id", *models.TRIP_KEY, *lazy_models.needed
            )
        )
        trips = conform_to_schema(materialized, dict(lazy_models.deduplicated.dtypes))
        facts = models.build_trip_facts(trips, lazy_models.zones)
        models_to_test = {
            "stg_green_trips": lazy_models.staged(GREEN_STAGING),
            "stg_yellow_trips": lazy_models.staged(YELLOW_STAGING),
            "trips_deduplicated": trips,
            "fact_trips": facts,
            "dim_zones": lazy_models.zones,
            "dim_vendors": models.build_vendor_dimension(facts),
            "payment_type_lookup": lazy_models.raw.payment_types(),
            "monthly_zone_revenue": models.revenue_by_zone_and_month(facts),
        }
        return suites.write_test_report(
            models_to_test,
            Table(spark, f"{create_scratch_namespace(spark, 'audit')}.test_report"),
        )


def quarantine_failing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips that pass the fact table's tests, quarantine the rest, and return each trip's status."""
    trips = quarantine.publish_passing_trips(
        RawFolder(spark, data_dir), create_scratch_namespace(spark, "published")
    )
    tested_columns = [
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "total_amount",
    ]
    return trips.select(
        "trip_id", "status", "failed_tests", "service_type", *tested_columns
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each raw trip table at noon on three consecutive days."""
    return reconciliation.check_raw_freshness(
        RawFolder(spark, data_dir), FRESHNESS_CHECK_TIMES
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with nulls in required columns, one row per violation."""
    required_columns = [check.column for check in suites.REQUIRED_VALUE_CHECKS]
    violations = find_row_violations(
        _create_lazy_models(spark, data_dir).unioned, suites.REQUIRED_VALUE_CHECKS
    )
    return violations.select(
        "column_name", "service_type", "vendor_id", *required_columns
    )


def check_value_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips that fail a positive or non-negative check, one row per violation."""
    return find_row_violations(
        _create_lazy_models(spark, data_dir).unioned, suites.SIGN_CHECKS, AMOUNT_TYPE
    ).select(
        "column_name",
        "rule_name",
        "bad_value",
        "service_type",
        "vendor_id",
        "pickup_datetime",
        "pickup_location_id",
    )


def check_unique_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip IDs in the staged trips. Only the duplicate keys are hashed."""
    duplicates = find_duplicate_keys(
        _create_lazy_models(spark, data_dir).unioned, models.TRIP_KEY
    )
    return duplicates.select(models.trip_id().alias("trip_id"), "occurrences")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of timestamps, locations and fare across the raw trips of both services."""
    return find_duplicate_keys(
        standardize(
            RawFolder(spark, data_dir).combined(METERED_SERVICES, *RAW_COLUMNS)
        ),
        STAGED_KEY,
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undocumented codes in the fact table, with the trip count for each."""
    facts = _create_lazy_models(
        spark, data_dir, needed=[check.column for check in suites.ACCEPTED_CODE_CHECKS]
    ).facts
    return find_unaccepted_values(facts, suites.ACCEPTED_CODE_CHECKS).withColumnRenamed(
        "occurrences", "trip_count"
    )


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with location IDs missing from the zone dimension, one row per violation."""
    lazy_models = _create_lazy_models(spark, data_dir, needed=["dropoff_location_id"])
    location_columns = ["pickup_location_id", "dropoff_location_id"]
    locations = lazy_models.deduplicated.unpivot(
        "trip_id", location_columns, "column_name", "location_id"
    )
    return find_orphan_rows(locations, "location_id", lazy_models.zones, "location_id")


def check_fact_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try writing three DataFrames to the fact table and return a per-column schema comparison. Only one is valid."""
    lazy_models = _create_lazy_models(spark, data_dir)
    table = Warehouse(spark, create_scratch_namespace(spark, "audit")).facts
    candidates = {
        "fact_trips": build_facts_from_raw(lazy_models.raw),
        "trips_deduplicated": lazy_models.deduplicated,
        YELLOW.raw_table: lazy_models.raw.trips(YELLOW),
    }
    report = []
    for name, df in candidates.items():
        written = _try_write(table, name, df)
        report += [
            (name, *comparison, comparison.status, written)
            for comparison in compare_schema(df, models.FACT_COLUMNS)
        ]
    return create_literal_df(spark, report, _SCHEMA_REPORT_COLUMNS)


def _try_write(table: Table, name: str, df: DataFrame) -> bool:
    try:
        replace_facts(table, df)
    except SchemaMismatchError as exc:
        logger.info("Refused to write %s to %s: %s", name, table.name, exc)
        return False
    return True


def check_custom_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the invariants of the fact table and the revenue mart."""
    lazy_models = _create_lazy_models(
        spark, data_dir, needed=["dropoff_datetime", "total_amount", "fare_amount"]
    )
    return run_custom_checks(
        spark,
        {"fact_trips": lazy_models.facts, "monthly_zone_revenue": lazy_models.revenue},
        suites.INVARIANT_CHECKS,
    )


def reconcile_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and total amounts between the raw tables and the fact table."""
    lazy_models = _create_lazy_models(spark, data_dir, needed=["total_amount"])
    return reconciliation.reconcile_layers(lazy_models.raw, lazy_models.facts)


def file_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in each source file that fall outside the file's month."""
    return reconciliation.audit_file_months(RawFolder(spark, data_dir))


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the totals in each source file that differ from the sum of their charges, and report the net difference."""
    return reconciliation.audit_totals(RawFolder(spark, data_dir))


def lookback_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that monthly incremental loads would miss for each candidate lookback window."""
    return late_trips.count_missed_trips_by_lookback(
        RawFolder(spark, data_dir), CANDIDATE_LOOKBACK_DAYS
    )


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes that applying each reissued green taxi file would make."""
    raw = RawFolder(spark, data_dir)
    return reconciliation.compare_reissue(
        raw.trips(GREEN), raw.table("green_tripdata_reissue")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values for every column of the raw trip tables."""
    raw = RawFolder(spark, data_dir)
    return union_all(
        profile_columns(raw.trips(service)).select(
            F.lit(service.raw_table).alias("source_table"), "*"
        )
        for service in ALL_SERVICES
    )
