"""Predefined warehouse pipelines over a directory of raw tables. Each writes to a new namespace."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.warehouse.build import (
    DEVELOPMENT_WINDOW,
    Warehouse,
    build_star_schema,
    build_warehouse,
)
from tripflow.plans.warehouse.fact_loads import (
    build_facts_from_raw,
    load_facts,
    read_facts,
    replace_facts,
)
from tripflow.plans.warehouse.models import LazyModels, build_vendor_dimension
from tripflow.plans.warehouse.refresh import refresh_facts_and_revenue
from tripflow.plans.warehouse.reissue import apply_reissued_files
from tripflow.plans.warehouse.staging import (
    FHV_STAGING,
    GREEN_STAGING,
    YELLOW_STAGING,
    StagingModel,
)
from tripflow.schemas import GREEN
from tripflow.session import run_concurrently
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawAsOf, RawFolder, raw_layout
from tripflow.workspace import create_scratch_namespace

# The latest file month available to each of three successive incremental runs.
DELIVERY_HISTORY = (date(2019, 12, 1), date(2025, 10, 1), date.max)
LOOKBACK = timedelta(days=30)


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_namespace(spark, "warehouse"))


def _create_staging_view(
    spark: SparkSession, data_dir: str, staging: StagingModel
) -> DataFrame:
    namespace = create_scratch_namespace(spark, "staging")
    raw_table = RawFolder(spark, data_dir).catalog_name(
        staging.service.raw_table, namespace
    )
    return staging.create_view(spark, raw_table, namespace)


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of green trips with a non-null vendor, using standard column names and decimal amounts."""
    return _create_staging_view(spark, data_dir, GREEN_STAGING)


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of yellow trips with a non-null vendor, using standard column names and decimal amounts."""
    return _create_staging_view(spark, data_dir, YELLOW_STAGING)


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of for-hire trips with a non-null dispatching base, using standard column names."""
    return _create_staging_view(spark, data_dir, FHV_STAGING)


def trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged green and yellow trips to one table, tagged by service."""
    return _new_warehouse(spark).store(
        "trips_unioned", LazyModels(RawFolder(spark, data_dir)).unioned
    )


def trips_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated trips with their IDs and payment descriptions."""
    return _new_warehouse(spark).store(
        "trips_deduplicated", LazyModels(RawFolder(spark, data_dir)).deduplicated
    )


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full fact table after validating its schema."""
    table = _new_warehouse(spark).facts
    replace_facts(table, build_facts_from_raw(RawFolder(spark, data_dir)))
    return read_facts(table)


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension. Staged trips suffice because deduplication never drops a vendor."""
    vendors = build_vendor_dimension(LazyModels(RawFolder(spark, data_dir)).unioned)
    return _new_warehouse(spark).store("dim_vendors", vendors)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue by pickup zone, month and service, computed directly from the raw trips."""
    return _new_warehouse(spark).store_revenue(
        LazyModels(RawFolder(spark, data_dir)).facts
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return the row count and total amount of each."""
    return build_warehouse(
        RawFolder(spark, data_dir),
        create_scratch_namespace(spark, "warehouse"),
        full_refresh=True,
    ).summary()


def warehouse_dev_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a development warehouse from one month of pickups and return its revenue mart."""
    namespace = create_scratch_namespace(spark, "development")
    return build_star_schema(
        RawFolder(spark, data_dir), namespace, DEVELOPMENT_WINDOW
    ).read_revenue()


def _replay_deliveries(
    spark: SparkSession, data_dir: str, lookback: timedelta
) -> DataFrame:
    raw = RawFolder(spark, data_dir)
    table = _new_warehouse(spark).facts
    for last_month in DELIVERY_HISTORY:
        load_facts(
            table, build_facts_from_raw(RawAsOf(raw, last_month)), lookback=lookback
        )
    return read_facts(table)


def fact_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three incremental runs, each loading only pickups after the watermark."""
    return _replay_deliveries(spark, data_dir, timedelta(0))


def fact_trips_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three runs with a 30-day lookback for late-arriving and corrected trips."""
    return _replay_deliveries(spark, data_dir, LOOKBACK)


def monthly_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mart after three incremental runs, each aggregating only the affected months."""
    raw = RawFolder(spark, data_dir)
    warehouse = _new_warehouse(spark)
    for last_month in DELIVERY_HISTORY:
        refresh_facts_and_revenue(warehouse, RawAsOf(raw, last_month))
    return warehouse.read_revenue()


def refresh_revenue_after_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, apply the reissued green files to it, and return the refreshed mart."""
    raw = RawFolder(spark, data_dir)
    warehouse = _new_warehouse(spark)
    green_table = Table(
        spark, f"{warehouse.namespace}.{GREEN.raw_table}", raw_layout(GREEN)
    )
    run_concurrently(
        spark,
        [
            lambda: build_star_schema(raw, warehouse.namespace),
            lambda: green_table.replace(raw.trips(GREEN)),
        ],
    )
    apply_reissued_files(
        warehouse, green_table, GREEN_STAGING, raw.table("green_tripdata_reissue")
    )
    return warehouse.read_revenue()
