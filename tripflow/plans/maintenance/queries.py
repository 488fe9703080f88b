"""Predefined table maintenance jobs for a directory of raw tables. Each run writes its own copy of the data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import TimeWindow, time_literal
from tripflow.operators.frames import union_all
from tripflow.plans.maintenance import corrections, layouts
from tripflow.schemas import GREEN, YELLOW, Service
from tripflow.sinks import loads
from tripflow.sinks.layout import Layout
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RAW_LAYOUT, read_table
from tripflow.workspace import new_scratch_path, create_scratch_namespace

DROPOFF_RANGE = (datetime(2024, 3, 1), datetime(2024, 3, 15))
REPROCESSED_MONTH = date(2025, 11, 1)


def _new_table(spark: SparkSession, service: Service, layout: Layout) -> Table:
    return Table(
        spark,
        f"{create_scratch_namespace(spark, 'maintenance')}.{service.name}_trips",
        layout,
    )


def _stored_copy(
    spark: SparkSession, data_dir: str, service: Service, layout: Layout = Layout()
) -> Table:
    return _new_table(spark, service, layout).replace(
        read_table(spark, data_dir, service.raw_table)
    )


def _reissued(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_tripdata_reissue")


def external_and_managed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow trips as an external table, copy it to a managed table, and compare their counts."""
    namespace = create_scratch_namespace(spark, "maintenance")
    tables = {
        kind: f"{namespace}.yellow_trips_{kind}" for kind in ("external", "managed")
    }
    trips = read_table(spark, data_dir, YELLOW.raw_table)
    layouts.publish_external_table(
        trips, new_scratch_path(spark, "yellow_files"), tables["external"]
    )
    layouts.copy_to_managed_table(spark, tables["external"], tables["managed"])
    return layouts.compare_tables(spark, tables)


def build_partitioned_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow trips partitioned by dropoff date and clustered by vendor, and return daily vendor totals."""
    return layouts.daily_vendor_totals(
        _stored_copy(spark, data_dir, YELLOW, layouts.dropoff_layout(YELLOW))
    )


def vendors_in_dropoff_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors with dropoffs in an inclusive range, from both the raw table and a partitioned copy."""
    partitioned_table = _stored_copy(
        spark, data_dir, YELLOW, layouts.dropoff_layout(YELLOW)
    )
    in_range = F.col(YELLOW.dropoff_time).between(*map(time_literal, DROPOFF_RANGE))
    trips_by_layout = {
        "plain": read_table(spark, data_dir, YELLOW.raw_table).filter(in_range),
        "partitioned": partitioned_table.read_between(
            YELLOW.dropoff_time, *DROPOFF_RANGE
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("layout"), "vendorid")
        for name, df in trips_by_layout.items()
    ).distinct()


def merge_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reissued trips into the deduplicated green trips."""
    table = _new_table(spark, GREEN, corrections.PICKUP_MONTH_LAYOUT)
    corrections.store_trips(table, read_table(spark, data_dir, GREEN.raw_table))
    corrections.merge_corrections(table, _reissued(spark, data_dir))
    return table.read()


def delete_insert_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and reload each reissued ``file_month``, so that trips missing from the reissue are removed."""
    table = _stored_copy(spark, data_dir, GREEN, RAW_LAYOUT)
    loads.delete_insert(table, _reissued(spark, data_dir), ["file_month"])
    return table.read()


def replace_pickup_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one pickup month with the reissued rows, regardless of their source file."""
    table = _stored_copy(spark, data_dir, GREEN, corrections.PICKUP_MONTH_LAYOUT)
    window = TimeWindow.of_month(REPROCESSED_MONTH)
    loads.replace_interval(table, _reissued(spark, data_dir), GREEN.pickup_time, window)
    return table.read()


def truncate_insert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all green trips with the reissued ones, preserving the table definition."""
    table = _stored_copy(spark, data_dir, GREEN)
    loads.truncate_insert(table, _reissued(spark, data_dir))
    return table.read()


def append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reissued trips, using schema evolution to add any new columns."""
    table = _stored_copy(spark, data_dir, GREEN)
    loads.append(table, _reissued(spark, data_dir), add_columns=True)
    return table.read()
