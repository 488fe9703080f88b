"""Physical layouts for raw trips: external and managed tables, partitions and balanced files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import to_amount, sum_amounts
from tripflow.functions.times import TimeWindow, hours_between
from tripflow.operators.conform import conform_to_schema
from tripflow.operators.frames import union_all
from tripflow.plans.reports.raw_trips import find_least_frequent_pickup_locations
from tripflow.schemas import ZONE_COLUMNS, Service
from tripflow.sinks.catalog import register_external_table
from tripflow.sinks.files import file_stats, write_balanced
from tripflow.sinks.layout import Layout, Period
from tripflow.sinks.tables import Table
from tripflow.sources.lookup_csv import read_inferred_csv
from tripflow.sources.raw_tables import RAW_LAYOUT


def publish_external_table(trips: DataFrame, output_dir: str, table_name: str) -> None:
    """Write trips to a new directory, partitioned by file month, and register it as an external table."""
    RAW_LAYOUT.arrange(trips).write.partitionBy(*RAW_LAYOUT.partition_columns).parquet(
        output_dir
    )
    register_external_table(
        trips.sparkSession,
        table_name,
        output_dir,
        dict(trips.dtypes),
        RAW_LAYOUT.partition_columns,
    )


def copy_to_managed_table(
    spark: SparkSession, source_table: str, target_table: str
) -> None:
    """Create or replace a managed table with a full, independent copy of the source table's rows."""
    Table(spark, target_table).replace(spark.table(source_table))


def compare_tables(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Return summary counts per ``table_kind`` for reconciling a copy of a trip table with its source."""
    return union_all(
        spark.table(table_name).agg(
            F.lit(kind).alias("table_kind"),
            F.count("*").alias("total_records"),
            F.count_distinct("pulocationid").alias("distinct_pickup_locations"),
            F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
        )
        for kind, table_name in tables.items()
    )


def dropoff_layout(service: Service) -> Layout:
    """Return a layout partitioned by dropoff date for time filters and clustered by vendor for per-vendor queries."""
    return Layout(
        period=Period("dropoff_date", service.dropoff_time, "day"),
        cluster_by=("vendorid",),
    )


def daily_vendor_totals(table: Table) -> DataFrame:
    """Return the trip count and total amount per dropoff date and vendor for a table using :func:`dropoff_layout`."""
    return (
        table.spark.table(table.name)
        .groupBy("dropoff_date", "vendorid")
        .agg(
            F.count("*").alias("trip_count"),
            sum_amounts(to_amount("total_amount")).alias("total_amount"),
        )
    )


def rebalance_and_report(
    trips: DataFrame,
    service: Service,
    zones_csv: str,
    output_dir: str,
    file_count: int,
    day: date,
) -> DataFrame:
    """Rewrite trips into files with balanced row counts and return one row of file and trip metrics."""
    spark = trips.sparkSession
    zones = conform_to_schema(read_inferred_csv(spark, zones_csv), ZONE_COLUMNS)
    rebalanced_trips = write_balanced(trips, output_dir, file_count)
    duration_hours = hours_between(
        F.col(service.pickup_time), F.col(service.dropoff_time)
    )
    trip_metrics = rebalanced_trips.agg(
        F.count("*").alias("row_count"),
        F.count_if(TimeWindow.of_day(day).contains(service.pickup_time)).alias(
            "trips_on_day"
        ),
        F.max(duration_hours).alias("longest_trip_hours"),
    )
    least_frequent_location = find_least_frequent_pickup_locations(
        rebalanced_trips, zones, k=1
    ).selectExpr(
        "location_id AS rarest_location_id",
        "pickup_zone AS rarest_zone",
        "trip_count AS rarest_trip_count",
    )
    report = _combine_metrics(
        file_stats(spark, output_dir), trip_metrics, least_frequent_location
    )
    return report.selectExpr("row_count", "* EXCEPT (row_count)")


def _combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all of their columns."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
