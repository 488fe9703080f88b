"""A predefined staging query over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.times import TimeWindow
from tripflow.plans.interval.run import IntervalTables, stage_window
from tripflow.plans.interval.steps import RAW_COLUMNS
from tripflow.schemas import METERED_SERVICES
from tripflow.sources.raw_tables import RawFolder
from tripflow.workspace import create_scratch_namespace

FULL_HISTORY = TimeWindow.between("2019-01-01", "2025-12-01")


def stage_trips_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the full trip history, add payment type names, and write a new staging table."""
    raw_tables = RawFolder(spark, data_dir)
    trips = raw_tables.combined(
        METERED_SERVICES, "service", *RAW_COLUMNS
    ).withColumnRenamed("service", "taxi_type")
    table = IntervalTables(spark, create_scratch_namespace(spark, "interval")).staged
    stage_window(table, trips, raw_tables.payment_types(), FULL_HISTORY)
    return table.read()
