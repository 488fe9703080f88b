"""Maintain a table of deduplicated green trips by upserting corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.conform import conform_types
from tripflow.operators.dedup import deduplicate_by_key
from tripflow.schemas import GREEN
from tripflow.sinks import loads
from tripflow.sinks.layout import Layout, Period
from tripflow.sinks.tables import Table

PICKUP_MONTH_LAYOUT = Layout(period=Period("pickup_month", GREEN.pickup_time))

TRIP_KEY = (GREEN.pickup_time, "vendorid", "pulocationid")

TRACKED_COLUMNS = {
    "vendorid": "bigint",
    GREEN.pickup_time: "timestamp_ntz",
    "pulocationid": "bigint",
    GREEN.dropoff_time: "timestamp_ntz",
    "dolocationid": "bigint",
    "tip_amount": "double",
    "total_amount": "double",
    "file_month": "date",
}


def deduplicate_trip_records(records: DataFrame) -> DataFrame:
    """Return the highest-priority record per trip key, dropping rows with a null in any key column."""
    priority_order = [
        F.asc_nulls_last(GREEN.dropoff_time),
        F.desc_nulls_last("total_amount"),
        F.desc_nulls_last("tip_amount"),
        F.asc_nulls_last("dolocationid"),
        F.desc_nulls_last("file_month"),
    ]
    valid_records = conform_types(
        records.select(*TRACKED_COLUMNS), TRACKED_COLUMNS
    ).dropna(subset=TRIP_KEY)
    return deduplicate_by_key(valid_records, TRIP_KEY, priority_order)


def store_trips(table: Table, records: DataFrame) -> None:
    """Overwrite the table with deduplicated trips, initializing ``merge_action`` to ``kept``."""
    table.replace(
        deduplicate_trip_records(records).withColumn("merge_action", F.lit("kept"))
    )


def merge_corrections(table: Table, records: DataFrame) -> None:
    """Upsert trips, and record in ``merge_action`` whether each was ``updated`` or ``inserted``."""
    table.recover()
    existing = table.read(table.layout.partitions_of(records)).select(
        *TRIP_KEY, F.lit("updated").alias("merge_action")
    )
    batch = (
        deduplicate_trip_records(records)
        .join(existing, list(TRIP_KEY), "left")
        .fillna({"merge_action": "inserted"})
    )
    loads.merge(table, batch, TRIP_KEY)
