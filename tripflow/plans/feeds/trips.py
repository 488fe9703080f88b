"""Load trips from a paginated JSON API into a flat, typed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import wide_sum_to_cents
from tripflow.functions.json_values import (
    parse_objects,
    parse_records,
    get_record_field,
)
from tripflow.functions.keys import digest
from tripflow.functions.names import snake_case
from tripflow.operators.frames import prevent_inlining
from tripflow.operators.json_tables import DOCUMENT, ROOT_ID
from tripflow.operators.lookups import broadcast_if_small, anti_join
from tripflow.schemas import ColumnTypes
from tripflow.session import session_settings
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.tables import Table
from tripflow.sources.paged import (
    PAGE_KEY,
    PageSource,
    filter_to_page_range,
    find_end_pages,
    read_pages,
)
from tripflow.workspace import scratch_space

logger = logging.getLogger(__name__)

# Field names exactly as the API returns them.
TRIP_FIELDS = {
    "End_Lat": "double",
    "End_Lon": "double",
    "Fare_Amt": "double",
    "Passenger_Count": "bigint",
    "Payment_Type": "string",
    "Rate_Code": "string",
    "Start_Lat": "double",
    "Start_Lon": "double",
    "Tip_Amt": "double",
    "Tolls_Amt": "double",
    "Total_Amt": "double",
    "Trip_Distance": "double",
    "Trip_Dropoff_DateTime": "timestamp_ntz",
    "Trip_Pickup_DateTime": "timestamp_ntz",
    "mta_tax": "string",
    "surcharge": "double",
    "vendor_name": "string",
    "store_and_forward": "double",
}

RECORD_KEY = ("feed_id", "page_no", "record_no")

# A full page is 0.5 MB, so the default batch size of 4,096 rows would not fit in task memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "64"}


def parse_trips(pages: DataFrame, fields: ColumnTypes = TRIP_FIELDS) -> DataFrame:
    """Parse readable pages into one typed row per record. Pass fewer ``fields`` to skip parsing the rest."""
    typed_columns = [
        get_record_field(F.col("record"), key, type_name).alias(snake_case(key))
        for key, type_name in fields.items()
    ]
    return (
        pages.select(
            "feed_id",
            "page_no",
            prevent_inlining(parse_records(F.col("body"), fields)).alias("records"),
        )
        .select(
            "feed_id", "page_no", F.posexplode("records").alias("record_no", "record")
        )
        .select(*RECORD_KEY, *typed_columns)
    )


def trip_documents(pages: DataFrame) -> DataFrame:
    """Return the records of readable pages as variants, for processing without a declared schema."""
    return (
        pages.select(
            "feed_id",
            "page_no",
            prevent_inlining(parse_objects(F.col("body"))).alias("records"),
        )
        .select(
            "feed_id", "page_no", F.posexplode("records").alias("record_no", DOCUMENT)
        )
        .withColumn(ROOT_ID, digest(*RECORD_KEY))
    )


def load_trips(
    spark: SparkSession, source: PageSource, namespace: str, first_page: int = 1
) -> Table:
    """Overwrite ``taxi_trips`` with all API records and ``unreadable_pages`` with the skipped pages."""
    create_namespace(spark, namespace)
    trips_table = Table(spark, f"{namespace}.taxi_trips")
    unreadable_table = Table(spark, f"{namespace}.unreadable_pages")
    with scratch_space(spark) as scratch, session_settings(
        spark, _SMALL_BATCH_SETTINGS
    ):
        pages = read_pages(source, scratch, first_page)
        first_records = (
            trips_table.replace(parse_trips(pages)).read().filter("record_no = 0")
        )
        # Pages before the end of a feed are never empty, so an anti join finds unreadable ones without reparsing.
        unreadable_keys = scratch.store(
            anti_join(pages.select(*PAGE_KEY), first_records, PAGE_KEY)
        )
        unreadable_pages = pages.join(
            broadcast_if_small(unreadable_keys), list(PAGE_KEY), "left_semi"
        )
        unreadable_count = (
            unreadable_table.replace(unreadable_pages.hint("rebalance")).read().count()
        )
    if unreadable_count:
        logger.warning(
            "%d pages could not be read; they are in %s",
            unreadable_count,
            unreadable_table.name,
        )
    return trips_table


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Return one row with the trip count, pickup time range and total tips."""
    return trips.agg(
        F.count("*").alias("record_count"),
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_pickup_date_time").alias("last_pickup"),
        wide_sum_to_cents("tip_amt").alias("total_tips"),
    )


def audit_feeds(pages: DataFrame) -> DataFrame:
    """Count each recorded feed's ``records`` and its readable, unreadable and stale (past the end) pages."""
    record_count = F.array_size(parse_records(F.col("body"), {})).alias("records")
    current_pages = filter_to_page_range(
        pages.select("feed_id", "page_no", record_count), find_end_pages(pages)
    )
    feed_counts = current_pages.groupBy("feed_id").agg(
        F.sum("records").alias("records"),
        F.count("records").alias("readable_pages"),
        F.expr("count_if(records IS NULL) AS unreadable_pages"),
    )
    return (
        pages.groupBy("feed_id")
        .count()
        .join(feed_counts, "feed_id", "left")
        .fillna(0)
        .withColumn("stale_pages", F.expr("count - readable_pages - unreadable_pages"))
        .drop("count")
    )
