"""Transformations from the append-only raw trips to the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.casts import AMOUNT_TYPE, sum_amounts
from tripflow.functions.times import date_of
from tripflow.operators.conform import conform_to_schema
from tripflow.operators.dedup import deduplicate_by_key
from tripflow.plans.warehouse.models import (
    MISSING_PAYMENT_TYPE,
    add_payment_description,
)

AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")
RAW_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "payment_type",
    *AMOUNT_COLUMNS,
)

# This deduplication key excludes vendor and service, so it identifies a trip regardless of who reported it.
STAGED_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
)

_STANDARD_COLUMNS = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "fare_amount": AMOUNT_TYPE,
    "taxi_type": "string",
    "tip_amount": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "bigint",
}


def standardize(raw_df: DataFrame) -> DataFrame:
    """Select the raw columns the report needs, apply their staging names and cast amounts to decimal."""
    renamed_df = raw_df.withColumnsRenamed(
        {"pulocationid": "pickup_location_id", "dolocationid": "dropoff_location_id"}
    )
    return conform_to_schema(renamed_df, _STANDARD_COLUMNS)


def clean_trips(raw_df: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Drop refunds and rows with null keys, deduplicate trips, and add the payment type name."""
    valid_df = standardize(raw_df).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in STAGED_KEY)
    )
    valid_df = valid_df.filter(F.least(*AMOUNT_COLUMNS) >= 0).fillna(
        {"payment_type": MISSING_PAYMENT_TYPE}
    )
    dedup_order = [
        F.desc_nulls_last("total_amount"),
        F.desc_nulls_last("tip_amount"),
        F.asc("payment_type"),
        F.asc("taxi_type"),
    ]
    return add_payment_description(
        deduplicate_by_key(valid_df, STAGED_KEY, dedup_order),
        payment_types,
        "payment_type_name",
    )


def build_daily_report(staged_df: DataFrame) -> DataFrame:
    """Aggregate trip counts and amounts by pickup date, taxi type and payment type."""
    return staged_df.groupBy(
        date_of("pickup_datetime").alias("trip_date"),
        "taxi_type",
        "payment_type",
        "payment_type_name",
    ).agg(
        F.count("*").alias("trip_count"),
        *(sum_amounts(name).alias(name) for name in AMOUNT_COLUMNS),
    )
