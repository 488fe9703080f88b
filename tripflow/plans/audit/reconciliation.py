"""Reconcile the raw tables with the fact table and audit the source files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.casts import (
    AMOUNT_TYPE,
    AMOUNT_SUM_TYPE,
    to_amount,
    sum_amounts,
)
from tripflow.functions.times import month_start
from tripflow.operators.conform import (
    get_column_types,
    conform_types,
    conform_to_schema,
    merge_schemas,
)
from tripflow.operators.frames import union_all
from tripflow.quality.freshness import ERROR_AFTER, WARN_AFTER, check_freshness
from tripflow.schemas import ALL_SERVICES, METERED_SERVICES
from tripflow.sources.raw_tables import RAW_LAYOUT, RawTables

# The charges that make up a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def reconcile_layers(raw: RawTables, facts: DataFrame) -> DataFrame:
    """Compare row counts and total amounts between the raw tables and the fact table, per service and pickup month.

    Each raw row has a null vendor, is a duplicate, or is loaded into the fact table. Duplicates are counted from the
    raw keys, so the three counts sum to ``raw_rows`` only if the load did not drop or duplicate any trip.
    """
    group_keys = ["service_type", month_start("pickup_datetime").alias("pickup_month")]
    trip_key = ["pickup_datetime", "pulocationid", "vendorid", "service_type"]
    raw_metrics = (
        raw.combined(METERED_SERVICES, *trip_key, "total_amount")
        .groupBy(*trip_key)
        .agg(
            F.count("*").alias("reports"),
            F.sum(to_amount("total_amount")).alias("total"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("reports").alias("raw_rows"),
            F.expr("sum(reports) FILTER (WHERE vendorid IS NULL) AS no_vendor_rows"),
            F.expr(
                "sum(reports - 1) FILTER (WHERE vendorid IS NOT NULL) AS duplicate_rows"
            ),
            F.sum("total").alias("raw_total"),
        )
    )
    fact_metrics = facts.groupBy(*group_keys).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(F.col("pickup_zone").isNull()).alias("unknown_zone_rows"),
        F.sum("total_amount").alias("fact_total"),
    )
    all_metrics = raw_metrics.unionByName(fact_metrics, allowMissingColumns=True)
    reconciled = all_metrics.groupBy("service_type", "pickup_month").agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in all_metrics.columns[len(group_keys) :]
        )
    )
    return reconciled.selectExpr(
        "service_type",
        "pickup_month",
        "raw_rows",
        "no_vendor_rows",
        "duplicate_rows",
        "fact_rows",
        "unknown_zone_rows",
        f"cast(raw_total AS {AMOUNT_SUM_TYPE}) AS raw_total",
        f"cast(fact_total AS {AMOUNT_SUM_TYPE}) AS fact_total",
    )


def audit_file_months(raw: RawTables) -> DataFrame:
    """Count the pickups in each source file that fall outside the file's month. Time-based loads can miss these."""
    pickup_month = month_start("pickup_datetime")
    file_month = month_start("file_month")
    return (
        raw.combined(ALL_SERVICES, "service", "file_month", "pickup_datetime")
        .groupBy("service", "file_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(pickup_month < file_month).alias("before_month"),
            F.count_if(pickup_month == file_month).alias("in_month"),
            F.count_if(pickup_month > file_month).alias("after_month"),
            F.count_if(pickup_month.isNull()).alias("no_pickup"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def audit_totals(raw: RawTables) -> DataFrame:
    """Count the rows in each source file whose total is null, or equal to, above or below the sum of their charges.

    ``net_gap`` is the net amount by which the totals exceed the charges. Null charges are treated as zero.
    """
    schema = {
        "file_month": "date",
        **dict.fromkeys(("total_amount", *CHARGE_COLUMNS), AMOUNT_TYPE),
    }
    difference = (F.col("total_amount") - sum(map(F.zeroifnull, CHARGE_COLUMNS))).alias(
        "gap"
    )
    differences = union_all(
        conform_to_schema(raw.trips(service), schema).select(
            F.lit(service.name).alias("service"), "file_month", difference
        )
        for service in METERED_SERVICES
    )
    return differences.groupBy("service", "file_month").agg(
        F.expr("count_if(gap = 0) AS balanced_rows"),
        F.expr("count_if(gap > 0) AS rows_above"),
        F.expr("count_if(gap < 0) AS rows_below"),
        F.expr("count_if(gap IS NULL) AS rows_without_total"),
        sum_amounts(F.zeroifnull("gap")).alias("net_gap"),
    )


def compare_reissue(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return unchanged, added and withdrawn row counts and the change in total amount per reissued file month.

    Rows are compared on the columns common to both versions, counting each duplicate separately.
    A corrected row therefore counts once as withdrawn and once as added.
    """
    old_schema = get_column_types(original)
    new_schema = get_column_types(reissued)
    common_schema = {
        name: type_name
        for name, type_name in merge_schemas([old_schema, new_schema]).items()
        if name in old_schema and name in new_schema
    }
    replaced_rows = RAW_LAYOUT.restrict(original, RAW_LAYOUT.partitions_of(reissued))
    row_counts = (
        conform_types(replaced_rows, common_schema)
        .withColumn("is_new", F.lit(False))
        .unionByName(
            conform_types(reissued, common_schema).withColumn("is_new", F.lit(True))
        )
        .groupBy(*common_schema)
        .agg(
            F.expr("count_if(NOT is_new) AS before"),
            F.expr("count_if(is_new) AS after"),
        )
    )
    return row_counts.groupBy("file_month").agg(
        F.expr("sum(least(before, after)) AS unchanged_rows"),
        F.expr("sum(greatest(after - before, 0)) AS added_rows"),
        F.expr("sum(greatest(before - after, 0)) AS withdrawn_rows"),
        sum_amounts(
            F.zeroifnull(to_amount("total_amount")) * F.expr("after - before")
        ).alias("total_change"),
    )


def check_raw_freshness(
    raw: RawTables,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age of the latest pickup in each raw trip table at each check time."""
    return union_all(
        check_freshness(
            raw.trips(service),
            service.pickup_time,
            check_times,
            warn_after,
            error_after,
        )
        .withColumnRenamed("newest", "newest_pickup")
        .select(F.lit(service.raw_table).alias("source_table"), "*")
        for service in ALL_SERVICES
    )
