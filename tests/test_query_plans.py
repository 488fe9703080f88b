"""Tests for physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

from pyspark.sql import functions as F

from tests.builders import at, make_raw_trips_df, make_trip
from tripflow.functions.times import time_literal
from tripflow.operators.frames import repartition_for_parallelism
from tripflow.operators.lookups import broadcast_if_small
from tripflow.plans.ingest.queries import csv_schema_drift
from tripflow.plans.maintenance.layouts import dropoff_layout
from tripflow.plans.reports import queries as reports
from tripflow.plans.warehouse.fact_loads import FACT_LAYOUT, build_facts_from_raw
from tripflow.plans.warehouse.models import LazyModels
from tripflow.quality.checks import NotNull, Relationship
from tripflow.quality.suite import run_suite
from tripflow.schemas import GREEN
from tripflow.session import session_settings
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawFolder


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(df, table_name):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and table_name in line
    ]


def test_row_level_and_relationship_checks_share_one_scan(spark, data_dir):
    raw_tables = RawFolder(spark, data_dir)
    location_checks = [
        Relationship(column, "zones", "locationid")
        for column in ("pulocationid", "dolocationid")
    ]
    report_df = run_suite(
        {"trips": raw_tables.trips(GREEN), "zones": raw_tables.zones()},
        {"trips": [NotNull("vendorid"), *location_checks]},
    )
    assert len(find_file_scans(report_df, "green_tripdata")) == 1


def test_revenue_mart_shuffles_trips_twice_after_partial_deduplication(spark, data_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(LazyModels(RawFolder(spark, data_dir)).revenue)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert shuffle_keys == ["_groupingexpression", "pickup_datetime", "location_id"]
    assert plan.count("BroadcastHashJoin") == 1
    assert re.search(
        r"Exchange hashpartitioning\(pickup_datetime.*\n.*WindowGroupLimit .*Partial",
        plan,
    )
    assert not re.search("SortMergeJoin|Python|md5", plan)


def test_incremental_cutoff_is_pushed_down_to_raw_scans(spark, data_dir):
    new_facts_df = LazyModels(RawFolder(spark, data_dir)).facts.filter(
        F.col("pickup_datetime") > time_literal("2025-01-01")
    )
    scans = find_file_scans(new_facts_df, "_tripdata")
    assert len(scans) == 2
    assert all(
        re.search(r"PushedFilters: .*GreaterThan\(.pep_pickup_datetime", scan)
        for scan in scans
    )


def test_month_partition_filter_is_pushed_down_as_pickup_ranges(spark, data_dir):
    partitions = [
        ("Green", month) for month in ("2019-01-01", "2019-02-01", "2020-06-01", None)
    ]
    trips_df = FACT_LAYOUT.restrict(
        LazyModels(RawFolder(spark, data_dir)).unioned, partitions
    )
    (scan,) = find_file_scans(trips_df, "_tripdata")
    pushed_filters = scan.partition("PushedFilters")[2]
    assert re.findall(r"lpep_pickup_datetime,(\d+-\d+)", pushed_filters) == [
        "2019-01",
        "2019-03",
        "2020-06",
        "2020-07",
    ]
    assert "IsNull(lpep_pickup_datetime)" in pushed_filters


def test_fact_build_pushes_down_filters_and_enriches_after_last_shuffle(
    spark, data_dir
):
    new_facts_df = build_facts_from_raw(RawFolder(spark, data_dir)).filter(
        F.col("pickup_datetime") > time_literal("2025-01-01")
    )
    after_shuffle, _, before_shuffle = get_physical_plan(new_facts_df).partition(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    assert after_shuffle.count("BroadcastHashJoin") == 3
    assert "md5" not in before_shuffle
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThan\(.pep_pickup_datetime", before_shuffle
            )
        )
        == 2
    )


def test_yearly_report_reads_one_service_and_five_columns(spark, data_dir):
    (scan,) = find_file_scans(reports.best_zone_for_year(spark, data_dir), "_tripdata")
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == [
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "pulocationid",
        "total_amount",
    ]


def test_top_n_query_avoids_global_sort(spark, data_dir):
    plan = get_physical_plan(reports.least_frequent_zones(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_schema_drift_scans_csv_lines_once(spark, data_dir):
    assert (
        len(find_file_scans(csv_schema_drift(spark, data_dir), "trip_csv_lines")) == 1
    )


def test_large_lookup_is_not_broadcast(spark):
    large_df = spark.range(10**9)
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(spark.range(10**8)), "id")
    )


def test_repartition_for_parallelism_shuffles_only_medium_inputs(spark):
    shuffled = [
        "Exchange"
        in get_physical_plan(repartition_for_parallelism(spark.range(row_count), "id"))
        for row_count in (10, 10**6, 10**13)
    ]
    assert shuffled == [False, spark.sparkContext.defaultParallelism > 1, False]


def test_read_between_prunes_partitions_outside_range(spark, namespace, tmp_path):
    trips_df = make_raw_trips_df(
        spark,
        [
            make_trip(f"2024-03-{day:02} {hour:02}:00", 0)
            for day in range(1, 6)
            for hour in (0, 12)
        ],
    )
    table = Table(spark, f"{namespace}.by_dropoff", dropoff_layout(GREEN)).replace(
        trips_df
    )
    # Corrupt the files outside the range so the read fails unless their partitions are pruned.
    for day in (date(2024, 3, 1), date(2024, 3, 5)):
        (path,) = tmp_path.glob(f"**/dropoff_date={day}/*.parquet")
        path.write_bytes(b"not Parquet")
    assert (
        table.read_between(
            GREEN.dropoff_time, at("2024-03-02 06:00"), at("2024-03-04")
        ).count()
        == 4
    )
