from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    list_data_files,
    make_raw_trips_df,
    make_trip,
    write_raw_folder,
)
from tests.comparison import collect_sorted_rows
from tests.faults import stopped_at
from tripflow.functions.times import TimeWindow
from tripflow.plans.warehouse.build import Warehouse, build_star_schema, build_warehouse
from tripflow.plans.warehouse.fact_loads import (
    build_facts_from_raw,
    load_facts,
    replace_facts,
)
from tripflow.plans.warehouse.models import FACT_COLUMNS, LazyModels
from tripflow.plans.warehouse.refresh import refresh_facts_and_revenue
from tripflow.plans.warehouse.reissue import apply_reissued_files
from tripflow.plans.warehouse.staging import GREEN_STAGING
from tripflow.quality.schema import SchemaMismatchError
from tripflow.schemas import YELLOW
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RAW_LAYOUT, RawAsOf, RawFolder


@pytest.fixture
def raw(spark, tmp_path_factory):
    return lambda green=(), yellow=(): RawFolder(
        spark, write_raw_folder(tmp_path_factory.mktemp("raw"), green, yellow)
    )


def test_staging_view_reflects_raw_table_changes(spark, namespace):
    table = Table(spark, f"{namespace}.green").replace(
        make_raw_trips_df(spark, [make_trip("2019-01-05")])
    )
    GREEN_STAGING.create_view(
        spark, table.name, namespace, TimeWindow.of_month(date(2019, 1, 1))
    )
    table.replace(
        make_raw_trips_df(
            spark,
            [
                make_trip("2019-01-01"),
                make_trip("2019-01-02", vendorid=None),
                make_trip("2019-02-01"),
            ],
        )
    )
    assert collect_sorted_rows(
        spark.table(f"{namespace}.stg_green_trips"), "pickup_datetime"
    ) == [(at("2019-01-01"),)]


def test_strict_staging_reports_overflowing_value(spark):
    with pytest.raises(
        Exception, match="passenger_count` does not fit int: 4294967296"
    ):
        GREEN_STAGING.rows(
            make_raw_trips_df(spark, [make_trip("2019-01-01", passenger_count=2**32)]),
            strict=True,
        ).collect()


def test_staging_rejects_schema_of_another_service(spark):
    with pytest.raises(ValueError, match="lpep_pickup_datetime"):
        GREEN_STAGING.rows(make_raw_trips_df(spark, [], YELLOW))


def test_deduplicates_per_service_by_earliest_dropoff_then_highest_total(raw):
    duplicate_trips = [
        make_trip("2019-01-01 08:00", minutes=None, total_amount=99.0),
        make_trip("2019-01-01 08:00", minutes=20, total_amount=50.0),
        make_trip("2019-01-01 08:00", total_amount=-10.0),
        make_trip("2019-01-01 08:00", payment_type=None, dolocationid=77),
    ]
    facts_df = LazyModels(
        raw(
            green=duplicate_trips,
            yellow=[make_trip("2019-01-01 08:00", payment_type=7)],
        )
    ).facts
    columns = [
        "service_type",
        "total_amount",
        "payment_type",
        "payment_type_description",
        "dropoff_zone",
    ]
    assert collect_sorted_rows(facts_df, *columns) == [
        ("Green", Decimal(10), 0, "Not stated", None),
        ("Yellow", Decimal(10), 7, "Unknown", "Old Town"),
    ]


@pytest.mark.parametrize(
    ("lookback_days", "expected"), [(0, [10, 10, 40]), (3, [10, 30, 5, 40])]
)
def test_incremental_load_respects_lookback_window(
    spark, namespace, raw, lookback_days, expected
):
    table = Warehouse(spark, namespace).facts
    initial_trips = [make_trip("2019-01-10"), make_trip("2019-02-02")]
    new_trips = [
        make_trip("2019-01-30", 20),
        make_trip("2019-01-31", 30),
        make_trip("2019-02-02", 5),
        make_trip("2019-03-01", 40),
    ]
    for trips in (
        initial_trips,
        [*initial_trips, *new_trips, make_trip(None, month="2019-03")],
        [*initial_trips, *new_trips],
    ):
        load_facts(
            table, LazyModels(raw(trips)).facts, lookback=timedelta(days=lookback_days)
        )
    assert [
        minutes
        for _, minutes in collect_sorted_rows(
            table.read(), "pickup_datetime", "trip_duration_minutes"
        )
    ] == expected


def test_incremental_load_appends_new_trips_without_rewriting_files(
    spark, namespace, raw
):
    table = Warehouse(spark, namespace).facts
    load_facts(table, build_facts_from_raw(raw([make_trip("2019-01-10")])))
    files_before = list_data_files(spark, table.name)
    load_facts(
        table,
        build_facts_from_raw(raw([make_trip("2019-01-10"), make_trip("2019-01-11")])),
    )
    assert files_before < list_data_files(spark, table.name)


def test_retry_completes_partial_load_without_duplicates(spark, namespace, raw):
    table = Warehouse(spark, namespace).facts
    days = ["2019-01-10", "2019-01-20", "2019-02-10", "2019-03-10"]
    load_facts(table, build_facts_from_raw(raw([make_trip(days[0])])))
    facts_df = build_facts_from_raw(raw([make_trip(day) for day in days]))
    with stopped_at(Table, "remove_property"):
        load_facts(table, facts_df)
    spark.sql(
        f"ALTER TABLE {table.name} DROP PARTITION (service_type = 'Green', pickup_month = '2019-02-01')"
    )
    for _ in range(2):
        load_facts(table, facts_df)
        assert collect_sorted_rows(table.read(), "pickup_datetime") == [
            (at(day),) for day in days
        ]


def test_raw_as_of_excludes_later_files(spark, namespace, raw):
    snapshot = RawAsOf(
        raw([make_trip("2019-01-10"), make_trip("2019-01-11", month="2019-02")]),
        date(2019, 1, 1),
    )
    for table_name, expected_count in (("green_tripdata", 1), ("taxi_zone_lookup", 3)):
        assert (
            snapshot.table(table_name).count()
            == spark.table(snapshot.catalog_name(table_name, namespace)).count()
            == expected_count
        )


def test_load_without_high_watermark_inserts_all_rows_and_adds_declared_columns(
    spark, namespace, raw
):
    table = Warehouse(spark, namespace).facts
    load_facts(table, LazyModels(raw([make_trip(None, month="2019-01")])).facts)
    facts_with_fee_df = LazyModels(
        raw([make_trip(None, month="2019-02", vendorid=2)])
    ).facts.withColumn("fee", F.lit(0.75))
    with pytest.raises(SchemaMismatchError, match="fee is unexpected"):
        load_facts(table, facts_with_fee_df)
    load_facts(table, facts_with_fee_df, declared={**FACT_COLUMNS, "fee": "double"})
    assert collect_sorted_rows(table.read(), "vendor_id", "fee") == [
        (1, None),
        (2, 0.75),
    ]


def test_type_mismatch_leaves_fact_table_unchanged(spark, namespace, raw):
    table = Warehouse(spark, namespace).facts
    facts_df = LazyModels(raw([make_trip("2019-01-01")])).facts
    replace_facts(table, facts_df)
    files_before = list_data_files(spark, table.name)
    with pytest.raises(SchemaMismatchError, match="extra is wrong_type"):
        replace_facts(table, facts_df.withColumn("extra", F.lit(0.0)))
    assert list_data_files(spark, table.name) == files_before


def test_interrupted_build_can_be_retried(namespace, raw):
    raw_tables = raw(
        [make_trip("2019-01-01"), make_trip("2019-01-01")], [make_trip("2019-02-01")]
    )
    with stopped_at(Warehouse, "store_revenue"):
        build_warehouse(raw_tables, namespace)
    summary = {
        model: stats
        for model, *stats in collect_sorted_rows(
            build_warehouse(raw_tables, namespace).summary()
        )
    }
    assert summary["stg_green_trips"] == ["view", 2, Decimal(20)]
    assert summary["trips_unioned"] == ["table", 3, Decimal(30)]
    assert (
        summary["fact_trips"]
        == summary["monthly_zone_revenue"]
        == ["table", 2, Decimal(20)]
    )


def test_refresh_aggregates_only_open_months_and_recovers_from_interruption(
    spark, namespace, raw
):
    warehouse = Warehouse(spark, namespace)
    lookback = timedelta(days=5)
    initial_trips = [make_trip("2019-01-10"), make_trip("2019-03-02")]
    refresh_facts_and_revenue(warehouse, raw(initial_trips), lookback)
    january_files = {
        path
        for path in list_data_files(spark, warehouse.revenue.name)
        if "2019-01-01" in path
    }
    updated_raw_tables = raw(
        [
            *initial_trips,
            make_trip("2019-02-28"),
            make_trip("2019-03-03"),
            make_trip("2019-06-01"),
        ]
    )
    load_facts(
        warehouse.facts, build_facts_from_raw(updated_raw_tables), lookback=lookback
    )
    refresh_facts_and_revenue(warehouse, updated_raw_tables, lookback)
    totals = collect_sorted_rows(
        warehouse.read_revenue(), "revenue_month", "total_monthly_trips"
    )
    assert [(month.month, trip_count) for month, trip_count in totals] == [
        (1, 1),
        (2, 1),
        (3, 2),
        (6, 1),
    ]
    assert len(january_files & list_data_files(spark, warehouse.revenue.name)) == 1


def test_retried_reissue_clears_months_with_no_remaining_trips(spark, namespace, raw):
    duplicate_trip = make_trip("2019-01-31", month="2019-02")
    out_of_range_trip = make_trip("2009-01-01", month="2019-02")
    initial_trips = [
        make_trip("2019-01-31"),
        duplicate_trip,
        out_of_range_trip,
        make_trip(None, month="2019-02"),
        make_trip("2019-03-05"),
    ]
    warehouse = build_star_schema(
        raw(initial_trips, yellow=[make_trip("2019-02-01")]), namespace
    )
    green_table = Table(spark, f"{namespace}.green", RAW_LAYOUT).replace(
        make_raw_trips_df(spark, initial_trips)
    )
    unaffected_files = {
        path
        for path in list_data_files(spark, warehouse.facts.name)
        if "Yellow" in path or "2019-03" in path
    }
    reissued_df = make_raw_trips_df(spark, [make_trip("2019-02-10", total_amount=7.0)])
    with stopped_at(Table, "overwrite_partitions", call=2):
        apply_reissued_files(warehouse, green_table, GREEN_STAGING, reissued_df)
    apply_reissued_files(warehouse, green_table, GREEN_STAGING, reissued_df)
    assert collect_sorted_rows(
        warehouse.read_revenue(),
        "service_type",
        "revenue_month",
        "revenue_monthly_total_amount",
    ) == [
        ("Green", date(2019, 1, 1), Decimal(10)),
        ("Green", date(2019, 2, 1), Decimal(7)),
        ("Green", date(2019, 3, 1), Decimal(10)),
        ("Yellow", date(2019, 2, 1), Decimal(10)),
    ]
    assert len(unaffected_files & list_data_files(spark, warehouse.facts.name)) == 2
    assert green_table.read().count() == 3
