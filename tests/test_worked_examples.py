"""Test audits and reports on synthetic trips against hand-calculated results or another job's output."""

from datetime import date, timedelta
from decimal import Decimal

from tests.builders import (
    ZONES,
    at,
    make_df,
    make_raw_trips_df,
    make_trip,
    write_raw_folder,
)
from tests.comparison import collect_sorted_rows
from tripflow.plans.audit import late_trips, reconciliation
from tripflow.plans.audit.quarantine import publish_passing_trips
from tripflow.plans.reports import raw_trips as reports
from tripflow.plans.warehouse.fact_loads import (
    FACT_LAYOUT,
    build_facts_from_raw,
    load_facts,
)
from tripflow.plans.warehouse.models import FACT_COLUMNS, LazyModels
from tripflow.schemas import GREEN, ZONE_COLUMNS
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawAsOf, RawFolder, standardize_time_columns

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)


def test_predicted_missed_trips_match_incremental_loads(spark, namespace, tmp_path):
    late_rows = [
        make_trip(pickup, month="2019-02")
        for pickup in ("2019-01-28", "2019-01-02", None)
    ]
    raw = RawFolder(
        spark,
        write_raw_folder(
            tmp_path / "raw",
            [make_trip("2019-01-30"), make_trip("2019-02-10"), *late_rows],
        ),
    )
    predicted = collect_sorted_rows(
        late_trips.count_missed_trips_by_lookback(raw, [0, 7])
    )
    assert predicted == [(0, 5, 3), (7, 5, 2)]
    for lookback_days, trip_count, missed_count in predicted:
        table = Table(spark, f"{namespace}.facts_{lookback_days}", FACT_LAYOUT)
        for month in (JANUARY, FEBRUARY):
            load_facts(
                table,
                build_facts_from_raw(RawAsOf(raw, month)),
                lookback=timedelta(days=lookback_days),
            )
        assert table.read().count() == trip_count - missed_count


def test_reconciliation_detects_missing_fact_row(spark, tmp_path):
    green_rows = [
        make_trip("2019-01-01"),
        make_trip("2019-01-01", 20),
        make_trip("2019-01-02"),
        make_trip("2019-01-03", vendorid=None),
    ]
    models = LazyModels(RawFolder(spark, write_raw_folder(tmp_path, green_rows)))
    count_columns = ("raw_rows", "no_vendor_rows", "duplicate_rows", "fact_rows")
    assert collect_sorted_rows(
        reconciliation.reconcile_layers(models.raw, models.facts), *count_columns
    ) == [(4, 1, 1, 2)]
    incomplete_df = models.facts.filter("day(pickup_datetime) = 1")
    assert collect_sorted_rows(
        reconciliation.reconcile_layers(models.raw, incomplete_df), *count_columns
    ) == [(4, 1, 1, 1)]


def test_audit_compares_totals_with_sum_of_charges(spark, tmp_path):
    green_rows = [
        make_trip("2019-01-01", total_amount=total) for total in (10.0, 12.5, 9.0, None)
    ]
    audit_df = reconciliation.audit_totals(
        RawFolder(spark, write_raw_folder(tmp_path, green_rows))
    )
    assert collect_sorted_rows(audit_df) == [
        ("green", JANUARY, 1, 1, 1, 1, Decimal("1.5"))
    ]


def test_corrected_row_counts_as_removed_and_added(spark):
    original_rows = [
        make_trip("2019-01-01"),
        make_trip("2019-01-01"),
        make_trip("2019-01-02"),
        make_trip("2019-02-01"),
    ]
    reissued_rows = [
        make_trip("2019-01-01"),
        make_trip("2019-01-02", total_amount=14.0),
    ]
    changes_df = reconciliation.compare_reissue(
        make_raw_trips_df(spark, original_rows), make_raw_trips_df(spark, reissued_rows)
    )
    assert collect_sorted_rows(changes_df) == [(JANUARY, 1, 1, 2, Decimal(-6))]


def test_quarantine_lists_all_failed_tests_in_declaration_order(
    spark, namespace, tmp_path
):
    green_rows = [
        make_trip("2019-01-01", dolocationid=None),
        make_trip(None, month="2019-01", total_amount=None, dolocationid=99),
    ]
    trips_df = publish_passing_trips(
        RawFolder(spark, write_raw_folder(tmp_path / "raw", green_rows)), namespace
    )
    assert collect_sorted_rows(trips_df, "status", "failed_tests") == [
        ("published", None),
        (
            "quarantined",
            "not_null:pickup_datetime,not_null:total_amount,relationships:dropoff_location_id",
        ),
    ]
    assert (
        dict(spark.table(f"{namespace}.published_trips").drop("pickup_month").dtypes)
        == FACT_COLUMNS
    )


def test_reports_on_raw_trips(spark):
    rows = [
        make_trip("2019-01-01 00:00", trip_distance=1.0),
        make_trip(
            "2019-01-01 23:59", trip_distance=100.0, tip_amount=7.0, dolocationid=3
        ),
        make_trip(
            "2019-01-01 12:00", pulocationid=2, total_amount=19.0, tip_amount=9.0
        ),
        make_trip("2019-01-31 23:59", trip_distance=99.0),
        make_trip("2019-02-01 00:00", trip_distance=0.5, tip_amount=50.0),
    ]
    trips_df = standardize_time_columns(make_raw_trips_df(spark, rows), GREEN)
    zones_df = make_df(spark, ZONES, **ZONE_COLUMNS)
    assert collect_sorted_rows(reports.count_short_trips(trips_df, JANUARY)) == [(4, 1)]
    assert collect_sorted_rows(reports.find_longest_trip_day(trips_df, JANUARY)) == [
        (date(2019, 1, 31), 99.0)
    ]
    assert collect_sorted_rows(
        reports.find_highest_grossing_zone(trips_df, zones_df, JANUARY)
    ) == [("Harbour", Decimal(20))]
    assert collect_sorted_rows(
        reports.find_largest_tip_dropoff(trips_df, zones_df, "Harbour", JANUARY)
    ) == [("Airport", 7.0)]
    least_frequent_df = reports.find_least_frequent_pickup_locations(trips_df, zones_df)
    assert collect_sorted_rows(least_frequent_df, "trip_count", "pickup_zone") == [
        (1, "Old Town"),
        (4, "Harbour"),
    ]
    zone_counts_df = reports.count_trips_by_zone(
        trips_df, zones_df, ["Old Town", "Airport"]
    )
    assert collect_sorted_rows(zone_counts_df) == [
        (2, "Old Town", 1, 4),
        (3, "Airport", 0, 1),
    ]
