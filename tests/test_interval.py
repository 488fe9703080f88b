from datetime import date

import pytest

from tests.builders import at, make_trip, write_lines, write_parquet
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tripflow.functions.times import TimeWindow
from tripflow.plans.interval import expected_sql, queries
from tripflow.plans.interval.run import (
    IntervalTables,
    append_monthly_files,
    run_interval,
    seed_payment_lookup,
)
from tripflow.quality.suite import FailedChecksError
from tripflow.schemas import GREEN


def test_staged_trips_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.stage_trips_interval(spark, data_dir),
        expected_sql.STAGED_TRIPS,
        data_dir,
    )


@pytest.fixture
def folder(tmp_path):
    """Write a January file with the declared schema and a February file with schema drift.

    February stores passenger_count as a double, adds a column and includes a late-arriving January trip.
    """
    write_parquet(
        tmp_path / "green_tripdata_2019-01.parquet",
        [make_trip("2019-01-05"), make_trip("2019-01-20")],
        GREEN.columns,
    )
    drifted_schema = {**GREEN.columns, "passenger_count": "double", "Fee": "double"}
    february = [
        make_trip("2019-02-05", Fee=0.5),
        make_trip("2019-01-21"),
        make_trip("2019-02-06", fare_amount=-8.0),
    ]
    write_parquet(tmp_path / "green_tripdata_2019-02.parquet", february, drifted_schema)
    return str(tmp_path)


def payments(tmp_path, *lines):
    return write_lines(
        tmp_path / "payments.csv", "payment_type_id,payment_type_name", *lines
    )


def test_append_preserves_drifted_columns_and_reports_missing_months(
    spark, namespace, folder
):
    table = IntervalTables(spark, namespace).raw
    window = TimeWindow.between("2019-01-01", "2019-04-01")
    missing_files = append_monthly_files(
        table, folder, [GREEN], window, at("2026-01-01")
    )
    assert [file.name for file in missing_files] == ["green_tripdata_2019-03.parquet"]
    assert collect_sorted_rows(
        table.read().groupBy("file_month").agg({"fee": "max"})
    ) == [
        (date(2019, 1, 1), None),
        (date(2019, 2, 1), 0.5),
    ]


def test_windows_support_out_of_order_runs_and_reruns(
    spark, namespace, folder, tmp_path
):
    tables = IntervalTables(spark, namespace)
    lookup_path = payments(tmp_path, "1,card")

    def run_window(start, end, **options):
        run_interval(
            tables,
            folder,
            lookup_path,
            TimeWindow.between(start, end),
            [GREEN],
            **options,
        )
        return [
            (f"{day:%m-%d}", count)
            for day, count in collect_sorted_rows(
                tables.report.read(), "trip_date", "trip_count"
            )
        ]

    assert run_window("2019-02-01", "2019-03-01") == [("02-05", 1)]
    assert run_window("2019-01-01", "2019-01-10") == [("01-05", 1), ("02-05", 1)]
    assert run_window("2019-01-01", "2019-02-01") == [
        ("01-05", 1),
        ("01-20", 1),
        ("01-21", 1),
        ("02-05", 1),
    ]
    assert run_window("2019-01-01", "2019-02-01", full_refresh=True) == [
        ("01-05", 1),
        ("01-20", 1),
    ]


def test_partial_month_run_fetches_overlapping_file_and_matches_monthly_run(
    spark, namespace, folder, tmp_path
):
    tables = IntervalTables(spark, namespace)
    lookup_path = payments(tmp_path, "1,card")
    window = TimeWindow.between("2019-01-19", "2019-01-23")
    assert (
        run_interval(
            tables, folder, lookup_path, window, [GREEN], fetch_overlapped=True
        )
        == []
    )
    report_rows = collect_sorted_rows(tables.report.read())
    run_interval(
        tables, folder, lookup_path, TimeWindow.of_month(date(2019, 1, 1)), [GREEN]
    )
    assert (
        len(report_rows) == 1
        and collect_sorted_rows(tables.report.read_window("trip_date", window))
        == report_rows
    )


def test_failed_lookup_checks_keep_all_rows_but_duplicate_key_aborts_run(
    spark, namespace, folder, tmp_path
):
    tables = IntervalTables(spark, namespace)
    lookup_path = payments(tmp_path, "1,card", "1,cash", "2,")
    assert len(seed_payment_lookup(tables.payment_lookup, lookup_path)) == 2
    assert tables.payment_lookup.read().count() == 3
    with pytest.raises(FailedChecksError, match="unique on payment_type_id"):
        run_interval(tables, folder, lookup_path, TimeWindow.of_month(date(2019, 1, 1)))
    assert not tables.staged.exists()
