"""Smoke tests for every CLI command, using a few synthetic trips."""

import json
import shlex
from datetime import date

import pytest

from tests.builders import (
    make_message,
    get_raw_columns,
    make_trip,
    write_lines,
    write_parquet,
    write_raw_folder,
)
from tests.comparison import collect_sorted_rows
from tripflow.cli import main
from tripflow.schemas import GREEN
from tripflow.sinks.database import default_database

TRIPS = [
    make_trip("2019-01-05 08:00"),
    make_trip("2019-02-05 08:00", trip_distance=7.0),
]


@pytest.fixture
def run(spark, namespace, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory and ``NS`` to its namespace."""
    write_raw_folder(tmp_path / "raw", TRIPS, TRIPS[:1])
    write_lines(
        tmp_path / "zones.csv",
        "LocationID,Borough,Zone,service_zone",
        "1,North,Harbour,Core",
        "2,South,Pier,",
    )
    write_lines(tmp_path / "payments.csv", "payment_type,description", "1,Card")
    return lambda command: main(
        shlex.split(command.replace("@", f"{tmp_path}/").replace("NS", namespace)),
        spark,
    )


@pytest.fixture
def count(spark, namespace):
    return lambda table: spark.table(f"{namespace}.{table}").count()


def write_csv_months(folder):
    header = "VendorID,lpep_pickup_datetime,PULocationID,total_amount"
    for month in ("2019-01", "2019-02"):
        write_lines(
            folder / f"green_tripdata_{month}.csv.gz",
            header,
            f"1,{month}-05 08:00:00,1,10.5",
        )


def test_exit_code_reflects_data_test_results(run, count, tmp_path, capsys):
    assert run("build --raw @raw --namespace NS --strict") == 0
    assert run("test --namespace NS") == 0
    write_raw_folder(
        tmp_path / "later", [*TRIPS, make_trip("2019-03-01", pulocationid=99)]
    )
    run("update-facts --raw @later --namespace NS --lookback-days 2")
    assert run("test --namespace NS") == 1
    assert (count("fact_trips"), count("test_report")) == (4, 33)
    assert "relationships" in capsys.readouterr().out


def test_report_command_rejects_fixed_date_reports(run, capsys):
    with pytest.raises(SystemExit):
        run("report top_pickup_zone --data-dir @raw")
    assert "invalid choice" in capsys.readouterr().err


def test_dev_build_and_reports(spark, run, count, tmp_path):
    run("dev-build --raw @raw --namespace NS")
    assert count("fact_trips") == 2
    with pytest.raises(SystemExit, match="lacks stg_green_trips"):
        run("test --namespace NS")
    assert (run("test --namespace NS --stored-only"), count("test_report")) == (0, 22)
    run("report service_month_trips --data-dir @raw --output @totals")
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 3


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        ("trip-lengths --month 2019-02 --short-miles 7", "|2019-02-05|7.0|"),
        ("top-zone --service yellow --day 2019-01-05", "|Harbour|10.000|"),
        ("largest-tip --month 2019-01 --zone Harbour", "|OldTown|2.0|"),
        ("zone-traffic --zones 'Old Town' Nowhere", "|2|OldTown|0|2|"),
    ],
)
def test_raw_trip_queries_print_expected_results(run, capsys, question, answer):
    run(f"{question} --raw @raw")
    assert answer in capsys.readouterr().out.replace(" ", "")


def test_compacts_updated_facts_and_queries_mart(run, count, tmp_path, capsys):
    run("dev-build --raw @raw --namespace NS")
    write_raw_folder(tmp_path / "later", [make_trip("2019-01-06")])
    run("update-facts --raw @later --namespace NS")
    run("compact-facts --namespace NS")
    run("best-zone --namespace NS --year 2019")
    output = capsys.readouterr().out
    assert "Compacted partitions: 1" in output
    assert "Harbour" in output
    assert count("fact_trips") == 3


def test_rebuild_months_loads_late_trips_missed_by_incremental_update(
    spark, namespace, run, tmp_path
):
    def get_monthly_trip_counts():
        return collect_sorted_rows(
            spark.table(f"{namespace}.monthly_zone_revenue"),
            "service_type",
            "total_monthly_trips",
        )

    run("dev-build --raw @raw --namespace NS")
    write_raw_folder(
        tmp_path / "later", [*TRIPS, make_trip("2019-01-02", month="2019-02")]
    )
    run("update --raw @later --namespace NS")
    assert get_monthly_trip_counts() == [("Green", 1), ("Green", 1), ("Yellow", 1)]
    run(
        "rebuild-months --raw @later --namespace NS --first-month 2019-01 --last-month 2019-01"
    )
    assert get_monthly_trip_counts() == [("Green", 1), ("Green", 2)]


def test_freshness_fails_only_on_errors(run):
    assert run("freshness --raw @raw --at 2019-01-03") == 0
    assert (
        run("freshness --raw @raw --at 2019-01-03 --warn-hours 1 --error-hours 2") == 1
    )


def test_csv_pipeline_and_reissue(spark, namespace, run, count, tmp_path):
    write_csv_months(tmp_path / "csv")
    ingest_args = "--csv-folder @csv --parquet-folder @parquet --namespace NS --first-month 2019-01"
    lookup_args = "--zones-csv @zones.csv --payments-csv @payments.csv"
    run(f"ingest-csv {ingest_args} --last-month 2019-01 --services green")
    run(f"seed-lookups {lookup_args} --namespace NS")
    assert (count("green_tripdata"), count("taxi_zone_lookup")) == (1, 2)
    run(f"csv-to-mart {ingest_args} --last-month 2019-02 {lookup_args}")
    write_parquet(
        tmp_path / "reissued.parquet",
        [make_trip("2019-02-09", total_amount=3.0)],
        get_raw_columns(GREEN),
    )
    run(
        "reissue --input @reissued.parquet --service green --raw-namespace NS --namespace NS"
    )
    totals = collect_sorted_rows(
        spark.table(f"{namespace}.monthly_zone_revenue"),
        "revenue_month",
        "revenue_monthly_total_amount",
    )
    assert totals == [(date(2019, 1, 1), 10.5), (date(2019, 2, 1), 3)]


def test_backfill(run, count, tmp_path):
    write_csv_months(tmp_path / "csv")
    run(
        "backfill --csv-folder @csv --first-month 2019-02 --last-month 2019-03 --namespace NS"
    )
    assert (count("green_tripdata"), count("backfill_log")) == (1, 4)


def test_csv_check(run, count, tmp_path):
    write_lines(
        tmp_path / "csv" / "green_tripdata_2019-01.csv.gz",
        "VendorID,extra",
        "1.5,0.5",
        "1",
    )
    run(
        "check-csv --csv-folder @csv --first-month 2019-01 --last-month 2019-01 --namespace NS"
    )
    assert (count("csv_rows"), count("csv_rejects")) == (1, 2)


def test_ingests_json_with_arbitrary_schema(
    spark, namespace, run, count, tmp_path, capsys
):
    write_lines(
        tmp_path / "events.json",
        '{"tags": [1, 2]}',
        '{"tags": [1, 2]}',
        "",
        '{"cut',
        "7",
        '["x"]',
    )
    for load_id in (1, 2, 2):
        run(
            f"ingest-json --input @events.json --table events --load-id {load_id} --namespace NS"
        )
    assert spark.table(f"{namespace}.events").select("_row_id").distinct().count() == 8
    assert (count("events"), count("events__tags"), count("events__items")) == (8, 8, 2)
    assert "Unreadable lines: 1" in capsys.readouterr().out


def test_database_loads(spark, run):
    database = default_database(spark)
    run(
        f"load-green-trips --input @raw/green_tripdata.parquet --jdbc-url '{database.url}' --chunk-size 1"
    )
    run(f"load-zones --zones-csv @zones.csv --jdbc-url '{database.url}'")
    assert database.read("green_trips").count() == database.read("zones").count() == 2


def test_api_ingestion(run, count, tmp_path):
    write_lines(tmp_path / "page1", '[{"Tip_Amt": 1}]')
    write_lines(tmp_path / "keys.txt", "k1", "")
    write_lines(
        tmp_path / "k1", json.dumps({"k1": {"authors": [{"name": "A"}, {"name": "B"}]}})
    )
    run("ingest-trip-api --url file://@page{page} --connections 2 --namespace NS")
    run(
        "ingest-book-api --url file://@{keys} --keys @keys.txt --connections 2 --namespace NS"
    )
    assert (count("taxi_trips"), count("books__authors")) == (1, 2)


def test_layouts_and_load_strategies(run, count, tmp_path):
    input_arg = "--input @raw/green_tripdata.parquet"
    run(
        f"rebalance {input_arg} --service green --zones-csv @zones.csv --output @even --files 1 --day 2019-01-05"
    )
    assert len(list((tmp_path / "even").glob("*.parquet"))) == 1
    run(f"partition-trips {input_arg} --service green --table NS.by_dropoff")
    assert count("by_dropoff") == 2
    for strategy, expected in (
        ("append", 2),
        ("append --add-columns", 4),
        ("interval --key lpep_pickup_datetime --window 2019-01-01 2019-02-01", 3),
        ("merge --key lpep_pickup_datetime", 2),
    ):
        run(
            f"load-batch {strategy} {input_arg} --table NS.loaded --partition-by file_month"
        )
        assert count("loaded") == expected
    with pytest.raises(SystemExit, match="needs --key"):
        run(f"load-batch merge {input_arg} --table NS.loaded")


def test_jobs_over_monthly_parquet_files(run, count, tmp_path):
    write_parquet(
        tmp_path / "files" / "green_tripdata_2019-01.parquet", TRIPS, GREEN.columns
    )
    write_lines(tmp_path / "names.csv", "payment_type_id,payment_type_name", "1,card")
    run(
        "daily-report --folder @files --payments-csv @names.csv --start 2019-01-01 --end 2019-02-01 --namespace NS"
    )
    run(
        "stream-facts --folder @files --zones-csv @zones.csv --payments-csv @payments.csv --table NS.f --checkpoint @c"
    )
    assert (count("trips_report"), count("f")) == (1, 2)


def test_publish_and_consume(run, count, tmp_path, capsys):
    run("publish --input @raw/green_tripdata.parquet --destination @log")
    run("count-long-trips --source @log")
    assert "|2             |1         |" in capsys.readouterr().out
    for i, job in enumerate(
        ["decode", "pickups", "sessions", "tips", "zone-totals --zones-csv @zones.csv"]
    ):
        run(
            f"stream-{job} --source @log --table NS.result{i} --checkpoint @checkpoint{i}"
        )
        assert count(f"result{i}") == 2
    columns = {
        "message_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "payload": "string",
    }
    write_parquet(
        tmp_path / "log.parquet",
        [(1, TRIPS[0]["pickup_datetime"], make_message("2019-01-05 08:00:00"))],
        columns,
    )
    run(
        "stream-lateness --source @log.parquet --table NS.lateness --checkpoint @checkpoint"
    )
    assert count("lateness") == 1
