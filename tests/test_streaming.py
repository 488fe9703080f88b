"""Streaming tests covering multiple micro-batches, restarts, replays and watermarks. All messages are synthetic."""

import json
import random
from collections import Counter

import pytest

from tests.builders import (
    PAYMENT_TYPES,
    ZONES,
    at,
    list_data_files,
    make_df,
    make_message,
    make_trip,
    write_lines,
    write_parquet,
    write_raw_folder,
)
from tests.comparison import collect_sorted_rows
from tests.faults import stopped_at
from tests.shuffles import measure_shuffle_rows
from tripflow.plans.warehouse import trip_tasks
from tripflow.plans.warehouse.fact_loads import (
    FACT_LAYOUT,
    build_facts_from_raw,
    read_facts,
    replace_facts,
)
from tripflow.plans.warehouse.models import FACT_COLUMNS, build_zone_dimension
from tripflow.schemas import GREEN, PAYMENT_TYPE_COLUMNS, ZONE_COLUMNS
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawFolder
from tripflow.streaming import fact_stream
from tripflow.streaming.fact_stream import stream_monthly_files, bootstrap_from_batch
from tripflow.streaming.runs import StreamRun

SESSION_COLUMNS = ("session_id", "pulocationid", "trip_count", "session_start")


@pytest.fixture
def send(tmp_path):
    """Return a function that adds a file to the log with one message per pickup time, all on the same day."""

    def write_messages(*pickup_times, **overrides):
        file_index = len(list((tmp_path / "log").iterdir()))
        write_lines(
            tmp_path / "log" / f"{file_index}.txt",
            *(make_message(f"2025-10-01 {time}", **overrides) for time in pickup_times),
        )

    return write_messages


@pytest.fixture
def backlog(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def live(spark, tmp_path):
    yield StreamRun(
        str(tmp_path / "checkpoint"), live=True, interval="100 milliseconds"
    )
    for query in spark.streams.active:
        query.stop()


def collect_by_window(table, column):
    return [
        (f"{start:%H:%M}", value)
        for start, value in collect_sorted_rows(table.read(), "window_start", column)
    ]


def test_stream_updates_trip_only_with_higher_ranked_record(
    spark, namespace, tmp_path, backlog
):
    trips_by_month = {
        "2019-01": [
            make_trip("2019-01-01", 20),
            make_trip("2019-01-02", 10),
            make_trip("2019-01-03", payment_type=None),
        ],
        "2019-02": [
            make_trip("2019-01-01", 10),
            make_trip("2019-01-02", 20),
            make_trip("2019-01-03", payment_type=2),
        ],
    }
    zones_df = build_zone_dimension(make_df(spark, ZONES, **ZONE_COLUMNS))
    payment_types_df = make_df(spark, PAYMENT_TYPES, **PAYMENT_TYPE_COLUMNS)
    table = Table(spark, f"{namespace}.facts", FACT_LAYOUT)
    for month, trips in trips_by_month.items():
        write_parquet(
            tmp_path / "files" / f"green_tripdata_{month}.parquet", trips, GREEN.columns
        )
        query = stream_monthly_files(
            str(tmp_path / "files"), zones_df, payment_types_df, table, backlog
        )
        assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert collect_sorted_rows(
        table.read(), "trip_duration_minutes", "payment_type"
    ) == [(10, 1), (10, 1), (10, 2)]


def test_stream_bootstrapped_from_batch_handles_schema_drift(
    spark, namespace, tmp_path, backlog
):
    initial_trips = [
        make_trip("2019-01-01"),
        make_trip("2019-02-01", payment_type=0),
        make_trip("2019-02-02", payment_type=None),
    ]
    raw_tables = RawFolder(spark, write_raw_folder(tmp_path / "raw", initial_trips))
    table = Table(spark, f"{namespace}.facts", FACT_LAYOUT)
    replace_facts(table, build_facts_from_raw(raw_tables))
    bootstrap_from_batch(table, raw_tables)
    january_files = {
        path for path in list_data_files(spark, table.name) if "=2019-01" in path
    }
    drifted_schema = {**GREEN.columns, "passenger_count": "double", "new_fee": "double"}
    del drifted_schema["ehail_fee"]
    reissued_trips = [
        make_trip("2019-01-01"),
        make_trip("2019-01-09", passenger_count=1.5),
        make_trip("2019-02-01"),
        make_trip("2019-02-02"),
    ]
    write_parquet(
        tmp_path / "files" / "green_tripdata_2019-02_again.parquet",
        reissued_trips,
        drifted_schema,
    )
    write_parquet(
        tmp_path / "files" / "green_tripdata_2019-03.parquet",
        [make_trip("2019-03-01")],
        GREEN.columns,
    )
    stream_args = (
        str(tmp_path / "files"),
        build_zone_dimension(raw_tables.zones()),
        raw_tables.payment_types(),
        table,
        backlog,
    )
    with stopped_at(Table, "overwrite_partitions"):
        stream_monthly_files(*stream_args)
    stream_monthly_files(*stream_args)
    assert collect_sorted_rows(
        table.read(), "pickup_datetime", "passenger_count", "payment_type"
    ) == [
        (at("2019-01-01"), 1, 1),
        (at("2019-01-09"), None, 1),
        (at("2019-02-01"), 1, 0),
        (at("2019-02-02"), 1, 1),
        (at("2019-03-01"), 1, 1),
    ]
    assert dict(table.read().dtypes) == FACT_COLUMNS
    assert january_files and january_files <= list_data_files(spark, table.name)


def test_build_and_stream_shuffle_input_once_without_shuffling_unchanged_trips(
    spark, namespace, tmp_path, backlog
):
    january_trips = [
        make_trip("2019-01-01", pulocationid=location_id) for location_id in range(5000)
    ]
    february_trips = [
        make_trip("2019-02-01", pulocationid=location_id) for location_id in range(5000)
    ]
    raw_tables = RawFolder(spark, write_raw_folder(tmp_path / "raw", january_trips))
    table = Table(spark, f"{namespace}.facts", FACT_LAYOUT)
    source_dir = tmp_path / "files"
    assert (
        5000
        <= measure_shuffle_rows(
            spark,
            lambda: replace_facts(
                table, build_facts_from_raw(raw_tables, count_first=True)
            ),
        )
        < 6000
    )
    write_parquet(
        source_dir / "green_tripdata_2019-02.parquet",
        [*february_trips, make_trip("2019-01-01", 5)],
        GREEN.columns,
    )
    stream_args = (
        str(source_dir),
        build_zone_dimension(raw_tables.zones()),
        raw_tables.payment_types(),
        table,
        backlog,
    )
    assert (
        5000
        <= measure_shuffle_rows(spark, lambda: stream_monthly_files(*stream_args))
        < 6000
    )
    assert Counter(collect_sorted_rows(table.read(), "trip_duration_minutes")) == {
        (10,): 9999,
        (5,): 1,
    }


def test_stream_matches_full_build_when_task_and_broadcast_limits_are_exceeded(
    spark, namespace, tmp_path, backlog, monkeypatch
):
    monkeypatch.setattr(trip_tasks, "_MAX_TASK_ROWS", 20)
    monkeypatch.setattr(fact_stream, "_MAX_BROADCAST_KEYS", 3)
    rng = random.Random(5)
    source_dir = tmp_path / "files"
    all_trips = []
    for month_number, duplicate_count in ((1, 1), (2, 30)):
        month = f"2019-0{month_number}"
        trips = [
            make_trip(
                pickup,
                month=month,
                pulocationid=location_id,
                payment_type=rng.choice([None, 0, 1, 2]),
            )
            for pickup in ("2019-01-01", f"{month}-15", None)
            for location_id in rng.choices([None, *range(20)], k=25)
        ]
        trips += [
            make_trip("2018-12-31", 10 - month_number),
            *[make_trip("2019-01-02")] * duplicate_count,
        ]
        write_parquet(
            source_dir / f"green_tripdata_{month}.parquet", trips, GREEN.columns
        )
        all_trips += trips
    raw_tables = RawFolder(spark, write_raw_folder(tmp_path / "raw", all_trips))
    table = Table(spark, f"{namespace}.facts", FACT_LAYOUT)
    stream_monthly_files(
        str(source_dir),
        build_zone_dimension(raw_tables.zones()),
        raw_tables.payment_types(),
        table,
        backlog,
        1,
    )
    assert Counter(read_facts(table).collect()) == Counter(
        build_facts_from_raw(raw_tables).collect()
    )
