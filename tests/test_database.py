"""Test database loads against an embedded database running in the test JVM."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows
from tripflow.sinks.database import default_database


@pytest.fixture(scope="module")
def database(spark):
    return default_database(spark)


def make_source_df(spark, *passenger_counts):
    return make_df(
        spark,
        [(count, "x") for count in passenger_counts],
        Passenger_Count="double",
        undeclared="string",
    )


def test_restages_rows_duplicated_by_task_retry(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        for attempt_mode in (mode, "append"):
            original_jdbc(writer, url, table, attempt_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace_table("retried", spark.range(3))
    assert collect_sorted_rows(database.read("retried")) == [(0,), (1,), (2,)]


def test_upsert_distinguishes_keys_with_trailing_spaces(spark, database):
    def upsert_and_read(rows, **options):
        database.upsert(
            "totals",
            make_df(spark, rows, zone="string", trips="bigint"),
            ["zone"],
            **options,
        )
        return collect_sorted_rows(database.read("totals"), "zone", "trips")

    upsert_and_read([("Quay", 1), ("Quay ", 2)])
    assert upsert_and_read([("Quay ", 5), ("quay", 3)]) == [
        ("Quay", 1),
        ("Quay ", 5),
        ("quay", 3),
    ]
    assert upsert_and_read(
        [("Quay", 7)], obsolete=make_df(spark, [("Quay ",)], zone="string")
    ) == [("Quay", 7), ("quay", 3)]
    with pytest.raises(Exception, match="duplicate key"):
        database.execute("INSERT INTO totals SELECT * FROM totals")


@pytest.mark.parametrize(
    ("type_name", "values"),
    [
        ("bigint", [1, 2, 3, 4]),
        ("date", [date(2019, 1, day) for day in (1, 2, 3, 4)]),
        (
            "timestamp_ntz",
            [at(f"2019-01-01 10:00:00.{tenth}") for tenth in (0, 1, 2, 3)],
        ),
    ],
)
def test_partitioned_read_returns_each_row_once(spark, database, type_name, values):
    rows = [(value,) for value in (*values, None)]
    database.replace_table("ranged", make_df(spark, rows, v=type_name))
    partitioned_df = database.read("ranged", "v", [values[2], values[1], values[1]])
    assert partitioned_df.rdd.getNumPartitions() == 3
    assert collect_sorted_rows(partitioned_df) == rows
