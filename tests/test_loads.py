"""Tests for load strategies across table layouts, including recovery from interrupted writes."""

import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import at, list_data_files, make_df, write_parquet
from tests.comparison import collect_sorted_rows
from tests.faults import stopped_at
from tripflow.functions.times import TimeWindow
from tripflow.session import session_settings
from tripflow.sinks import loads
from tripflow.sinks.catalog import describe_table, list_tables
from tripflow.sinks.compaction import compact
from tripflow.sinks.layout import Layout, Period
from tripflow.sinks.tables import Table

MONTHLY_LAYOUT = Layout(period=Period("month", "time"))
LAYOUTS = {
    "flat": Layout(),
    "by_month": MONTHLY_LAYOUT,
    "by_file": Layout(partition_by=("file",)),
}

JANUARY, LATE_JANUARY, FEBRUARY, UNDATED = STORED = [
    (1, at("2019-01-01 00:00"), "a/1"),
    (2, at("2019-01-31 12:00"), "b"),
    (3, at("2019-02-01 00:00"), "b"),
    (4, None, None),
]


def events(spark, rows):
    return make_df(spark, rows, id="bigint", time="timestamp_ntz", file="string")


def create_events_table(spark, namespace, layout):
    return Table(spark, f"{namespace}.events", layout).replace(events(spark, STORED))


@pytest.fixture(params=LAYOUTS)
def table(request, spark, namespace):
    return create_events_table(spark, namespace, LAYOUTS[request.param])


@pytest.fixture
def monthly(spark, namespace):
    return create_events_table(spark, namespace, MONTHLY_LAYOUT)


def test_merge_upserts_rows_across_partitions(spark, namespace, table):
    batch = [(3, None, "c"), (4, at("2019-03-01"), "c"), (5, at("2019-01-02"), "c")]
    for _ in range(2):
        loads.merge(table, events(spark, batch), ["id"])
        assert collect_sorted_rows(table.read()) == [JANUARY, LATE_JANUARY, *batch]
    assert list_tables(spark, namespace) == ["events"]


def test_merge_rejects_duplicate_keys(spark, monthly):
    with pytest.raises(loads.DuplicateKeyError):
        loads.merge(monthly, events(spark, [(9, None, "c"), (9, None, "d")]), ["id"])
    assert collect_sorted_rows(monthly.read()) == STORED


def test_merge_rewrites_only_affected_partitions(spark, monthly):
    files_before = list_data_files(spark, monthly.name)
    loads.merge(monthly, events(spark, [(3, at("2019-02-01"), "c")]), ["id", "time"])
    assert list_data_files(spark, monthly.name) & files_before == {
        path for path in files_before if "2019-02-01" not in path
    }


def test_delete_insert_replaces_all_rows_with_matching_key(spark, table):
    batch = [(7, None, "b"), (7, None, "b"), (8, None, None)]
    for rows in (batch, batch, []):
        loads.delete_insert(table, events(spark, rows), ["file"])
        assert collect_sorted_rows(table.read()) == [JANUARY, *batch]


def test_replace_interval_preserves_rows_outside_window(spark, table):
    row_in_window = (8, at("2019-01-31 13:00"), "c")
    row_outside_window = (9, at("2019-02-01 00:00"), "c")
    window = TimeWindow.between("2019-01-31 12:00", "2019-02-01")
    for _ in range(2):
        loads.replace_interval(
            table, events(spark, [row_in_window, row_outside_window]), "time", window
        )
        assert collect_sorted_rows(table.read()) == [
            JANUARY,
            FEBRUARY,
            UNDATED,
            row_in_window,
        ]


def test_replace_interval_with_empty_batch_deletes_rows_in_window(spark, table):
    loads.replace_interval(
        table, events(spark, []), "time", TimeWindow.of_month(date(2019, 1, 1))
    )
    assert collect_sorted_rows(table.read()) == [FEBRUARY, UNDATED]
    loads.append(table, events(spark, [JANUARY]))
    assert collect_sorted_rows(table.read()) == [JANUARY, FEBRUARY, UNDATED]


def test_truncate_insert_preserves_table_definition(spark, table):
    table.set_properties({"team": "finance"})
    definition_before = describe_table(spark, table.name)
    loads.truncate_insert(
        table,
        make_df(spark, [("x", 9.0, "b")], unknown="string", ID="double", file="string"),
    )
    assert collect_sorted_rows(table.read()) == [(9, None, "b")]
    loads.truncate_insert(table, events(spark, []))
    assert collect_sorted_rows(table.read()) == []
    assert describe_table(spark, table.name) == definition_before


def test_truncate_insert_keeps_null_partition_for_empty_string_values(spark, namespace):
    table = create_events_table(spark, namespace, LAYOUTS["by_file"])
    loads.truncate_insert(table, events(spark, [(9, None, "")]))
    assert collect_sorted_rows(table.read(), "id") == [(9,)]


def test_append_adds_columns_without_rewriting_files(spark, monthly):
    files_before = list_data_files(spark, monthly.name)
    loads.append(
        monthly,
        make_df(spark, [(9, 0.75)], id="bigint", fee="double"),
        add_columns=True,
    )
    assert collect_sorted_rows(monthly.read()) == [
        *((*row, None) for row in STORED),
        (9, None, None, 0.75),
    ]
    assert files_before < list_data_files(spark, monthly.name)


def test_append_discards_task_output_from_killed_job(
    spark, namespace, tmp_path, monthly
):
    orphan_file = (
        tmp_path
        / namespace
        / "events/_temporary/0/task_1_0001_m_000000/month=2019-01-01/part-0.parquet"
    )
    write_parquet(orphan_file, [(99,)], {"id": "bigint"})
    loads.append(monthly, events(spark, [(9, None, None)]))
    assert collect_sorted_rows(monthly.read()) == [*STORED, (9, None, None)]
    assert not orphan_file.exists()


def test_compaction_writes_one_file_per_partition_and_preserves_rows(spark, table):
    loads.append(table, events(spark, [JANUARY, UNDATED]))
    assert compact(table, small_file_mb=0) == set()
    assert compact(table) == table.layout.partitions_of(
        events(spark, [JANUARY, UNDATED])
    )
    assert len(list_data_files(spark, table.name)) == len(table.partitions())
    assert collect_sorted_rows(table.read()) == [JANUARY, *STORED, UNDATED]


def test_random_loads_match_in_memory_model(spark, namespace):
    rng, expected = random.Random(2), list(STORED)
    table = create_events_table(
        spark, namespace, Layout(("file",), MONTHLY_LAYOUT.period)
    )
    timestamps = [
        at(f"2019-0{month}-{day}") for month in (1, 2, 3) for day in ("01", "15")
    ]
    for _ in range(12):
        ids = rng.sample(range(9), rng.randrange(5))
        batch = [
            (id_, rng.choice([None, *timestamps]), rng.choice([None, "a/1", "b", "c"]))
            for id_ in ids
        ]
        match rng.choice(["id", "id", "time", "file"]):
            case "id":
                loads.merge(table, events(spark, batch), ["id"])
                expected = [row for row in expected if row[0] not in ids] + batch
            case "file":
                loads.delete_insert(table, events(spark, batch), ["file"])
                expected = [
                    row
                    for row in expected
                    if row[2] not in {new_row[2] for new_row in batch}
                ] + batch
            case "time":
                start, end = sorted(rng.sample(timestamps, 2))
                loads.replace_interval(
                    table, events(spark, batch), "time", TimeWindow(start, end)
                )
                times_in_window = {
                    time
                    for _, time, _ in expected + batch
                    if time and start <= time < end
                }
                expected = [
                    row for row in expected if row[1] not in times_in_window
                ] + [row for row in batch if row[1] in times_in_window]
        assert Counter(collect_sorted_rows(table.read())) == Counter(expected)


@pytest.mark.parametrize("step", ["set_properties", "_insert", "_drop_partitions"])
def test_interrupted_merge_can_be_retried(spark, monthly, step):
    batch = [(2, at("2019-01-15"), "c"), (3, at("2019-01-16"), "c")]
    with stopped_at(Table, step):
        loads.merge(monthly, events(spark, batch), ["id"])
    loads.merge(monthly, events(spark, batch), ["id"])
    assert collect_sorted_rows(monthly.read()) == [JANUARY, *batch, UNDATED]


def test_recover_restores_rows_after_interrupted_overwrite(spark, monthly):
    updated_row = (2, at("2019-01-15"), "c")
    with stopped_at(Table, "_insert"):
        loads.merge(monthly, events(spark, [updated_row]), ["id"])
    spark.sql(f"ALTER TABLE {monthly.name} DROP PARTITION (month = '2019-01-01')")
    monthly.recover()
    assert collect_sorted_rows(monthly.read()) == [
        JANUARY,
        updated_row,
        FEBRUARY,
        UNDATED,
    ]


def test_replace_swaps_table_only_after_successful_write(spark, namespace, table):
    with pytest.raises(Exception, match="broken input"):
        table.replace(
            table.read().withColumn("id", F.raise_error("broken input").cast("bigint"))
        )
    assert collect_sorted_rows(table.read()) == STORED
    table.replace(table.read().filter("id > 2"))
    assert collect_sorted_rows(table.read()) == [FEBRUARY, UNDATED]
    assert list_tables(spark, namespace) == ["events"]


def test_partition_overwrite_rejects_incompatible_table_without_data_loss(
    spark, namespace
):
    events(spark, STORED).write.partitionBy("file").saveAsTable(f"{namespace}.theirs")
    for layout, error_pattern in (
        (LAYOUTS["by_file"], "dynamic"),
        (Layout(), "partitioned by"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            loads.delete_insert(
                Table(spark, f"{namespace}.theirs", layout),
                events(spark, [JANUARY]),
                ["file"],
            )
    assert collect_sorted_rows(spark.table(f"{namespace}.theirs")) == STORED
    assert list_tables(spark, namespace) == ["theirs"]


def test_files_are_sorted_by_clustering_column(spark, namespace):
    df = spark.range(2000).selectExpr(
        "hash(id) AS vendor", "date_add(DATE '2024-03-01', int(id % 3)) AS day"
    )
    layout = Layout(period=Period("dropoff_date", "day", "day"), cluster_by=("vendor",))
    files = list_data_files(
        spark, Table(spark, f"{namespace}.clustered", layout).replace(df).name
    )
    assert len(files) == 3
    for path in files:
        vendors = pq.read_table(path)["vendor"].to_pylist()
        assert vendors == sorted(vendors)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(spark, namespace, adaptive):
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, 'cold', 'hot') AS file"
    )
    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    }
    with session_settings(spark, settings):
        table = Table(spark, f"{namespace}.skewed", LAYOUTS["by_file"]).replace(
            skewed_df
        )
    assert sum("file=hot" in path for path in list_data_files(spark, table.name)) >= 4
    assert table.read().count() == 100_000


def test_failed_truncate_insert_leaves_table_unchanged(spark, table):
    failing_df = spark.range(3).select(
        F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error("bad")).alias("id")
    )
    with pytest.raises(Exception, match="bad"):
        loads.truncate_insert(table, failing_df)
    assert collect_sorted_rows(table.read(), "id", "time", "file") == STORED


def test_overwrite_evaluates_input_once(spark, namespace):
    table = create_events_table(spark, namespace, LAYOUTS["by_file"])
    call_count = spark.sparkContext.accumulator(0)

    def get_file_name(_):
        call_count.add(1)
        return "a/1"

    loads.truncate_insert(
        table, spark.range(1).withColumn("file", F.udf(get_file_name)("id"))
    )
    assert (
        collect_sorted_rows(table.read(), "id", "file"),
        table.partitions(),
        call_count.value,
    ) == ([(0, "a/1")], {("a/1",)}, 1)


def test_compaction_uses_target_file_size_and_recovers_from_interruption(
    spark, namespace
):
    df = spark.range(0, 200_000, numPartitions=10).select(
        "id", F.xxhash64("id").alias("noise")
    )
    table = Table(spark, f"{namespace}.noise").replace(df)
    with stopped_at(Table, "_drop_partitions"):
        compact(table, target_file_mb=1)
    assert compact(table, target_file_mb=1) == set()
    assert 2 <= len(list_data_files(spark, table.name)) <= 3
    assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (
        200_000,
        200_000,
    )
