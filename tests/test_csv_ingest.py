"""Tests for ingesting monthly CSV files from disk. All data, including the malformed lines, is synthetic."""

from datetime import date

import pytest

from tests.builders import list_data_files, write_lines
from tests.comparison import collect_sorted_rows
from tests.faults import stopped_at
from tripflow.plans.ingest.backfill import Backfill
from tripflow.plans.ingest.conversion import ConvertedFiles, ingest_csv_files
from tripflow.plans.ingest.csv_types import RejectedValuesError, load_typed
from tripflow.schemas import GREEN
from tripflow.sinks.tables import Table
from tripflow.sources.csv_archive import unpack_files
from tripflow.workspace import ScratchFolder

JANUARY, FEBRUARY, MARCH = MONTHS = [date(2019, month, 1) for month in (1, 2, 3)]


def file_name(month):
    return f"green_tripdata_{month:%Y-%m}.csv.gz"


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "csv"
    write_lines(
        folder / file_name(JANUARY),
        "VendorID,fare_amount,extra",
        "1,10000000.50,1",
        "",
        "1,2",
    )
    write_lines(
        folder / file_name(FEBRUARY), "extra,FARE_AMOUNT,airport_fee", "0.5,#ERR,1.25"
    )
    return folder


@pytest.fixture
def converted(spark, tmp_path):
    return ConvertedFiles(spark, str(tmp_path / "parquet"))


def unpack_months(spark, folder, *months):
    return unpack_files(
        spark,
        str(folder),
        [file_name(month) for month in months],
        ScratchFolder(f"{folder}_scratch"),
    )


def test_later_month_widens_types_and_preserves_raw_strings(
    folder, converted, namespace
):
    january_df = ingest_csv_files(
        converted, str(folder), [GREEN], [JANUARY], namespace
    ).trips(GREEN)
    assert collect_sorted_rows(january_df) == [(1, 10000000.5, 1, JANUARY)]
    write_lines(folder / file_name(JANUARY), "finished months are not read again")
    combined_df = ingest_csv_files(
        converted, str(folder), [GREEN], MONTHS, namespace
    ).trips(GREEN)
    assert [type_name for _, type_name in combined_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "double",
        "date",
    ]
    assert collect_sorted_rows(combined_df) == [
        (1, "10000000.50", 1.0, None, JANUARY),
        (None, "#ERR", 0.5, 1.25, FEBRUARY),
    ]
    assert collect_sorted_rows(converted.rejected_lines()) == [
        ("1,2", file_name(JANUARY))
    ]
    assert converted.convert(str(folder), [GREEN], MONTHS) == []


def test_partially_written_months_are_reconverted(folder, converted):
    with stopped_at(ConvertedFiles, "_write_rejected"):
        converted.convert(str(folder), [GREEN], MONTHS)
    assert converted.raw_rows(GREEN).count() == 0
    assert converted.convert(str(folder), [GREEN], MONTHS) == [
        file_name(JANUARY),
        file_name(FEBRUARY),
    ]
    assert converted.raw_rows(GREEN).count() == 2


def test_multipart_month_drops_only_header_rows(spark, tmp_path):
    month_dir = tmp_path / "csv" / file_name(MARCH)
    write_lines(month_dir / "a.csv.gz", "id,fee", "1,2", "id,fee")
    write_lines(month_dir / "b.csv.gz", "id,fee", "3,")
    raw_df = unpack_months(spark, month_dir.parent, MARCH).text_rows(["fee", "id"])
    assert collect_sorted_rows(raw_df, "id", "fee") == [
        ("1", "2"),
        ("3", None),
        ("id", "fee"),
    ]
    write_lines(month_dir / "c.csv.gz", "4,5")
    with pytest.raises(ValueError, match="same header"):
        unpack_months(spark, month_dir.parent, MARCH)


def test_empty_file_yields_no_rows(folder, converted):
    write_lines(folder / file_name(MARCH))
    converted.convert(str(folder), [GREEN], [MARCH])
    assert collect_sorted_rows(
        converted.log(), "file_month", "row_count", "csv_bytes"
    ) == [(MARCH, 0, 0)]
    assert converted.raw_rows(GREEN).count() == 0


def test_strict_load_writes_rejects_without_creating_target_table(
    spark, folder, namespace
):
    archive = unpack_months(spark, folder, FEBRUARY)
    target_table = Table(spark, f"{namespace}.typed")
    rejects_table = Table(spark, f"{namespace}.rejects")
    with pytest.raises(RejectedValuesError):
        load_typed(archive, target_table, rejects_table, strict=True)
    assert collect_sorted_rows(rejects_table.read(), "column_name", "raw_value") == [
        ("fare_amount", "#ERR")
    ]
    assert not target_table.exists()
    load_typed(archive, target_table, rejects_table)
    assert collect_sorted_rows(target_table.read(), "extra", "fare_amount") == [
        (0.5, None)
    ]


def test_backfill_replaces_only_the_requested_months(spark, folder, namespace):
    backfill = Backfill(spark, namespace)
    backfill.run(str(folder), [GREEN], JANUARY, JANUARY)
    january_files = list_data_files(spark, backfill.table(GREEN).name)
    backfill.run(str(folder), [GREEN], FEBRUARY, MARCH)
    assert collect_sorted_rows(
        backfill.table(GREEN).read(), "file_month", "airport_fee"
    ) == [(JANUARY, None), (FEBRUARY, 1.25)]
    write_lines(folder / file_name(FEBRUARY), "extra")
    backfill.run(str(folder), [GREEN], FEBRUARY, FEBRUARY)
    assert list_data_files(spark, backfill.table(GREEN).name) == january_files
    assert collect_sorted_rows(
        backfill.report([GREEN]).drop("service", "file_name")
    ) == [
        (JANUARY, "loaded", 1, 1, 48, 1),
        (FEBRUARY, "loaded", 0, 0, 6, 1),
        (MARCH, "missing", 0, 0, 0, 1),
    ]
