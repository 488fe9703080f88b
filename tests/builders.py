"""Builders for small test inputs. All trips, messages and books are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.sql_text import schema_ddl
from tripflow.schemas import (
    FHV,
    GREEN,
    PAYMENT_TYPE_COLUMNS,
    YELLOW,
    ZONE_COLUMNS,
    ColumnTypes,
    Service,
)

at = datetime.fromisoformat

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Old Town", "Core"),
    (3, "South", "Airport", "Outer"),
]
PAYMENT_TYPES = [(0, "Not stated"), (1, "Card"), (2, "Cash")]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Mapping | tuple], columns: ColumnTypes) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], **columns: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), schema_ddl(columns))


def make_trip(
    pickup: str | None,
    minutes: float | None = 10,
    month: str | None = None,
    **overrides: object,
) -> dict:
    """Build a raw trip row for any service. ``file_month`` is the pickup month unless ``month`` overrides it."""
    start = at(pickup) if pickup else None
    end = start + timedelta(minutes=minutes) if start and minutes is not None else None
    timestamps = {}
    for service in (GREEN, YELLOW, FHV):
        timestamps |= {service.pickup_time: start, service.dropoff_time: end}
    return {
        **timestamps,
        "file_month": date.fromisoformat(f"{month or pickup[:7]}-01"),
        "dispatching_base_num": "B1",
        "vendorid": 1,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "payment_type": 1,
        "store_and_fwd_flag": "N",
        "trip_distance": 2.0,
        "fare_amount": 8.0,
        "tip_amount": 2.0,
        "total_amount": 10.0,
        **overrides,
    }


def get_raw_columns(service: Service) -> dict[str, str]:
    return {**service.columns, "file_month": "date"}


def make_raw_trips_df(
    spark: SparkSession, rows: Iterable[dict], service: Service = GREEN
) -> DataFrame:
    return make_df(spark, rows, **get_raw_columns(service))


def write_parquet(
    path: Path, rows: Iterable[Mapping | tuple], columns: ColumnTypes
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)
    return str(path)


def write_raw_folder(
    folder: Path, green: Iterable[dict] = (), yellow: Iterable[dict] = ()
) -> str:
    for service, rows in (
        (GREEN, green),
        (YELLOW, yellow),
        (FHV, [make_trip("2019-01-01 08:00")]),
    ):
        write_parquet(
            folder / f"{service.raw_table}.parquet", rows, get_raw_columns(service)
        )
    write_parquet(folder / "taxi_zone_lookup.parquet", ZONES, ZONE_COLUMNS)
    write_parquet(
        folder / "payment_type_lookup.parquet", PAYMENT_TYPES, PAYMENT_TYPE_COLUMNS
    )
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file atomically, gzip-compressing it if the name ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(temp_path.replace(path))


def make_message(pickup: object, location: object = 1, **fields: object) -> str:
    return json.dumps(
        {"lpep_pickup_datetime": pickup, "PULocationID": location, **fields}
    )


def list_data_files(spark: SparkSession, table: str) -> set[str]:
    return set(spark.table(table).inputFiles())
