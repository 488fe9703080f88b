"""Load one time window from monthly files through staging into the daily report.

The raw table is append-only. Staging deduplicates and, like the report, overwrites only the window,
so windows can be backfilled or rerun in any order, including after an interrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import TimeWindow, time_literal
from tripflow.operators.conform import union_by_name
from tripflow.operators.frames import create_literal_df
from tripflow.plans.interval.steps import (
    AMOUNT_COLUMNS,
    STAGED_KEY,
    clean_trips,
    build_daily_report,
)
from tripflow.quality.checks import NonNegative, NotNull, Unique, UniqueCombination
from tripflow.quality.suite import describe_failures, assert_suite_passes, run_suite
from tripflow.schemas import METERED_SERVICES, PAYMENT_TYPE_COLUMNS, Service
from tripflow.session import run_concurrently
from tripflow.sinks import loads
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.layout import Layout, Period
from tripflow.sinks.tables import Table
from tripflow.sources.lookup_csv import read_typed_csv
from tripflow.sources.monthly_files import (
    PARQUET,
    MonthlyFile,
    locate_files,
    read_monthly_parquet,
)
from tripflow.sources.raw_tables import standardize_time_columns

logger = logging.getLogger(__name__)

PAYMENT_LOOKUP_COLUMNS = {"payment_type_id": "bigint", "payment_type_name": "string"}

PAYMENT_KEY_CHECKS = [Unique("payment_type_id"), NotNull("payment_type_id")]
PAYMENT_CHECKS = [*PAYMENT_KEY_CHECKS, NotNull("payment_type_name")]
STAGING_CHECKS = [
    *map(NotNull, STAGED_KEY),
    UniqueCombination.of(*STAGED_KEY),
    *map(NonNegative, AMOUNT_COLUMNS),
]
REPORT_CHECKS = [NonNegative("trip_count")]

_PICKUP_MONTH_LAYOUT = Layout(period=Period("pickup_month", "pickup_datetime"))
_REPORT_MONTH_LAYOUT = Layout(
    period=Period("trip_month", "trip_date"), small_partitions=True
)


@dataclass(frozen=True)
class IntervalTables:
    """The four tables of the daily report pipeline within a namespace."""

    spark: SparkSession
    namespace: str

    @property
    def payment_lookup(self) -> Table:
        return Table(self.spark, f"{self.namespace}.payment_lookup")

    @property
    def raw(self) -> Table:
        return Table(self.spark, f"{self.namespace}.raw_trips", _PICKUP_MONTH_LAYOUT)

    @property
    def staged(self) -> Table:
        return Table(self.spark, f"{self.namespace}.staged_trips", _PICKUP_MONTH_LAYOUT)

    @property
    def report(self) -> Table:
        return Table(self.spark, f"{self.namespace}.trips_report", _REPORT_MONTH_LAYOUT)


def seed_payment_lookup(table: Table, csv_path: str) -> list[str]:
    """Overwrite the lookup table from a CSV file. Check failures are logged and returned; no rows are dropped."""
    lookup_df = table.replace(
        read_typed_csv(table.spark, csv_path, PAYMENT_LOOKUP_COLUMNS)
    ).read()
    failures = describe_failures(
        run_suite({table.name: lookup_df}, {table.name: PAYMENT_CHECKS})
    )
    for failure in failures:
        logger.warning(failure)
    return failures


def append_monthly_files(
    table: Table,
    folder: str,
    services: Sequence[Service],
    window: TimeWindow,
    extracted_at: datetime,
) -> list[MonthlyFile]:
    """Append all rows and columns of the files whose month starts in the window, and return the missing files."""
    spark = table.spark
    source_files = locate_files(spark, folder, services, window.months(), PARQUET)
    batches = []
    for service in services:
        service_files = [
            file for file in source_files.found if file.service == service.name
        ]
        if service_files:
            df = read_monthly_parquet(spark, folder, service_files)
        else:
            df = create_literal_df(spark, [], {**service.columns, "file_month": "date"})
        lineage = {
            "taxi_type": F.lit(service.name),
            "extracted_at": time_literal(extracted_at),
        }
        batches.append(standardize_time_columns(df, service).withColumns(lineage))
    # Skip the shuffle: nearly all rows of a monthly file already belong to one partition.
    loads.append(table, union_by_name(batches), add_columns=True, shuffle=False)
    return source_files.missing


def stage_window(
    table: Table, raw_df: DataFrame, payment_types: DataFrame, window: TimeWindow
) -> DataFrame:
    """Overwrite a pickup time window in the staging table, then validate and return the written rows."""
    loads.replace_interval(
        table, clean_trips(raw_df, payment_types), "pickup_datetime", window
    )
    staged_df = table.read_window("pickup_datetime", window)
    assert_suite_passes({table.name: staged_df}, {table.name: STAGING_CHECKS})
    return staged_df


def report_window(table: Table, staged_df: DataFrame, window: TimeWindow) -> None:
    """Overwrite a date window in the report table, then validate the written rows."""
    loads.replace_interval(table, build_daily_report(staged_df), "trip_date", window)
    assert_suite_passes(
        {table.name: table.read_window("trip_date", window)},
        {table.name: REPORT_CHECKS},
    )


def run_interval(
    tables: IntervalTables,
    folder: str,
    payment_csv_path: str,
    window: TimeWindow,
    services: Sequence[Service] = METERED_SERVICES,
    *,
    full_refresh: bool = False,
    fetch_overlapped: bool = False,
) -> list[MonthlyFile]:
    """Ingest, stage and report one window of whole days, and return the missing source files.

    By default, only files for months that start within the window are fetched, so consecutive windows load each
    file once. ``fetch_overlapped`` also fetches the month containing the window start, as daily or weekly runs need.
    ``full_refresh`` first drops the raw, staging and report tables, removing the data for all windows.
    """
    if not window.is_whole_days:
        raise ValueError(
            "The report is daily, so its window must start and end at midnight"
        )
    create_namespace(tables.spark, tables.namespace)
    if full_refresh:
        for table in (tables.report, tables.staged, tables.raw):
            table.drop()

    def load_payment_types() -> DataFrame:
        lookup = tables.payment_lookup
        if seed_payment_lookup(lookup, payment_csv_path):
            assert_suite_passes(
                {lookup.name: lookup.read()}, {lookup.name: PAYMENT_KEY_CHECKS}
            )
        return lookup.read().toDF(*PAYMENT_TYPE_COLUMNS)

    now = datetime.now(UTC).replace(tzinfo=None)
    fetch_window = window.from_month_start() if fetch_overlapped else window
    payment_types, missing_files = run_concurrently(
        tables.spark,
        [
            load_payment_types,
            lambda: append_monthly_files(
                tables.raw, folder, services, fetch_window, now
            ),
        ],
    )
    staged_df = stage_window(
        tables.staged,
        tables.raw.read_window("pickup_datetime", window),
        payment_types,
        window,
    )
    report_window(tables.report, staged_df, window)
    return missing_files
