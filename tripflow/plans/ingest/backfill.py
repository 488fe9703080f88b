"""Backfill a range of monthly CSV files directly into typed tables, overwriting one partition per month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.times import month_range
from tripflow.operators.frames import create_literal_df, union_all
from tripflow.plans.ingest.csv_types import parse_typed_rows
from tripflow.schemas import Service
from tripflow.session import run_concurrently
from tripflow.sinks import loads
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.tables import Table
from tripflow.sources.csv_archive import CsvArchive, unpack_files
from tripflow.sources.monthly_files import (
    GZIP_CSV,
    MonthlyFile,
    locate_files,
    parse_file_month,
)
from tripflow.sources.raw_tables import RAW_LAYOUT
from tripflow.workspace import scratch_space

_LOG_KEY = ["service", "file_month"]
_LOG_COLUMNS = {
    "service": "string",
    "file_month": "date",
    "file_name": "string",
    "status": "string",
    "rejected_lines": "bigint",
    "csv_bytes": "bigint",
}


@dataclass(frozen=True)
class Backfill:
    """Backfills one table per service in a namespace and logs the requested months."""

    spark: SparkSession
    namespace: str

    def table(self, service: Service) -> Table:
        return Table(self.spark, f"{self.namespace}.{service.raw_table}", RAW_LAYOUT)

    @property
    def log(self) -> Table:
        return Table(self.spark, f"{self.namespace}.backfill_log")

    def run(
        self,
        csv_dir: str,
        services: Sequence[Service],
        first_month: date,
        last_month: date,
    ) -> None:
        """Overwrite only the given months from their source files. Missing files are logged and skipped."""
        create_namespace(self.spark, self.namespace)
        found_files, missing_files = locate_files(
            self.spark,
            csv_dir,
            services,
            month_range(first_month, last_month),
            GZIP_CSV,
        )
        log_entries = [(*file, "missing", 0, 0) for file in missing_files]
        if found_files:
            with scratch_space(self.spark) as scratch:
                archive = unpack_files(
                    self.spark, csv_dir, [file.name for file in found_files], scratch
                )
                write_tasks = [
                    partial(self._store, service, archive, found_files)
                    for service in services
                ]
                totals, *_ = run_concurrently(
                    self.spark, [archive.file_totals().collect, *write_tasks]
                )
            file_stats = {
                row.file_name: (row.rejected_lines, row.csv_bytes) for row in totals
            }
            log_entries += [
                (*file, "loaded", *file_stats[file.name]) for file in found_files
            ]
        loads.delete_insert(
            self.log, create_literal_df(self.spark, log_entries, _LOG_COLUMNS), _LOG_KEY
        )

    def report(self, services: Sequence[Service]) -> DataFrame:
        """Return each logged month's status, row count, rejected line count, size and yearly row count."""
        log_df = self.log.read().filter(
            F.col("service").isin([service.name for service in services])
        )
        service_dfs = [
            table.read().select(F.lit(service.name).alias("service"), "file_month")
            for service in services
            if (table := self.table(service)).exists()
        ]
        row_counts = (
            union_all([log_df.select(*_LOG_KEY).limit(0), *service_dfs])
            .groupBy(*_LOG_KEY)
            .count()
        )
        year_window = Window.partitionBy("service", F.year("file_month"))
        return (
            log_df.join(row_counts, _LOG_KEY, "left")
            .withColumn("row_count", F.zeroifnull("count"))
            .select(
                *_LOG_KEY,
                "file_name",
                "status",
                "row_count",
                "rejected_lines",
                "csv_bytes",
            )
            .withColumn("year_row_count", F.sum("row_count").over(year_window))
        )

    def _store(
        self, service: Service, archive: CsvArchive, found_files: Sequence[MonthlyFile]
    ) -> None:
        service_files = [file for file in found_files if file.service == service.name]
        service_archive = archive.only([file.name for file in service_files])
        columns = list(
            dict.fromkeys([*service.columns, *service_archive.column_names()])
        )
        lineage = {
            "service": F.lit(service.name),
            "file_month": parse_file_month("file_name"),
        }
        typed_df = (
            parse_typed_rows(service_archive, columns)
            .withColumns(lineage)
            .drop("line_id", "file_name")
        )
        table = self.table(service)
        if table.exists():
            table.add_columns_of(typed_df)
            table.overwrite_partitions(
                table.fit(typed_df),
                [(str(file.month),) for file in service_files],
                shuffle=False,
            )
        else:
            table.replace(typed_df, shuffle=False)
