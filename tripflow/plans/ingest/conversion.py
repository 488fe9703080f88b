"""Convert monthly gzip CSV files to Parquet and load them into one raw table per service.

The monthly Parquet files keep each field as its original string, and a log records the inferred types.
Casting is deferred until the raw table is built, because a later month can widen a numeric column
to string, in which case the original text is needed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.sql_text import schema_ddl
from tripflow.operators.conform import conform_to_schema, merge_schemas
from tripflow.operators.frames import create_literal_df
from tripflow.plans.ingest.csv_types import infer_file_types
from tripflow.plans.warehouse.build import Warehouse, build_star_schema
from tripflow.schemas import METERED_SERVICES, ColumnTypes, Service
from tripflow.session import run_concurrently
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.files import isolated_commit_settings
from tripflow.sinks.tables import Table
from tripflow.sources.csv_archive import CsvArchive, unpack_files
from tripflow.sources.filesystem import list_names
from tripflow.sources.monthly_files import GZIP_CSV, locate_files, parse_file_month
from tripflow.sources.raw_tables import RAW_LAYOUT, RawNamespace
from tripflow.workspace import scratch_space

logger = logging.getLogger(__name__)

_LOG_COLUMNS = {
    "file_name": "string",
    "file_month": "date",
    "row_count": "bigint",
    "rejected_lines": "bigint",
    "csv_bytes": "bigint",
    "columns": "array<struct<column_position: int, column_name: string, inferred_type: string>>",
}
_REJECTED_COLUMNS = {"line_text": "string", "file_name": "string"}
_SPARK_TYPES = {"timestamp": "timestamp_ntz", "empty": "void"}


@dataclass(frozen=True)
class ConvertedFiles:
    """A directory of ``<service>/file_month=<date>`` partitions, ``rejected`` lines and the conversion ``log``."""

    spark: SparkSession
    folder: str

    def log(self) -> DataFrame:
        """Return one row per converted file, with its counts and inferred column types."""
        return self._read("log", _LOG_COLUMNS)

    def rejected_lines(self) -> DataFrame:
        return self._read("rejected", _REJECTED_COLUMNS)

    def convert(
        self, csv_dir: str, services: Sequence[Service], months: Sequence[date]
    ) -> list[str]:
        """Convert the source files that are not yet in the log, and return their names.

        The log is written last, so an interrupted month is not logged and is rewritten on the next run.
        """
        converted_names = {
            row.file_name for row in self.log().select("file_name").collect()
        }
        found_files = locate_files(
            self.spark, csv_dir, services, months, GZIP_CSV
        ).found
        pending_files = [
            file for file in found_files if file.name not in converted_names
        ]
        if not pending_files:
            return []
        with scratch_space(self.spark) as scratch:
            archive = unpack_files(
                self.spark, csv_dir, [file.name for file in pending_files], scratch
            )
            write_tasks = [
                partial(
                    self._write_months,
                    service,
                    archive.only(
                        [f.name for f in pending_files if f.service == service]
                    ),
                )
                for service in {file.service for file in pending_files}
            ]
            log_entries, *_ = run_concurrently(
                self.spark,
                [
                    lambda: scratch.store(_build_log_entries(archive)),
                    partial(self._write_rejected, archive),
                    *write_tasks,
                ],
            )
            log_entries.write.mode("append").options(
                **isolated_commit_settings()
            ).parquet(f"{self.folder}/log")
        return [file.name for file in pending_files]

    def raw_rows(
        self, service: Service, declared_schema: ColumnTypes | None = None
    ) -> DataFrame:
        """Read a service's converted months, cast to ``declared_schema`` or else to the merged inferred types."""
        log_entries = (
            self.log()
            .filter(F.col("file_name").startswith(service.raw_table))
            .orderBy("file_month")
            .collect()
        )
        if rejected_count := sum(entry.rejected_lines for entry in log_entries):
            logger.warning(
                "%d %s lines were rejected; they are in %s/rejected",
                rejected_count,
                service.name,
                self.folder,
            )
        inferred_schema = merge_schemas(
            [_inferred_types(entry) for entry in log_entries]
        )
        text_df = self._read(
            service.name,
            dict.fromkeys(inferred_schema, "string") | {"file_month": "date"},
        )
        committed_df = text_df.filter(
            F.col("file_month").isin(
                [entry.file_month for entry in log_entries if entry.row_count]
            )
        )
        return conform_to_schema(
            committed_df,
            {
                **(inferred_schema or service.columns),
                **(declared_schema or {}),
                "file_month": "date",
            },
        )

    def _write_months(self, service: str, archive: CsvArchive) -> None:
        if columns := archive.column_names():
            text_df = archive.text_rows(columns).withColumn(
                "file_month", parse_file_month("file_name")
            )
            self._overwrite(service, text_df.drop("line_id", "file_name"), "file_month")

    def _write_rejected(self, archive: CsvArchive) -> None:
        rejected_df = archive.rejected_lines().select(*_REJECTED_COLUMNS)
        self._overwrite(
            "rejected", rejected_df.hint("rebalance", "file_name"), "file_name"
        )

    def _overwrite(self, name: str, df: DataFrame, partition_column: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(f"{self.folder}/{name}")

    def _read(self, name: str, columns: ColumnTypes) -> DataFrame:
        if name not in list_names(self.spark, self.folder):
            return create_literal_df(self.spark, [], columns)
        return self.spark.read.schema(schema_ddl(columns)).parquet(
            f"{self.folder}/{name}"
        )


def _build_log_entries(archive: CsvArchive) -> DataFrame:
    column_struct = F.struct("column_position", "column_name", "inferred_type")
    schemas = (
        infer_file_types(archive)
        .groupBy("file_name")
        .agg(F.sort_array(F.collect_list(column_struct)).alias("columns"))
    )
    log_entries = archive.file_totals().join(schemas, "file_name", "left")
    return log_entries.withColumn("file_month", parse_file_month("file_name")).select(
        *_LOG_COLUMNS
    )


def _inferred_types(entry: Row) -> dict[str, str]:
    return {
        name: _SPARK_TYPES.get(inferred_type, inferred_type)
        for _, name, inferred_type in entry.columns or []
    }


def ingest_csv_files(
    converted_files: ConvertedFiles,
    csv_dir: str,
    services: Sequence[Service],
    months: Sequence[date],
    namespace: str,
    *,
    declared_types: bool = False,
) -> RawNamespace:
    """Convert new months, then overwrite each service's raw table with all converted months.

    With ``declared_types``, a service's known columns are cast to their declared types, and invalid
    values become null. Otherwise a single malformed value widens its whole column to string.
    """
    spark = converted_files.spark
    converted_files.convert(csv_dir, services, months)
    create_namespace(spark, namespace)

    def rebuild_raw_table(service: Service) -> None:
        raw_df = converted_files.raw_rows(
            service, service.columns if declared_types else None
        )
        Table(spark, f"{namespace}.{service.raw_table}", RAW_LAYOUT).replace(
            raw_df, shuffle=False
        )

    run_concurrently(
        spark, [partial(rebuild_raw_table, service) for service in services]
    )
    return RawNamespace(spark, namespace)


def build_mart_from_csv(
    converted_files: ConvertedFiles,
    csv_dir: str,
    months: Sequence[date],
    zones: DataFrame,
    payment_types: DataFrame,
    namespace: str,
) -> Warehouse:
    """Run the batch pipeline end to end, from green and yellow CSV files to the revenue mart table."""
    ingest_csv_files(
        converted_files,
        csv_dir,
        METERED_SERVICES,
        months,
        namespace,
        declared_types=True,
    )
    lookups = {"taxi_zone_lookup": zones, "payment_type_lookup": payment_types}
    return build_star_schema(
        RawNamespace(converted_files.spark, namespace, lookups), namespace
    )
