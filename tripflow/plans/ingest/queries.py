"""Predefined ingestion queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.conform import union_by_name
from tripflow.operators.frames import repartition_for_parallelism
from tripflow.plans.ingest.csv_types import load_typed, detect_schema_drift
from tripflow.sinks.database import default_database
from tripflow.sinks.tables import Table
from tripflow.sources.csv_archive import CsvArchive
from tripflow.sources.raw_tables import read_table
from tripflow.workspace import create_scratch_namespace


def read_archive(spark: SparkSession, data_dir: str) -> CsvArchive:
    """Read the CSV archive from the data directory, where it is already unpacked into headers and lines."""
    return CsvArchive(
        read_table(spark, data_dir, "trip_csv_files"),
        read_table(spark, data_dir, "trip_csv_lines"),
    )


def _read_repartitioned_archive(spark: SparkSession, data_dir: str) -> CsvArchive:
    archive = read_archive(spark, data_dir)
    return CsvArchive(
        archive.files, repartition_for_parallelism(archive.lines, "line_id")
    )


def union_drifted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and reissued green trips by name, keeping all columns and widening types."""
    return union_by_name(
        [
            read_table(spark, data_dir, name)
            for name in ("green_tripdata", "green_tripdata_reissue")
        ]
    )


def csv_typed_read_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive with its declared types, and return the rejects that would fail a strict read."""
    namespace = create_scratch_namespace(spark, "ingest")
    rejects_table = Table(spark, f"{namespace}.csv_rejects")
    load_typed(
        _read_repartitioned_archive(spark, data_dir),
        Table(spark, f"{namespace}.csv_rows"),
        rejects_table,
    )
    return rejects_table.read()


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-to-month changes in the columns and types of the archive's files."""
    return detect_schema_drift(_read_repartitioned_archive(spark, data_dir))
