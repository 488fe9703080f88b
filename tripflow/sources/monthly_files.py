"""Source files, one per service and month, named ``<service>_tripdata_<yyyy-MM>.<format>``.

A large month may instead be a folder with that name containing several part files.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.conform import union_by_name
from tripflow.schemas import Service
from tripflow.session import run_concurrently
from tripflow.sources.filesystem import list_names

logger = logging.getLogger(__name__)

PARQUET = "parquet"
GZIP_CSV = "csv.gz"

_NAME_INFIX = "_tripdata_"


class MonthlyFile(NamedTuple):
    service: str
    month: date
    name: str


class FileAvailability(NamedTuple):
    """The files expected in a folder, split into found and missing."""

    found: list[MonthlyFile]
    missing: list[MonthlyFile]


def locate_files(
    spark: SparkSession,
    folder: str,
    services: Sequence[Service],
    months: Sequence[date],
    extension: str,
) -> FileAvailability:
    """Find the file for each service and month with a single folder listing. Missing files are logged."""
    existing_names = list_names(spark, folder)
    availability = FileAvailability([], [])
    for service in services:
        for month in months:
            file = MonthlyFile(
                service.name, month, f"{service.raw_table}_{month:%Y-%m}.{extension}"
            )
            (
                availability.found
                if file.name in existing_names
                else availability.missing
            ).append(file)
        if missing_months := [
            f"{file.month:%Y-%m}"
            for file in availability.missing
            if file.service == service.name
        ]:
            logger.warning(
                "%s has no %s file for %s",
                folder,
                service.raw_table,
                ", ".join(missing_months),
            )
    return availability


def source_file_name() -> Column:
    """Return the name of the monthly file or folder that a row was read from. Only valid on a file scan."""
    # Avoid a regex: this runs for every line, where it would cost more than the decompression.
    path = F.col("_metadata.file_path")
    path_suffix = F.substring_index(path, _NAME_INFIX, -1)
    path_prefix = F.left(path, F.length(path) - F.length(path_suffix))
    return F.concat(
        F.substring_index(path_prefix, "/", -1), F.substring_index(path_suffix, "/", 1)
    )


def parse_service(file_name: Column | str) -> Column:
    return F.substring_index(file_name, "_", 1)


def parse_file_month(file_name: Column | str) -> Column:
    """Parse the month from a file name or path and return its first day."""
    return F.substring(F.substring_index(file_name, _NAME_INFIX, -1), 1, 7).try_cast(
        "date"
    )


def is_service_file(service: Service, path: str) -> bool:
    """Return whether ``path`` is one of the service's monthly files or part files."""
    return path.rpartition(_NAME_INFIX)[0].rpartition("/")[2] == service.name


def read_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Group Parquet files by schema and return one DataFrame per group.

    Spark's ``mergeSchema`` fails when a column is an integer in one month and a double in the next.
    """

    def read_schema(path: str) -> tuple:
        return tuple(spark.read.parquet(path).dtypes)

    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths, run_concurrently(spark, [partial(read_schema, path) for path in paths])
    ):
        paths_by_schema[schema].append(path)
    return [spark.read.parquet(*group) for group in paths_by_schema.values()]


def read_monthly_parquet(
    spark: SparkSession, folder: str, files: Sequence[MonthlyFile]
) -> DataFrame:
    """Read the files, add ``file_month`` and union them by column name, widening types as needed."""
    dfs = read_by_schema(spark, [f"{folder}/{file.name}" for file in files])
    return union_by_name(
        [
            df.withColumn("file_month", parse_file_month("_metadata.file_path"))
            for df in dfs
        ]
    )
