"""Access to the raw trip tables and lookups, whether they are files or catalog tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.frames import union_all
from tripflow.schemas import ALL_SERVICES, Service
from tripflow.sinks.catalog import register_external_table, replace_view
from tripflow.sinks.layout import Layout

# Raw trips are partitioned by source file month so that each file can be reloaded independently.
RAW_LAYOUT = Layout(partition_by=("file_month",))


def raw_layout(service: Service) -> Layout:
    """Return :data:`RAW_LAYOUT` clustered by pickup time, so scans for out-of-range pickups skip most data."""
    return Layout(RAW_LAYOUT.partition_by, cluster_by=(service.pickup_time,))


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def standardize_time_columns(trips_df: DataFrame, service: Service) -> DataFrame:
    """Rename service-specific time columns to ``pickup_datetime`` and ``dropoff_datetime``."""
    return trips_df.withColumnsRenamed(
        {
            service.pickup_time: "pickup_datetime",
            service.dropoff_time: "dropoff_datetime",
        }
    )


class RawTables(ABC):
    """The source tables for the warehouse and most reports."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a raw table as a DataFrame."""

    @abstractmethod
    def catalog_name(self, name: str, namespace: str) -> str:
        """Return the qualified name that a view in ``namespace`` can use to query a raw table."""

    def trips(self, service: Service) -> DataFrame:
        return self.table(service.raw_table)

    def zones(self) -> DataFrame:
        return self.table("taxi_zone_lookup")

    def payment_types(self) -> DataFrame:
        return self.table("payment_type_lookup")

    def combined(self, services: Sequence[Service], *columns: str) -> DataFrame:
        """Union the trips of several services, selecting the given shared columns.

        In addition to the raw columns, ``pickup_datetime``, ``dropoff_datetime``, ``service``
        (such as ``green``) and ``service_type`` (such as ``Green``) are available.
        """
        return union_all(
            standardize_time_columns(self.trips(service), service)
            .withColumns(
                {"service": F.lit(service.name), "service_type": F.lit(service.label)}
            )
            .select(*columns)
            for service in services
        )


class RawFolder(RawTables):
    """Raw tables stored as ``<name>.parquet`` in one folder. Each table's files are listed once, on first use."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark)
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.data_dir, name)
        return self._opened[name]

    def catalog_name(self, name: str, namespace: str) -> str:
        external_table = f"{namespace}.source_{name}"
        register_external_table(
            self.spark, external_table, table_path(self.data_dir, name)
        )
        return external_table


class RawNamespace(RawTables):
    """Raw tables in one catalog namespace. ``lookups`` overrides individual tables by name."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        lookups: Mapping[str, DataFrame] | None = None,
    ) -> None:
        super().__init__(spark)
        self.namespace = namespace
        self.lookups = lookups or {}

    def table(self, name: str) -> DataFrame:
        return (
            self.lookups[name]
            if name in self.lookups
            else self.spark.table(f"{self.namespace}.{name}")
        )

    def catalog_name(self, name: str, namespace: str) -> str:
        return f"{self.namespace}.{name}"


class RawAsOf(RawTables):
    """A point-in-time view of the raw tables, limited to monthly files up to and including ``last_month``."""

    def __init__(self, current: RawTables, last_month: date) -> None:
        super().__init__(current.spark)
        self.current = current
        self.last_month = last_month

    def table(self, name: str) -> DataFrame:
        return self.current.table(name).filter(self._delivered_sql(name))

    def catalog_name(self, name: str, namespace: str) -> str:
        view = f"{namespace}.earlier_{name}"
        source_table = self.current.catalog_name(name, namespace)
        replace_view(
            self.spark,
            view,
            f"SELECT * FROM {source_table} WHERE {self._delivered_sql(name)}",
        )
        return view

    def _delivered_sql(self, name: str) -> str:
        is_monthly = any(name == service.raw_table for service in ALL_SERVICES)
        return f"file_month <= DATE '{self.last_month}'" if is_monthly else "true"
