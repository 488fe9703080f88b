"""Build and materialize the warehouse models in a namespace."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import AMOUNT_SUM_TYPE, sum_amounts
from tripflow.functions.times import TimeWindow
from tripflow.operators.conform import conform_to_schema
from tripflow.operators.frames import union_all
from tripflow.plans.warehouse import models
from tripflow.plans.warehouse.fact_loads import (
    FACT_LAYOUT,
    build_facts_from_raw,
    load_facts,
    replace_facts,
)
from tripflow.plans.warehouse.staging import STAGING_MODELS
from tripflow.schemas import PAYMENT_TYPE_COLUMNS, ZONE_COLUMNS
from tripflow.session import run_concurrently
from tripflow.sinks.catalog import create_namespace, describe_table
from tripflow.sinks.layout import Layout
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawTables

REVENUE_LAYOUT = Layout(
    partition_by=("service_type", "revenue_month"), small_partitions=True
)
REVENUE_KEY = ("pickup_zone", "revenue_month", "service_type")

MODEL_NAMES = (
    "stg_green_trips",
    "stg_yellow_trips",
    "stg_fhv_trips",
    "taxi_zone_lookup",
    "payment_type_lookup",
    "trips_unioned",
    "trips_deduplicated",
    "dim_zones",
    "fact_trips",
    "dim_vendors",
    "monthly_zone_revenue",
)

DEVELOPMENT_WINDOW = TimeWindow.between("2019-01-01", "2019-02-01")


@dataclass(frozen=True)
class Warehouse:
    """Read and write access to the materialized models in a namespace."""

    spark: SparkSession
    namespace: str

    def table(self, model: str) -> Table:
        layout = {
            "fact_trips": FACT_LAYOUT,
            "monthly_zone_revenue": REVENUE_LAYOUT,
        }.get(model, Layout())
        return Table(self.spark, f"{self.namespace}.{model}", layout)

    @property
    def facts(self) -> Table:
        return self.table("fact_trips")

    @property
    def revenue(self) -> Table:
        return self.table("monthly_zone_revenue")

    def store(self, model: str, df: DataFrame) -> DataFrame:
        """Overwrite a model's table with ``df`` and read it back in the same column order."""
        return self.table(model).replace(df).read().select(*df.columns)

    def store_revenue(self, facts: DataFrame) -> DataFrame:
        """Rebuild the revenue mart from ``facts`` and return it."""
        return self.store(
            "monthly_zone_revenue", models.revenue_by_zone_and_month(facts)
        )

    def store_vendors(self) -> DataFrame:
        """Rebuild the vendor dimension from the stored fact table and return it."""
        return self.store(
            "dim_vendors", models.build_vendor_dimension(self.facts.read())
        )

    def read_revenue(self) -> DataFrame:
        df = self.revenue.read()
        return df.select(*REVENUE_KEY, *df.drop(*REVENUE_KEY).columns)

    def models(self) -> dict[str, DataFrame]:
        """Return the existing models by name. :func:`build_star_schema` does not create the intermediate ones."""
        return {
            model: table.read()
            for model in MODEL_NAMES
            if (table := self.table(model)).exists()
        }

    def summary(self) -> DataFrame:
        """Return each existing model's materialization (view or table), row count and total amount."""
        return union_all(
            self._summarize(model, df) for model, df in self.models().items()
        )

    def _summarize(self, model: str, df: DataFrame) -> DataFrame:
        is_view = describe_table(self.spark, self.table(model).name)["type"] == "VIEW"
        amount_columns = [
            name
            for name in ("total_amount", "revenue_monthly_total_amount")
            if name in df.columns
        ]
        return df.agg(
            F.lit(model).alias("model"),
            F.lit("view" if is_view else "table").alias("stored_as"),
            F.count("*").alias("row_count"),
            (
                sum_amounts(amount_columns[0])
                if amount_columns
                else F.lit(None).cast(AMOUNT_SUM_TYPE)
            ).alias("total_amount"),
        )


def build_warehouse(
    raw: RawTables,
    namespace: str,
    *,
    full_refresh: bool = False,
    lookback: timedelta = timedelta(0),
    strict: bool = False,
) -> Warehouse:
    """Build all eleven models. Only the fact table is loaded incrementally; set ``full_refresh`` to rebuild it too.

    Each table is swapped in only once it is fully written, so an interrupted build is safe to rerun.
    """
    spark = raw.spark
    create_namespace(spark, namespace)
    warehouse = Warehouse(spark, namespace)

    def build_unioned_trips() -> DataFrame:
        green, yellow, _ = (
            staging.create_view(
                spark,
                raw.catalog_name(staging.service.raw_table, namespace),
                namespace,
                strict=strict,
            )
            for staging in STAGING_MODELS
        )
        return warehouse.store("trips_unioned", models.union_trips(green, yellow))

    unioned, zones, payment_types = run_concurrently(
        spark, [build_unioned_trips, *_build_lookup_load_tasks(warehouse, raw)]
    )
    trips = warehouse.store(
        "trips_deduplicated", models.deduplicate_trips(unioned, payment_types)
    )
    facts = models.build_trip_facts(FACT_LAYOUT.gather(trips), zones)
    load_facts(warehouse.facts, facts, lookback=lookback, full_refresh=full_refresh)
    _store_marts(warehouse)
    return warehouse


def build_star_schema(
    raw: RawTables, namespace: str, window: TimeWindow | None = None
) -> Warehouse:
    """Rebuild the lookups, dimensions, fact table and mart without materializing the intermediate models.

    Pass a ``window`` of pickup times, such as :data:`DEVELOPMENT_WINDOW`, to build a small subset
    for development. Nothing outside ``namespace`` is written.
    """
    create_namespace(raw.spark, namespace)
    warehouse = Warehouse(raw.spark, namespace)
    facts = build_facts_from_raw(raw, window)
    run_concurrently(
        raw.spark,
        [
            lambda: replace_facts(warehouse.facts, facts),
            *_build_lookup_load_tasks(warehouse, raw),
        ],
    )
    _store_marts(warehouse)
    return warehouse


def store_zones(warehouse: Warehouse, zone_lookup: DataFrame) -> DataFrame:
    """Overwrite the zone lookup table, rebuild the zone dimension from it, and return the dimension."""
    lookup = warehouse.store(
        "taxi_zone_lookup", conform_to_schema(zone_lookup, ZONE_COLUMNS)
    )
    return warehouse.store("dim_zones", models.build_zone_dimension(lookup))


def _build_lookup_load_tasks(
    warehouse: Warehouse, raw: RawTables
) -> list[Callable[[], DataFrame]]:
    return [
        lambda: store_zones(warehouse, raw.zones()),
        lambda: warehouse.store(
            "payment_type_lookup",
            conform_to_schema(raw.payment_types(), PAYMENT_TYPE_COLUMNS),
        ),
    ]


def _store_marts(warehouse: Warehouse) -> None:
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.store_revenue(warehouse.facts.read()),
            warehouse.store_vendors,
        ],
    )
