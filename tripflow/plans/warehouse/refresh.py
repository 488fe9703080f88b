"""Refresh selected pickup months of an existing fact table and revenue mart.

The pickup time is part of the trip key, so each month can be recomputed independently.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tripflow.functions.times import TimeWindow, as_datetime, next_month
from tripflow.plans.warehouse import models
from tripflow.plans.warehouse.build import Warehouse
from tripflow.plans.warehouse.fact_loads import (
    FACT_LAYOUT,
    build_facts_from_raw,
    build_partitioned_facts,
    load_facts,
)
from tripflow.quality.schema import enforce_schema
from tripflow.schemas import METERED_SERVICES
from tripflow.sinks.layout import Partition
from tripflow.sources.raw_tables import RawTables


def rebuild_partitions(
    warehouse: Warehouse, staged_trips: DataFrame, partitions: set[Partition]
) -> None:
    """Rebuild the given (service, month) fact and mart partitions. ``staged_trips`` must contain all their records."""
    trips = FACT_LAYOUT.restrict(staged_trips, partitions)
    zones = warehouse.table("dim_zones").read()
    payment_types = warehouse.table("payment_type_lookup").read()
    facts = enforce_schema(
        build_partitioned_facts(models.best_reports(trips), zones, payment_types),
        models.FACT_COLUMNS,
    )
    warehouse.facts.overwrite_partitions(
        warehouse.facts.fit(facts), partitions, shuffle=False
    )
    revenue = models.revenue_by_zone_and_month(warehouse.facts.read(partitions))
    warehouse.revenue.overwrite_partitions(revenue, partitions)


def rebuild_months(
    warehouse: Warehouse, raw: RawTables, first_month: date, last_month: date
) -> None:
    """Backfill a range of pickup months to match a full build, including late-arriving trips."""
    window = TimeWindow.between(first_month.replace(day=1), next_month(last_month))
    partitions = {
        (service.label, str(month))
        for service in METERED_SERVICES
        for month in window.months()
    }
    rebuild_partitions(warehouse, models.LazyModels(raw, window).unioned, partitions)


def refresh_facts_and_revenue(
    warehouse: Warehouse, raw: RawTables, lookback: timedelta = timedelta(0)
) -> None:
    """Load new trips into the fact table and re-aggregate only the months that may have changed.

    Those months are derived from the mart's own latest month, so a run also recovers from earlier
    runs that failed between writing the fact table and the mart.
    """
    load_facts(warehouse.facts, build_facts_from_raw(raw), lookback=lookback)
    mart = warehouse.revenue
    aggregated_months = (
        {month for _, month in mart.partitions() if month} if mart.exists() else set()
    )
    if not aggregated_months:
        warehouse.store_revenue(warehouse.facts.read())
        return
    refresh_start_month = (
        (as_datetime(max(aggregated_months)) - lookback).date().replace(day=1)
    )
    partitions_to_refresh = [
        (service, month)
        for service, month in warehouse.facts.partitions()
        if month and date.fromisoformat(month) >= refresh_start_month
    ]
    mart.overwrite_partitions(
        models.revenue_by_zone_and_month(warehouse.facts.read(partitions_to_refresh))
    )
