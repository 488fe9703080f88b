"""Full and incremental loads of the trip fact table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import TimeWindow, time_literal
from tripflow.plans.warehouse.models import (
    FACT_COLUMNS,
    LazyModels,
    enrich_trips,
    build_trip_facts,
)
from tripflow.plans.warehouse.trip_tasks import select_best_reports, count_by_partition
from tripflow.quality.schema import enforce_schema
from tripflow.schemas import ColumnTypes
from tripflow.sinks import loads
from tripflow.sinks.layout import Layout, Period
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawTables

FACT_LAYOUT = Layout(
    partition_by=("service_type",), period=Period("pickup_month", "pickup_datetime")
)

# trip_id alone is unique. It determines the other two columns, which let a merge prune partitions.
FACT_MERGE_KEY = ("trip_id", "service_type", "pickup_datetime")

# While a load is in progress, this table property holds the watermark: the latest pickup time before the load.
_LOAD_WATERMARK_PROPERTY = "tripflow.loading_after"


def build_partitioned_facts(
    trips: DataFrame, zones: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Build fact rows from deduplicated trips, repartitioned by table partition to avoid small files.

    IDs and names double the row size, so they are added after the shuffle.
    """
    return build_trip_facts(
        enrich_trips(FACT_LAYOUT.gather(trips), payment_types), zones
    )


def build_facts_from_raw(
    raw: RawTables, window: TimeWindow | None = None, *, count_first: bool = False
) -> DataFrame:
    """Build facts as in :func:`build_partitioned_facts` from raw trips, optionally within a pickup time window.

    ``count_first`` eagerly scans the keys to avoid one of two shuffles, which is worthwhile if all rows are written.
    """
    models = LazyModels(raw, window)
    if count_first:
        deduplicated = select_best_reports(
            FACT_LAYOUT,
            models.unioned,
            *count_by_partition(FACT_LAYOUT, models.unioned),
        )
        return build_trip_facts(
            enrich_trips(deduplicated, raw.payment_types()), models.zones
        )
    return build_partitioned_facts(
        models.best_reports, models.zones, raw.payment_types()
    )


def read_facts(table: Table) -> DataFrame:
    """Read the fact table, selecting the declared columns in schema order."""
    return table.read().select(*FACT_COLUMNS)


def replace_facts(
    table: Table, facts: DataFrame, declared: ColumnTypes = FACT_COLUMNS
) -> None:
    """Overwrite the table with already repartitioned facts. A schema violation leaves the table unchanged."""
    table.replace(enforce_schema(facts, declared), shuffle=False)


def get_latest_pickup(table: Table) -> datetime | None:
    """Return the latest pickup time in the table, scanning only the most recent non-empty month."""
    dated_partitions = [partition for partition in table.partitions() if partition[-1]]
    for month in sorted(
        {partition[-1] for partition in dated_partitions}, reverse=True
    ):
        month_facts = table.read(
            [partition for partition in dated_partitions if partition[-1] == month]
        )
        latest_pickup = month_facts.agg(F.max("pickup_datetime")).first()[0]
        if latest_pickup:
            return latest_pickup
    return None


def load_facts(
    table: Table,
    facts: DataFrame,
    *,
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
    declared: ColumnTypes = FACT_COLUMNS,
) -> None:
    """Upsert the trips picked up after the table's latest pickup time minus ``lookback``.

    ``facts`` must already be deduplicated and repartitioned. Spark pushes the time filter down to the raw scan,
    so older trips are dropped before deduplication. Late-arriving trips outside the lookback window are skipped
    until the next full refresh. Newly declared columns are added, and are null in existing rows.
    """
    if lookback < timedelta(0):
        raise ValueError("The lookback must not be negative")
    if full_refresh or not table.exists():
        replace_facts(table, facts, declared)
        return
    facts = enforce_schema(facts, declared)
    table.recover()
    table.add_columns_of(facts)
    if saved_watermark := table.properties().get(_LOAD_WATERMARK_PROPERTY):
        # The interrupted load may have written any subset of its trips, so upsert all of them by ID.
        loads.delete_insert(
            table,
            facts.filter(_picked_up_after(saved_watermark, lookback)),
            FACT_MERGE_KEY,
        )
    elif watermark := get_latest_pickup(table):
        table.set_properties({_LOAD_WATERMARK_PROPERTY: watermark.isoformat()})
        _merge_recent(table, facts, watermark, lookback)
    else:
        loads.delete_insert(table, facts, FACT_MERGE_KEY)
    table.remove_property(_LOAD_WATERMARK_PROPERTY)


def _merge_recent(
    table: Table, facts: DataFrame, watermark: datetime, lookback: timedelta
) -> None:
    """Upsert the lookback window and append newer trips, whose IDs must be new since they include the pickup time."""
    is_new = _picked_up_after(watermark)
    if lookback:
        loads.delete_insert(
            table,
            facts.filter(_picked_up_after(watermark, lookback) & ~is_new),
            FACT_MERGE_KEY,
        )
    loads.append(table, facts.filter(is_new), shuffle=False)


def _picked_up_after(
    watermark: datetime | str, lookback: timedelta = timedelta(0)
) -> Column:
    return F.col("pickup_datetime") > time_literal(watermark) - F.lit(lookback)
