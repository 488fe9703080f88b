"""Update the warehouse after monthly source files are reissued."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.plans.warehouse import models
from tripflow.plans.warehouse.build import Warehouse
from tripflow.plans.warehouse.fact_loads import FACT_LAYOUT
from tripflow.plans.warehouse.refresh import rebuild_partitions
from tripflow.plans.warehouse.staging import StagingModel
from tripflow.sinks.layout import Partition
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RAW_LAYOUT


def apply_reissued_files(
    warehouse: Warehouse, raw_table: Table, staging: StagingModel, reissued: DataFrame
) -> set[Partition]:
    """Replace files in one service's raw table and rebuild the affected fact and mart partitions.

    A file can contain pickups from other months, and a trip may have duplicates in an unchanged file.
    Every pickup month with a removed or added row is therefore recomputed from all raw rows, which
    gives the same result as a full rebuild. Returns the affected (service, month) partitions.

    The raw table is overwritten last so that a retry can still determine which months lose rows.
    """
    if raw_table.layout.partition_columns != RAW_LAYOUT.partition_columns:
        raise ValueError(f"{raw_table.name} must be partitioned by file_month")
    added = raw_table.fit(reissued)
    file_months = RAW_LAYOUT.partitions_of(added)
    removed = raw_table.read(file_months)
    unchanged = raw_table.read(raw_table.partitions() - file_months)

    def stage_trips(raw_trips: DataFrame) -> DataFrame:
        return models.tag_service(staging.rows(raw_trips), staging)

    affected_partitions = FACT_LAYOUT.partitions_of(
        stage_trips(removed.unionByName(added))
    )
    if affected_partitions:
        rebuild_partitions(
            warehouse, stage_trips(unchanged.unionByName(added)), affected_partitions
        )
    raw_table.overwrite_partitions(added)
    return affected_partitions
