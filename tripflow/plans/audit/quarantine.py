"""Publish trips that pass the fact table's data quality tests and quarantine the rest for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import cached
from tripflow.plans.audit.suites import WAREHOUSE_SUITE
from tripflow.plans.warehouse.fact_loads import (
    FACT_LAYOUT,
    build_facts_from_raw,
    replace_facts,
)
from tripflow.plans.warehouse.models import build_zone_dimension
from tripflow.quality.checks import with_failed_tests
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawTables


def publish_passing_trips(raw: RawTables, namespace: str) -> DataFrame:
    """Overwrite ``published_trips`` and ``quarantined_trips``, and return their union with a ``status`` column.

    Each trip is written unchanged to exactly one table. The quarantine table adds a ``failed_tests`` column and is
    written first, so no trip is removed from the published table before its failure reason is recorded.
    """
    create_namespace(raw.spark, namespace)
    published = Table(raw.spark, f"{namespace}.published_trips", FACT_LAYOUT)
    quarantined = Table(raw.spark, f"{namespace}.quarantined_trips")
    parent_models = {"dim_zones": build_zone_dimension(raw.zones())}
    with cached(
        with_failed_tests(
            build_facts_from_raw(raw), WAREHOUSE_SUITE["fact_trips"], parent_models
        )
    ) as tested_trips:
        quarantined.replace(
            tested_trips.filter("failed_tests IS NOT NULL").hint("rebalance")
        )
        replace_facts(
            published, tested_trips.filter("failed_tests IS NULL").drop("failed_tests")
        )
    valid_trips = published.read().withColumn("status", F.lit("published"))
    return valid_trips.unionByName(
        quarantined.read().withColumn("status", F.lit("quarantined")),
        allowMissingColumns=True,
    )
