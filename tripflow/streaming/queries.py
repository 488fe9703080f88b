"""Predefined streaming queries that process the backlog in a data directory, each from a new checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.ranking import rank_top_k, top_k
from tripflow.schemas import GREEN
from tripflow.sinks.layout import Layout
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import read_table, table_path
from tripflow.streaming.lateness import count_dropped_by_delay
from tripflow.streaming.runs import StreamRun
from tripflow.workspace import new_scratch_path, create_scratch_namespace

CANDIDATE_DELAY_SECONDS = (0, 5, 60, 600, 3600, 86_400)


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups that each candidate watermark delay would drop from the five-minute windows."""
    return count_dropped_by_delay(
        read_table(spark, data_dir, "trip_messages"), CANDIDATE_DELAY_SECONDS
    )
