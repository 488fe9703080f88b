"""Helpers for measuring a Spark job's shuffle write and file output metrics."""

from __future__ import annotations

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def measure_shuffle_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle records written, across all threads and streams."""
    return sum(stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, job))


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Like :func:`measure_shuffle_rows`, but return the compressed shuffle write size in bytes."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def measure_output_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Like :func:`measure_shuffle_rows`, but count the rows written to files, including temporary files."""
    return sum(stage.outputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(
    spark: SparkSession, job: Callable[[], object]
) -> list[JavaObject]:
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    job()
    stage_ids = [
        stage_id
        for stage_id in range(first_stage_id, run_marker_stage())
        if context.statusTracker().getStageInfo(stage_id).nonEmpty()
    ]
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
