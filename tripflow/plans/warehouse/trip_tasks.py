"""Deduplicate trips and repartition them by fact table partition in a single shuffle.

This requires an upfront scan of the key columns to determine how many tasks each partition needs.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.dedup import deduplicate_by_key
from tripflow.operators.frames import create_literal_df
from tripflow.plans.warehouse import models
from tripflow.sinks.layout import Layout, Partition

TRIP_TASK_KEY = (*models.TIME_FIRST_KEY, "_task")

_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 500_000
_KEY_BUCKETS = 256


def key_hash() -> Column:
    return F.xxhash64(*models.TRIP_KEY)


def count_by_partition(
    layout: Layout, trips: DataFrame
) -> tuple[Counter[Partition], int]:
    """Return the row count of each partition and an upper bound on the number of rows per trip key."""
    columns = layout.partition_columns
    bucket = F.pmod(key_hash(), F.lit(_KEY_BUCKETS))
    bucket_counts = layout.with_period(trips).groupBy(*columns, bucket).count()
    partition_stats = bucket_counts.groupBy(
        *(F.col(name).cast("string") for name in columns)
    ).agg(F.sum("count"), F.max("count"))
    rows = partition_stats.collect()
    return Counter({row[:-2]: row[-2] for row in rows}), max(
        (row[-1] for row in rows), default=0
    )


def repartition_by_trip(
    layout: Layout, trips: DataFrame, row_counts: Counter[Partition]
) -> DataFrame:
    """Allocate dedicated tasks to each table partition by row count, and hash each trip to one of them (``_task``)."""
    spark = trips.sparkSession
    columns = layout.partition_columns
    rows_per_task = min(
        max(
            row_counts.total() // spark.sparkContext.defaultParallelism, _MIN_TASK_ROWS
        ),
        _MAX_TASK_ROWS,
    )
    task_counts = {
        partition: math.ceil(row_count / rows_per_task)
        for partition, row_count in row_counts.most_common()
    }
    task_ranges = create_literal_df(
        spark,
        zip(
            task_counts,
            task_counts.values(),
            accumulate(task_counts.values(), initial=0),
        ),
        {"_partition": "array<string>", "_tasks": "int", "_first_task": "int"},
    )
    df = layout.with_period(trips)
    types = dict(df.dtypes)
    join_conditions = [
        F.col(name).eqNullSafe(F.col("_partition")[index].cast(types[name]))
        for index, name in enumerate(columns)
    ]
    task_id = (F.col("_first_task") + F.pmod(key_hash(), F.col("_tasks"))).cast("int")
    trips_with_task = df.join(F.broadcast(task_ranges), join_conditions, "left").select(
        *trips.columns, task_id.alias("_task")
    )
    return trips_with_task.repartitionById(sum(task_counts.values()) or 1, "_task")


def deduplicate_if_skewed(trips: DataFrame, max_rows_per_key: int) -> DataFrame:
    """Deduplicate early if a skewed trip key could overload the single task that receives all its rows."""
    return models.best_reports(trips) if max_rows_per_key > _MAX_TASK_ROWS else trips


def select_best_reports(
    layout: Layout,
    trips: DataFrame,
    row_counts: Counter[Partition],
    max_rows_per_key: int,
) -> DataFrame:
    """Deduplicate trips and repartition them for writing, using the statistics from :func:`count_by_partition`."""
    if not row_counts:
        return models.best_reports(trips)
    repartitioned = repartition_by_trip(
        layout, deduplicate_if_skewed(trips, max_rows_per_key), row_counts
    )
    return deduplicate_by_key(
        repartitioned, TRIP_TASK_KEY, models.get_dedup_order()
    ).drop("_task")
