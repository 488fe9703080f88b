"""Helpers for creating, combining and caching DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.sql_text import schema_ddl
from tripflow.schemas import ColumnTypes
from tripflow.session import session_settings

# Without this, a cached DataFrame keeps all its shuffle partitions, however small, and writes one file for each.
_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_MIN_TASK_BYTES = 512 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, regardless of column order."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: ColumnTypes
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, embedded as a literal so reading it needs no Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed_rows = F.from_json(
        F.lit(rows_json), f"array<struct<{schema_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. An unknown size is reported as a very large value."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ahead of expensive processing if the input files are too small to use all cores.

    A single task reads a whole Parquet row group, which can hold gigabytes of JSON in compressed form.
    An input large enough to have one row group per core is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, *unique_key)
        if num_tasks > 1 and size_bytes < num_cores * _ROW_GROUP_BYTES
        else df
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse its result.

    The optimizer inlines an ordinary expression into every filter it pushes down, but it cannot
    inline the output of a generator.
    """
    return F.explode(F.array(expr))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    with session_settings(df.sparkSession, _COALESCE_CACHED_PARTITIONS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
