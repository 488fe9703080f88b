"""Cumulative aggregates over an entire DataFrame that avoid moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reverse_cumulative_min(
    df: DataFrame, position_col: str, value_col: str, block_size: int = 4096
) -> DataFrame:
    """Replace ``value_col`` with the minimum non-null value at the same or any higher ``position_col``.

    Positions must be distinct integers. Blocks of adjacent positions are processed in parallel, and
    only one row per block goes through the unpartitioned window.
    """
    df = df.withColumn("_block", F.floor(F.col(position_col) / block_size))
    higher_blocks_window = Window.orderBy(F.desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher_block_mins = (
        df.groupBy("_block")
        .agg(F.min(value_col).alias(value_col))
        .select("_block", F.min(value_col).over(higher_blocks_window).alias("_carried"))
    )
    min_within_block = F.min(value_col).over(
        Window.partitionBy("_block").orderBy(F.desc(position_col))
    )
    return (
        df.join(higher_block_mins, "_block")
        .withColumn(value_col, F.least(min_within_block, "_carried"))
        .drop("_block", "_carried")
    )
