"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``. Null key values compare as equal.

    Spark applies a ``row_number() = 1`` filter both before and after the shuffle, so even a heavily
    skewed key shuffles only one row per input task. Sorting is fastest when the highest-cardinality
    key comes first.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
