"""Top-k rankings and percentages of total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.workspace import materialize


def top_k(df: DataFrame, order_by: Sequence[Column], k: int = 1) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``. Each task keeps its local top ``k``, avoiding a global sort."""
    return df.orderBy(*order_by).limit(k)


def rank_top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return :func:`top_k` with a 1-based rank in ``place``. The window only processes those ``k`` rows."""
    return top_k(df, order_by, k).withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    )


def share_of_total(df: DataFrame, category_col: str, count_col: str) -> DataFrame:
    """Return each category's count, ``percentage`` of all rows and rank (``place``).

    Null counts as a category and sorts last among ties. Categories may be high-cardinality free text, so they are
    sorted in range partitions and materialized. Only one summary row per partition goes through the global window
    and is broadcast.
    """
    counts_df = df.groupBy(category_col).agg(F.count("*").alias(count_col))
    sorted_df = counts_df.orderBy(F.desc(count_col), F.asc_nulls_last(category_col))
    position_cols = {
        "_range": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(position_cols), "ranked_categories")
    cumulative_window = Window.orderBy("_range")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = numbered_df.groupBy("_range").agg(
        (F.sum(F.count("*")).over(cumulative_window) - F.max("_number")).alias(
            "_shift"
        ),
        F.sum(F.sum(count_col)).over(unbounded_window).alias("_total"),
    )
    return numbered_df.join(F.broadcast(offsets_df), "_range").select(
        category_col,
        count_col,
        percentage(F.col(count_col), F.col("_total")).alias("percentage"),
        (F.col("_number") + F.col("_shift")).cast("int").alias("place"),
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for counts, rounded half up to two decimals without floating-point error."""
    part = part.cast("decimal(19,0)")
    total = total.cast("decimal(19,0)")
    basis_points = F.call_function("div", part * 20_000 + total, total * 2)
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
