"""Profile every column of a table in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.casts import FLOATING_TYPES
from tripflow.functions.sketches import distinct_sketch
from tripflow.functions.sql_text import identifier


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` with ``row_count``, ``missing_count`` and ``distinct_estimate``.

    Null and NaN count as missing; empty strings do not. Only the distinct count is approximate.
    """
    profiles = [_column_profile(name, type_name) for name, type_name in df.dtypes]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _column_profile(name: str, type_name: str) -> Column:
    column = F.col(identifier(name))
    is_missing = (
        column.isNull() | F.isnan(column)
        if type_name in FLOATING_TYPES
        else column.isNull()
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(is_missing).alias("missing_count"),
        F.hll_sketch_estimate(distinct_sketch(column, where=~is_missing)).alias(
            "distinct_estimate"
        ),
    )
