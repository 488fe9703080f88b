"""Freshness checks for source data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import time_literal

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


def check_freshness(
    df: DataFrame,
    column: str,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one row per check time with ``checked_at``, the ``newest`` timestamp, ``age_hours`` and ``status``.

    The status is ``pass``, ``warn`` or ``error``. A source with no non-null timestamps gets ``error``.
    """
    if error_after < warn_after:
        raise ValueError("The error limit must not be shorter than the warning limit")
    age = F.col("checked_at") - F.col("newest")
    status = (
        F.when(age <= F.lit(warn_after), "pass")
        .when(age <= F.lit(error_after), "warn")
        .otherwise("error")
    )
    return (
        df.agg(F.max(column).alias("newest"))
        .select(
            F.explode(F.array(*map(time_literal, check_times))).alias("checked_at"),
            "newest",
        )
        .withColumns(
            {
                "age_hours": age.cast("decimal(18,6)").cast("double") / 3600,
                "status": status,
            }
        )
    )
