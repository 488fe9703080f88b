"""Approximate distinct counts in constant memory per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog buckets give a standard error of 0.8% and use at most 16 KB.
LOG2_BUCKETS = 14


def distinct_sketch(*columns: Column | str, where: Column | None = None) -> Column:
    """Aggregate the distinct combinations of ``columns`` into a HyperLogLog sketch, over rows matching ``where``.

    Sketches can be merged with ``hll_union_agg`` and read with ``hll_sketch_estimate``.
    """
    hashed = F.xxhash64(*columns)
    return F.hll_sketch_agg(
        hashed if where is None else F.when(where, hashed), LOG2_BUCKETS
    )
