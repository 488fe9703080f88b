"""Lookup joins that broadcast the lookup table only if it passes a size check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import estimate_size_bytes

MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    return estimate_size_bytes(df) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a small DataFrame, so hot keys on the other side of the join are never shuffled.

    A larger DataFrame falls back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def join_lookup(
    df: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    column_mapping: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add the columns in ``column_mapping`` (output name to lookup column) from the matching lookup row.

    Unmatched rows get nulls, or are dropped if ``how`` is ``inner``. The lookup is deduplicated to the minimum
    row per key, so the join never fans out and Spark can eliminate it when its columns are unused.
    """
    values = F.struct(
        *(F.col(source_col).alias(name) for name, source_col in column_mapping.items())
    )
    deduped_df = lookup_df.groupBy(F.col(lookup_key).alias("_lookup_key")).agg(
        F.min(values).alias("_values")
    )
    flattened_df = deduped_df.select("_lookup_key", "_values.*")
    return df.join(
        broadcast_if_small(flattened_df), F.col(join_key) == F.col("_lookup_key"), how
    ).drop("_lookup_key")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other_df.select(
        *(F.col(key).alias(f"_their_{key}") for key in join_keys)
    ).distinct()
    return df.join(
        other_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_their_{key}")) for key in join_keys],
        how,
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, join_keys, "left_semi")


def anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, join_keys, "left_anti")
