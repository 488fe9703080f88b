"""DataFrame helpers for balancing work across a cluster and checkpointing multi-step jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.frames import estimate_size_bytes, create_literal_df
from tripflow.operators.lookups import is_small
from tripflow.session import session_settings
from tripflow.workspace import ScratchFolder, scratch_space

# A step's shuffle files are unused once it is materialized. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MIN_TASK_BYTES = 512 * 1024
_SPLIT_BYTES = 4 * 1024 * 1024
_BROADCAST_BYTES = 1024 * 1024
_MAX_HOT_KEYS = 10_000
_FILTER_WORDS = 2**19


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Provide scratch space on shared storage for a job that materializes each of its steps.

    Losing an executor then recomputes only part of one step, and local disks hold one step's shuffle files at a time.
    """
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_space(
        spark
    ) as scratch:
        yield scratch


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input whose files are too small to split across the cores. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _SPLIT_BYTES
        else df
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    uses: str,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = 2_000,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` with one row per ``key``, salting hot keys to handle skew.

    ``uses`` names the lookup column with the approximate number of ``df`` rows per key. The 10,000 hottest keys
    are salted by hashing the ``spread_by`` column of ``df``; any other key has less than 0.01% of the rows.
    A lookup whose files total at most 1 MiB is broadcast instead.
    """
    if is_small(lookup_df, _BROADCAST_BYTES):
        return df.join(F.broadcast(lookup_df), key, how)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        lookup_df.filter(F.col(uses) > rows_per_salt)
        .orderBy(F.desc(uses), key)
        .limit(_MAX_HOT_KEYS)
    )
    salts_per_hot_key = F.least(
        F.ceil(F.col(uses) / rows_per_salt), F.lit(4 * shuffle_partitions)
    )
    salts_df = F.broadcast(
        hot_keys_df.select(key, salts_per_hot_key.cast("int").alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(salts_df, key, "left").withColumn(
        "_salt", F.pmod(F.hash(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(salts_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the materialized ``keys`` and rows whose key definitely is not.

    Only the first DataFrame then needs to be shuffled for a join. Membership is tested with a broadcast Bloom filter
    fixed at 2 ** 25 bits. Beyond tens of millions of keys, it saturates and every row goes to the first DataFrame.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.hash(key).bitwiseAND(63)
    )
    bloom_df = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def semi_join_wide(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys`` on ``key``.

    The result is exact; a Bloom filter drops most unmatched rows before the shuffle.
    """
    candidates_df, _ = split_by_keys(df, keys, key)
    return candidates_df.join(keys, key, "left_semi")


def with_partition_offsets(
    materialized_df: DataFrame, value: Column
) -> tuple[DataFrame, int]:
    """Add ``partition_offset``, the sum of ``value`` over all earlier partitions (the second pass of a prefix sum).

    ``materialized_df`` holds the ``partition`` column as written by the first pass, so task retries cannot change it.
    One total per partition is collected and broadcast. Also returns the grand total.
    """
    partition_totals = sorted(
        materialized_df.groupBy("partition").agg(F.sum(value)).collect()
    )
    *offsets, grand_total = accumulate((row[1] for row in partition_totals), initial=0)
    schema = {"partition": "int", "partition_offset": "bigint"}
    offsets_df = create_literal_df(
        materialized_df.sparkSession,
        zip((row[0] for row in partition_totals), offsets),
        schema,
    )
    return materialized_df.join(F.broadcast(offsets_df), "partition"), grand_total
