"""Sharding: a deterministic shuffle into evenly sized shards, using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import pack_passthrough_columns, let, integer_divide
from tripflow.llm.frames import with_partition_offsets
from tripflow.workspace import materialize

_ADDED_COLUMNS = ("row_number", "shard", "slot")

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers from 0 to ``size - 1``, computed without a lookup table.

    The Feistel network permutes ``side**2`` values, the smallest perfect square of at least ``size``, and uses a
    value's two base-``side`` digits as its halves. Out-of-range results are re-encrypted until they are below
    ``size`` (cycle walking).
    """

    size: int
    seed: int = 0
    rounds: int = 8

    @property
    def side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def position_of(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""

        def encrypt_round(left: Column, right: Column, key: Column) -> Column:
            return right * self.side + F.pmod(
                left + self._noise(right, key), F.lit(self.side)
            )

        return self._walk(
            row_number, encrypt_round, F.sequence(F.lit(1), F.lit(self.rounds))
        )

    def row_number_at(self, position: Column) -> Column:
        """Return the row number at a shuffled position (the inverse of :meth:`position_of`)."""

        def decrypt_round(left: Column, right: Column, key: Column) -> Column:
            return (
                F.pmod(right - self._noise(left, key), F.lit(self.side)) * self.side
                + left
            )

        return self._walk(
            position, decrypt_round, F.sequence(F.lit(self.rounds), F.lit(1))
        )

    def _noise(self, half: Column, key: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), key, half), F.lit(self.side)
        )

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column, Column], Column],
        keys: Column,
    ) -> Column:
        def permute(value: Column) -> Column:
            return F.aggregate(
                keys,
                value,
                lambda acc, key: round_fn(
                    integer_divide(acc, self.side), acc % self.side, key
                ),
            )

        def cycle_walk(value: Column) -> Column:
            # Cycle walking visits each out-of-range value at most once, so this many extra steps always suffice.
            steps = F.array_repeat(value, self.side**2 - self.size)
            result = F.aggregate(
                steps,
                value,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
            )
            return F.when(value < self.size, value).otherwise(result)

        return let(permute(start.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key_col: str = "doc_id"
) -> DataFrame:
    """Add each row's ``row_number`` in ``key_col`` order, and its ``shard`` and ``slot`` after shuffling.

    Shuffled position ``p`` maps to slot ``p div num_shards`` of shard ``p mod num_shards``, so shard sizes differ
    by at most one row and slots are contiguous from 0. The result depends only on the data and the seed, not on
    input order or partitioning. Rows are numbered per range partition rather than in a single task.

    Null keys sort first, and ties are broken by a hash of the row; each duplicate row gets its own slot. Text
    content is not inspected, and empty input gives empty output. Existing columns with the same names as the
    added ones are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = df.select(
        F.col(key_col).alias("key"), pack_passthrough_columns(df, _ADDED_COLUMNS)
    )
    row_hash = F.xxhash64(F.to_json("row"))
    # Duplicate rows are interchangeable, so a large group can be split by input partition to avoid skew.
    hashed_df = keyed_df.withColumns(
        {"content": row_hash, "origin": F.spark_partition_id()}
    )
    sorted_df = hashed_df.repartitionByRange(
        "key", "content", "origin"
    ).sortWithinPartitions("key", "content")
    numbered_df = sorted_df.select(
        "row",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id()
        .bitwiseAND(_ROW_IN_PARTITION_MASK)
        .alias("in_partition"),
    )
    with_offsets_df, row_count = with_partition_offsets(
        materialize(numbered_df, "numbered_rows"), F.lit(1)
    )
    position = F.col("position")
    return (
        with_offsets_df.withColumn(
            "row_number", F.col("partition_offset") + F.col("in_partition")
        )
        .withColumn(
            "position",
            FeistelPermutation(row_count, seed).position_of(F.col("row_number")),
        )
        .withColumns(
            {
                "shard": (position % num_shards).cast("int"),
                "slot": integer_divide(position, num_shards),
            }
        )
        .select("row.*", *_ADDED_COLUMNS)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Within a shard, slots ascend in file name order.

    A large shard is written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
