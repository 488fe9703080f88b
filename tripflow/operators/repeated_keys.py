"""Separate rows with potentially duplicate keys from rows with unique keys, without shuffling the full rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import session_settings
from tripflow.workspace import ScratchFolder

# The low bits of a key's fingerprint index one of about a million words. Each further 6 bits select a bit in that word.
_WORD_BITS = 20
_BITS_PER_KEY = 3

# Use small partitions: a fingerprint takes about ten times as much space in an aggregation as in a shuffle.
_COUNT_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


@dataclass(frozen=True)
class DuplicateKeyFilter:
    """A Bloom filter whose bit array (``words``) is small enough to broadcast regardless of the number of keys.

    There are no false negatives. The false positive rate grows with the number of keys.
    """

    keys: Sequence[str]
    words: DataFrame

    def matching(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key matches the filter, including false positives."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`matching`."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        fingerprint = _fingerprint(self.keys)
        unset_bits = _bits(fingerprint).bitwiseAND(F.bitwise_not("_bits"))
        return df.join(
            F.broadcast(self.words),
            (_word(fingerprint) == F.col("_word")) & (unset_bits == 0),
            how,
        )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], include_if: Column, scratch: ScratchFolder
) -> DuplicateKeyFilter:
    """Build a Bloom filter of keys that are duplicated or have a row matching ``include_if``. Nulls compare equal."""
    weights = df.groupBy(_fingerprint(keys).alias("_key")).agg(
        F.sum(F.when(include_if, 2).otherwise(1)).alias("_weight")
    )
    duplicates = weights.filter("_weight > 1")
    key = F.col("_key")
    words = duplicates.groupBy(_word(key).alias("_word")).agg(
        F.bit_or(_bits(key)).alias("_bits")
    )
    with session_settings(df.sparkSession, _COUNT_SETTINGS):
        return DuplicateKeyFilter(keys, scratch.store(words))


def _fingerprint(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).bitwiseAND(2 ** (_WORD_BITS + 6 * _BITS_PER_KEY) - 1)


def _word(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(2**_WORD_BITS - 1)


def _bits(fingerprint: Column) -> Column:
    offsets = [
        F.shiftright(fingerprint, _WORD_BITS + 6 * index).bitwiseAND(63)
        for index in range(_BITS_PER_KEY)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset.cast("int"))
        for offset in offsets
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
