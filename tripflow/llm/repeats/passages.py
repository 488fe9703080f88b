"""Verify which candidate passages occur more than once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import TokenizedTexts, reduce_sliding_windows, hash_pairs


def find_repeated_passages(excerpts: DataFrame, width: int) -> DataFrame:
    """Build the dictionary for each ``shard``: one row per distinct ``passage``, with its length in ``words``.

    Every window in a passage is repeated, and every repeated window in the shard belongs to exactly one passage.
    Passages end where their occurrences diverge, so a window never occurs in the shard without its whole passage.

    Within a shard, windows are compared word by word. Shards split from a skewed owner also exchange the
    128-bit hashes of their distinct windows, so even a window with a billion copies is emitted once per shard.
    """

    def fingerprint_distinct_windows(shard_excerpts: pa.Table) -> pa.Table:
        windows = _WindowGroups(shard_excerpts["text"], width)
        high, low = windows.fingerprints()
        shard_ids = np.full(len(high), shard_excerpts["shard"][0].as_py())
        return pa.table(
            {
                "shard": shard_ids,
                "high": high,
                "low": low,
                "alone": windows.occurrences == 1,
            }
        )

    def extract_repeated_passages(
        shard_excerpts: pa.Table, duplicate_hashes: pa.Table
    ) -> pa.Table:
        windows = _WindowGroups(shard_excerpts["text"], width)
        is_repeated = windows.occurrences > 1
        if len(duplicate_hashes):
            high, low = windows.fingerprints()
            is_repeated |= np.isin(high, duplicate_hashes["high"].to_numpy()) & np.isin(
                low, duplicate_hashes["low"].to_numpy()
            )
        starts, lengths = windows.passages(is_repeated)
        shard_ids = np.full(len(starts), shard_excerpts["shard"][0].as_py())
        return pa.table(
            {
                "shard": shard_ids,
                "words": lengths,
                "passage": windows.words.phrases(starts, lengths),
            }
        )

    cross_shard_duplicates = (
        excerpts.filter(F.col("shard") < 0)
        .select("shard", "text")
        .groupBy("shard")
        .applyInArrow(
            fingerprint_distinct_windows,
            "shard long, high long, low long, alone boolean",
        )
        .withColumn("shards", F.count("*").over(Window.partitionBy("high", "low")))
        .filter(F.col("alone") & (F.col("shards") > 1))
        .select("shard", "high", "low")
    )
    by_shard = (
        excerpts.select("shard", "text")
        .groupBy("shard")
        .cogroup(cross_shard_duplicates.groupBy("shard"))
    )
    return by_shard.applyInArrow(
        extract_repeated_passages, "shard long, words long, passage string"
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer ID to each distinct pair, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


class _WindowGroups:
    """The sliding word windows of a batch of texts, grouped by exact equality."""

    def __init__(self, texts: pa.ChunkedArray, width: int) -> None:
        self.words = TokenizedTexts(texts)
        self._width = width
        self._text, self._starts = self.words.windows(width)
        window_codes = reduce_sliding_windows(
            self.words.codes, width, _factorize_pairs
        )[self._starts]
        self._kind = _factorize_pairs(np.zeros_like(window_codes), window_codes)
        self.occurrences = np.bincount(self._kind)
        self._first = np.searchsorted(
            np.maximum.accumulate(self._kind), np.arange(len(self.occurrences))
        )

    def fingerprints(self) -> list[np.ndarray]:
        """Return two independent 64-bit hashes for each window group."""
        hashes_per_seed = (
            reduce_sliding_windows(self.words.hashes(seed), self._width, hash_pairs)
            for seed in (1, 2)
        )
        return [
            hashes[self._starts[self._first]].view(np.int64)
            for hashes in hashes_per_seed
        ]

    def passages(self, is_repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each maximal chain of repeated window groups that only occur together.

        Group IDs are assigned in order of first appearance, so the groups in a chain have consecutive IDs.
        """
        group_ids = self._kind
        occurrences = self.occurrences
        is_consecutive = (group_ids[1:] == group_ids[:-1] + 1) & (
            self._text[1:] == self._text[:-1]
        )
        transition_counts = np.bincount(
            group_ids[:-1][is_consecutive], minlength=len(occurrences)
        )[:-1]
        is_chained = (
            is_repeated[:-1]
            & is_repeated[1:]
            & (transition_counts == occurrences[:-1])
            & (transition_counts == occurrences[1:])
        )
        chain_starts = np.flatnonzero(is_repeated & ~np.append(False, is_chained))
        chain_ends = np.flatnonzero(is_repeated & ~np.append(is_chained, False))
        return (
            self._starts[self._first[chain_starts]],
            chain_ends - chain_starts + self._width,
        )
