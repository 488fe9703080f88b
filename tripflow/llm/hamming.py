"""Exact top-k search over binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m segments, each with its own hash table. Two codes that differ in fewer than
m * (r + 1) bits differ in at most r bits of some segment. So once every table has been probed up to radius r,
and a query's kth verified distance is below that bound, its top-k result is final.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    iter_weighted_slices,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
)
from tripflow.llm.frames import stored_steps
from tripflow.operators.frames import union_all
from tripflow.operators.lookups import broadcast_if_small
from tripflow.workspace import ScratchFolder, materialize

_WORD_BITS = 64
_PROBE_BATCH_SIZE = 500_000
_NEIGHBOURS_TYPE = "array<struct<distance:int,id:bigint>>"


def binary_quantize(vector: Column | str) -> Column:
    """Quantize a vector to one bit per dimension, packed into an array of 64-bit words.

    Positive values map to 1 and all others, including null and NaN, to 0. A null or empty vector returns null.
    """

    def pack_word(start: Column) -> Column:
        def append_bit(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, 1).bitwiseOR(
                F.when((value > 0) & ~F.isnan(value), 1).otherwise(0)
            )

        return F.aggregate(
            F.reverse(F.slice(vector, start, _WORD_BITS)),
            F.lit(0).cast("long"),
            append_bit,
        )

    return F.when(
        F.size(vector) > 0,
        F.transform(F.sequence(F.lit(1), F.size(vector), F.lit(_WORD_BITS)), pack_word),
    )


def find_nearest_codes(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    row_id: str = "id",
    code: str = "code",
    cell_bits: int = 18,
) -> DataFrame:
    """Return the ``k`` nearest rows to each query by Hamming distance.

    Both inputs need an integer id and a code (an array of 64-bit words). The output has ``query_id``, ``rank``,
    ``id`` and ``distance``. Ranks start at 1, and ties go to the smaller id. A query that is also in ``df`` matches
    itself.

    The hash tables are partitioned by segment prefix into cells of about ``2 ** cell_bits`` codes; skewed cells are
    split further. Each iteration routes the pending queries to the cells within the next radius, verifies the
    candidates there and retires the queries whose results are final. Neither side is broadcast.

    Rows and queries with a null id or code are ignored. Missing and null words of a code are treated as zero.
    Duplicate ids keep their smallest code. With fewer than ``k`` rows, all are returned; if either input is empty,
    so is the result. No other input column is read.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    with stored_steps(df.sparkSession) as scratch:
        codes = scratch.store(_limit_ids_per_code(_codes(df, row_id, code), k))
        initial_state = _codes(queries, row_id, code).withColumn(
            "neighbours", F.array().cast(_NEIGHBOURS_TYPE)
        )
        pending = scratch.store(initial_state.withColumnRenamed("id", "query_id"))
        layout = _SegmentLayout.for_codes(
            codes.select("code").union(pending.select("code")), cell_bits
        )
        index = _MultiIndex.build(codes, layout, scratch)
        completed = []
        for radius in range(layout.widest + 1):
            state = scratch.store(
                _merge_top_k(pending, index.probe(pending, radius, k), k)
            )
            is_complete = _kth_distance(k, layout.bits) < layout.segments * (radius + 1)
            completed.append(state.filter(is_complete))
            pending = state.filter(~is_complete)
            if pending.isEmpty():
                break
        ranked = union_all(completed).select(
            "query_id", F.posexplode("neighbours").alias("place", "found")
        )
        result = ranked.select(
            "query_id", (F.col("place") + 1).alias("rank"), "found.id", "found.distance"
        )
        return materialize(result, "nearest_codes")


@dataclass(frozen=True)
class _SegmentLayout:
    """Layout that splits ``bits``-bit codes into segments, and each segment into a cell prefix and a bucket."""

    bits: int
    segments: int
    cell_bits: int

    @classmethod
    def for_codes(cls, codes: DataFrame, cell_bits: int) -> _SegmentLayout:
        """Choose segments of about log2(n) bits, so that each bucket holds about one code."""
        used_bits = (F.size("code") - 1) * _WORD_BITS + F.length(
            F.bin(F.try_element_at("code", F.lit(-1)))
        )
        count, bits = codes.agg(
            F.count("*"), F.coalesce(F.max(used_bits), F.lit(1))
        ).first()
        return cls(
            bits,
            max(math.ceil(bits / 32), round(bits / math.log2(max(count, 4)))),
            cell_bits,
        )

    @property
    def widest(self) -> int:
        return math.ceil(self.bits / self.segments)

    def entries(self, df: DataFrame) -> DataFrame:
        """Explode each row into one entry per segment, with its ``prefix``, ``bucket`` and zero-padded code."""
        words = [
            F.coalesce(F.get("code", i), F.lit(0))
            for i in range(math.ceil(self.bits / _WORD_BITS))
        ]
        bounds = [
            self.bits * segment // self.segments for segment in range(self.segments + 1)
        ]
        entries = []
        for segment, (start, stop) in enumerate(pairwise(bounds)):
            word_idx, shift = divmod(start, _WORD_BITS)
            value = F.shiftrightunsigned(words[word_idx], shift)
            if stop > (word_idx + 1) * _WORD_BITS:
                value = value.bitwiseOR(
                    F.shiftleft(words[word_idx + 1], _WORD_BITS - shift)
                )
            value = value.bitwiseAND((1 << stop - start) - 1)
            bucket_bits = min(stop - start, self.cell_bits)
            entries.append(
                F.struct(
                    F.lit(segment).alias("segment"),
                    F.shiftright(value, bucket_bits).alias("prefix"),
                    value.bitwiseAND((1 << bucket_bits) - 1).alias("bucket"),
                    F.lit(bucket_bits).alias("bucket_bits"),
                )
            )
        return df.select("*", F.inline(F.array(*entries))).withColumn(
            "code", F.array(*words)
        )

    def prefix_flips(self, radius: int) -> Column:
        """Return all XOR masks that flip at most ``radius`` bits of a prefix."""
        masks = np.arange(1 << max(self.widest - self.cell_bits, 0))
        return F.from_json(
            F.lit(str(masks[np.bitwise_count(masks) <= radius].tolist())),
            "array<bigint>",
        )


@dataclass(frozen=True)
class _MultiIndex:
    """The entries of all hash tables, and the number of sub-partitions (``parts``) for each segment prefix."""

    layout: _SegmentLayout
    entries: DataFrame
    prefixes: DataFrame

    @classmethod
    def build(
        cls, codes: DataFrame, layout: _SegmentLayout, scratch: ScratchFolder
    ) -> _MultiIndex:
        entries = layout.entries(codes)
        num_parts = (
            F.ceil(F.count("*") / (2 << layout.cell_bits)).cast("int").alias("parts")
        )
        prefixes = broadcast_if_small(
            scratch.store(entries.groupBy("segment", "prefix").agg(num_parts))
        )
        salted = entries.join(prefixes, ["segment", "prefix"]).withColumn(
            "part", F.pmod(F.hash("id"), "parts")
        )
        return cls(layout, salted.drop("parts"), prefixes)

    def probe(self, queries: DataFrame, radius: int, k: int) -> DataFrame:
        """Return the top ``k`` rows per query and cell among those whose segment differs in exactly ``radius`` bits."""
        cell_keys = ["segment", "prefix", "part"]
        max_distance = _kth_distance(k, self.layout.bits).alias("bound")
        mask = F.col("flip")
        probes = (
            self.layout.entries(
                queries.select(F.col("query_id").alias("id"), "code", max_distance)
            )
            .withColumn("flip", F.explode(self.layout.prefix_flips(radius)))
            .withColumns(
                {
                    "prefix": F.col("prefix").bitwiseXOR(mask),
                    "flips_left": radius - F.bit_count(mask),
                }
            )
            .join(self.prefixes, ["segment", "prefix"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .drop("flip", "parts")
        )
        # Index entries have a null flips_left and sort first, so a cell's table is complete before it is probed.
        combined = self.entries.unionByName(probes, allowMissingColumns=True)
        partitioned = combined.repartition(*cell_keys).sortWithinPartitions(
            *cell_keys, "flips_left"
        )
        return partitioned.mapInArrow(
            partial(_search_cells, k=k), "query_id long, distance int, id long"
        )


def _codes(df: DataFrame, row_id: str, code: str) -> DataFrame:
    words = F.transform(
        F.col(code).cast("array<bigint>"), lambda word: F.coalesce(word, F.lit(0))
    )
    normalized = df.select(F.col(row_id).cast("long").alias("id"), words.alias("code"))
    return normalized.dropna().groupBy("id").agg(F.min("code").alias("code"))


def _limit_ids_per_code(codes: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per code.

    Identical codes tie for every query, so no other id can be returned. The limit is applied map-side first.
    """
    row_number = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    return (
        codes.withColumn("place", row_number).filter(F.col("place") <= k).drop("place")
    )


def _kth_distance(k: int, default: int) -> Column:
    return F.coalesce(F.get("neighbours", k - 1)["distance"], F.lit(default))


def _merge_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge ``candidates`` into each query's existing neighbours and keep the nearest ``k``."""
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    top_k = (
        queries.select("query_id", F.inline("neighbours"))
        .unionByName(candidates)
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
        .groupBy("query_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("distance", "id"))).alias("neighbours")
        )
    )
    neighbours = F.coalesce("neighbours", F.array().cast(_NEIGHBOURS_TYPE))
    return (
        queries.drop("neighbours")
        .join(top_k, "query_id", "left")
        .withColumn("neighbours", neighbours)
    )


def _search_cells(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Probe each cell's hash table with its streamed queries, keeping one table in memory at a time."""
    current_cell, entries, table = None, [], None
    for batch in batches:
        keys = [
            batch[name].fill_null(-1).to_numpy()
            for name in ("segment", "prefix", "part", "flips_left")
        ]
        starts = np.flatnonzero(np.any([mark_run_starts(key) for key in keys], axis=0))
        for start, stop in pairwise([*starts, len(batch)]):
            *cell, flips_left = (key[start] for key in keys)
            if cell != current_cell:
                current_cell, entries, table = cell, [], None
            if flips_left < 0:
                entries.append(batch[start:stop])
            elif entries:
                table = table or _HashTable(pa.concat_batches(entries))
                yield from table.search(batch[start:stop], flips_left, k)


def _to_code_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)


class _HashTable:
    """Direct-address table of one cell's codes, indexed by bucket."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        entries = entries.sort_by("bucket")
        self._ids = entries["id"].to_numpy()
        self._codes = _to_code_matrix(entries)
        self._sizes = np.bincount(
            entries["bucket"].to_numpy(),
            minlength=1 << entries["bucket_bits"][0].as_py(),
        )
        self._starts = lengths_to_offsets(self._sizes)
        self._bit_counts = np.bitwise_count(np.arange(len(self._sizes)))

    def search(
        self, queries: pa.RecordBatch, radius: int, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` matches from the buckets that differ from its own in exactly ``radius`` bits."""
        masks = np.flatnonzero(self._bit_counts == radius)
        for chunk in iter_weighted_slices(
            np.full(len(queries), len(masks)), _PROBE_BATCH_SIZE
        ):
            buckets = queries["bucket"][chunk].to_numpy()[:, None] ^ masks
            for subchunk in iter_weighted_slices(
                self._sizes[buckets].sum(axis=1), _PROBE_BATCH_SIZE
            ):
                yield self._best(queries[chunk][subchunk], buckets[subchunk], k)

    def _best(
        self, queries: pa.RecordBatch, buckets: np.ndarray, k: int
    ) -> pa.RecordBatch:
        sizes = self._sizes[buckets]
        row = concat_ranges(self._starts[buckets].ravel(), sizes.ravel())
        query = np.repeat(np.arange(len(queries)), sizes.sum(axis=1))
        distance = np.bitwise_count(
            self._codes[row] ^ _to_code_matrix(queries)[query]
        ).sum(axis=1, dtype=np.int32)
        matches = np.flatnonzero(distance <= queries["bound"].to_numpy()[query])
        matches = matches[
            np.lexsort((self._ids[row[matches]], distance[matches], query[matches]))
        ]
        top_k = matches[
            np.arange(len(matches)) - np.searchsorted(query[matches], query[matches])
            < k
        ]
        return pa.record_batch(
            {
                "query_id": queries["id"].take(query[top_k]),
                "distance": distance[top_k],
                "id": self._ids[row[top_k]],
            }
        )
