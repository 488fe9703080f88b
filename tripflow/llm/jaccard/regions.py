"""Distributed metric join that recursively partitions regions by pivots until each fits in a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import salted_join
from tripflow.llm.jaccard.voronoi import (
    NUM_PIVOTS,
    partition_slice,
    join_tile,
    iter_tile_edges,
)
from tripflow.operators.frames import union_all
from tripflow.workspace import ScratchFolder

# A region is split again only if its comparison cost is at most this fraction of its parent's.
_MAX_SPLIT_RATIO = 0.8

_TILE_KEYS = ("region", "low", "high")
_MEMBER_SCHEMA = (
    "region long, set_id long, doc_id long, label long, size long, shingles array<long>"
)


def join_regions(
    members: DataFrame, min_percent: int, shingles_per_task: int, scratch: ScratchFolder
) -> DataFrame:
    """Return ``doc_id`` and ``label`` edges with the same connected components as the similar pairs of all regions.

    ``members`` needs ``region``, ``set_id``, ``doc_id``, ``size`` and ``shingles`` columns. A region larger than
    ``shingles_per_task`` is recursively split into Voronoi regions. If splitting stops reducing the cost, the region
    is tiled instead, which is also exact. No task holds much more than twice ``shingles_per_task``, or two sets.
    """

    def process_tile(table: pa.Table) -> pa.Table:
        return join_tile(table, min_percent)

    levels, tiles = _partition_recursively(
        members, min_percent, shingles_per_task, scratch, merge_linked=True
    )
    per_tile = (
        level.select(*_TILE_KEYS, "doc_id", "label", "shingles").groupBy(*_TILE_KEYS)
        for level in tiles
    )
    pivot_edges = [level.select("doc_id", "label") for level in levels]
    return union_all(
        [
            *(
                grouped.applyInArrow(process_tile, "doc_id long, label long")
                for grouped in per_tile
            ),
            *pivot_edges,
        ]
    )


def find_region_edges(
    members: DataFrame, min_percent: int, shingles_per_task: int, scratch: ScratchFolder
) -> DataFrame:
    """Return the distinct similar pairs of all regions as ``doc_id``, a greater ``other_id`` and ``similarity``.

    Regions are split and tiled as in ``join_regions``, but sets already known to be connected are still compared.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from iter_tile_edges(pa.Table.from_batches(batches), min_percent)

    _, tiles = _partition_recursively(
        members, min_percent, shingles_per_task, scratch, merge_linked=False
    )
    per_tile = (
        level.select(*_TILE_KEYS, "slice", "doc_id", "shingles").groupBy(*_TILE_KEYS)
        for level in tiles
    )
    edges = union_all(
        grouped.applyInArrow(
            process_tile, "doc_id long, other_id long, similarity double"
        )
        for grouped in per_tile
    )
    return edges.groupBy("doc_id", "other_id").agg(
        F.max("similarity").alias("similarity")
    )


def _partition_recursively(
    members: DataFrame,
    min_percent: int,
    shingles_per_task: int,
    scratch: ScratchFolder,
    merge_linked: bool,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split regions recursively, returning the members after each split and the tiles of each level's leaf regions.

    With ``merge_linked``, a member similar to a pivot inherits the pivot's ``label``. Otherwise each keeps its own id.
    """
    members = scratch.store(
        members.withColumns(
            {"label": F.col("doc_id"), "parent_work": F.lit(float("inf"))}
        )
    )
    levels, tiles = [], []
    for level in count():
        regions = scratch.store(_find_unresolved_regions(members, shingles_per_task))
        with_stats = salted_join(
            members, regions, "region", uses="members", spread_by="set_id"
        )
        tiles.append(_assign_tiles(with_stats.filter(~F.col("divide"))))
        if regions.filter("divide").isEmpty():
            return levels, tiles
        partitioned = _split_regions(with_stats.filter("divide"), level, min_percent)
        members = scratch.store(
            partitioned
            if merge_linked
            else partitioned.withColumn("label", F.col("doc_id"))
        )
        levels.append(members)


def _find_unresolved_regions(members: DataFrame, shingles_per_task: int) -> DataFrame:
    """Return a partitioning plan for each region whose members are not all known to be connected.

    Members with the region's dominant label, by shingle count, are ``settled``; the rest are ``loose``. ``work``
    estimates the remaining cost of comparing the loose members with all members.
    """

    def count_slices(num_shingles: Column, num_sets: Column) -> Column:
        return F.least(F.ceil(num_shingles / shingles_per_task), num_sets).cast("int")

    agg_exprs = [
        F.sum("size").alias("size"),
        F.sum("members").alias("members"),
        F.max("parent_work").alias("parent_work"),
    ]
    size, settled = F.col("size"), F.col("settled")
    cost = size.cast("double") * (size - settled["size"])
    return (
        members.withColumn("members", F.lit(1))
        .groupBy("region", "label")
        .agg(*agg_exprs)
        .groupBy("region")
        .agg(*agg_exprs, F.max(F.struct("size", "members", "label")).alias("settled"))
        .filter(size > settled["size"])
        .select(
            "region",
            "members",
            cost.alias("work"),
            (size <= shingles_per_task).alias("fits"),
            (
                (size > shingles_per_task)
                & (cost <= _MAX_SPLIT_RATIO * F.col("parent_work"))
            ).alias("divide"),
            settled["label"].alias("settled_label"),
            count_slices(settled["size"], settled["members"]).alias("settled_slices"),
            count_slices(
                size - settled["size"], F.col("members") - settled["members"]
            ).alias("loose_slices"),
        )
    )


def _assign_slice() -> Column:
    """Hash-partition ``loose`` members across a region's first slices and ``settled`` members across the rest."""
    id_hash = F.hash("set_id")
    settled_slice = F.col("loose_slices") + F.pmod(id_hash, "settled_slices")
    return F.when(F.col("label") == F.col("settled_label"), settled_slice).otherwise(
        F.pmod(id_hash, "loose_slices")
    )


def _last_slice_index() -> Column:
    return F.col("loose_slices") + F.col("settled_slices") - 1


def _split_regions(members: DataFrame, level: int, min_percent: int) -> DataFrame:
    """Sample pivots from each region, replicate them to all its slices, and assign its members to child regions."""

    def process_slice(slice_table: pa.Table, pivot_table: pa.Table) -> pa.Table:
        return partition_slice(slice_table, pivot_table, min_percent)

    row_number = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("set_id", F.lit(level)))
    )
    sampled = members.withColumn("place", row_number).filter(
        F.col("place") <= NUM_PIVOTS
    )
    # Aliasing gives the columns new expression ids, which avoids ambiguous references in the self-cogroup.
    pivots = sampled.select(
        *(F.col(name).alias(name) for name in ("region", "place", "label", "shingles")),
        F.explode(F.sequence(F.lit(0), _last_slice_index())).alias("slice"),
    )
    sliced = members.select(
        "region",
        "set_id",
        "doc_id",
        "label",
        "size",
        "shingles",
        F.col("work").alias("parent_work"),
        _assign_slice().alias("slice"),
    )
    return (
        sliced.groupBy("region", "slice")
        .cogroup(pivots.groupBy("region", "slice"))
        .applyInArrow(
            process_slice,
            f"{_MEMBER_SCHEMA}, parent_work double, slice int, child long",
        )
        .withColumn("region", F.xxhash64("region", "child"))
        .drop("slice", "child")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, one per pair of slices, skipping pairs where both slices are ``settled``.

    A region that fits in a task forms a single tile.
    """
    own_slice = F.col("slice")
    other_slice = F.col("other")
    max_other = F.when(
        own_slice < F.col("loose_slices"), _last_slice_index()
    ).otherwise(F.col("loose_slices") - 1)
    return (
        members.withColumn("slice", F.when(F.col("fits"), 0).otherwise(_assign_slice()))
        .withColumn(
            "other",
            F.explode(
                F.sequence(F.lit(0), F.when(F.col("fits"), 0).otherwise(max_other))
            ),
        )
        .withColumns(
            {
                "low": F.least(own_slice, other_slice),
                "high": F.greatest(own_slice, other_slice),
            }
        )
    )
