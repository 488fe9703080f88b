"""Lossless candidate pruning and blocking for the metric join.

Nearly all document pairs are at Jaccard distance 1, where pivots cannot separate them and every document would
be replicated to every region. These filters use shingle frequencies to prune documents that cannot meet the
threshold and group the rest into overlapping regions, so that every similar pair shares at least one region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import salted_join
from tripflow.operators.frames import union_all
from tripflow.workspace import ScratchFolder

# Screening is the join's largest shuffle. It runs in passes so that local disks hold only one pass at a time.
_SCREENING_PASSES = 2


def get_screening_fraction(min_percent: int) -> float:
    """Return the fraction of shingles to sample for screening.

    Slightly more than the maximum allowed Jaccard distance is enough to prune a typical document.
    """
    return min(1.0, (100 - min_percent) / 100 + 0.1)


def find_candidate_ids(
    sampled_sets: DataFrame, min_percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Return the ids left after pruning documents with too many singleton shingles (those in no other document).

    ``sampled_sets`` may hold a hash-based sample of the shingles, since a singleton there is a singleton overall.
    """
    passes = [
        scratch.store(_count_singleton_shingles(sampled_sets, pass_idx))
        for pass_idx in range(_SCREENING_PASSES)
    ]
    singletons = (
        union_all(passes).groupBy("doc_id").agg(F.sum("count").alias("private"))
    )
    sizes = sampled_sets.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.count("*").alias("texts")
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    # Always keep ids with several texts, since their singleton counts cannot be attributed to a single text.
    is_candidate = _can_meet_threshold(max_overlap, min_percent) | (F.col("texts") > 1)
    return (
        sizes.filter(F.col("size") > 0)
        .join(singletons, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id")
    )


def build_prefix_regions(
    sets: DataFrame, min_percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Return ``region`` and ``set_id`` pairs such that any two similar sets share at least one region.

    This is prefix filtering. With shingles ordered from rare to frequent, the first one shared by two similar sets
    must be followed by enough others in both to meet the threshold. Each such prefix shingle assigns its set to the
    region keyed by the minimum ``set_id`` containing the shingle. The many shingles of a near-duplicate group thus
    map to few regions, and boilerplate shingles, which sort last, fall outside the prefix.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    agg_exprs = [F.count("*").alias("holders"), F.min("set_id").alias("region")]
    shared_shingles = scratch.store(
        postings.groupBy("shingle").agg(*agg_exprs).filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("region")
    )
    return (
        salted_join(
            postings, shared_shingles, "shingle", uses="holders", spread_by="set_id"
        )
        .groupBy("set_id", "size", "holders", "region")
        .count()
        .withColumn("from_here_on", F.sum("count").over(frequency_window))
        .filter(_can_meet_threshold(F.col("from_here_on"), min_percent))
        .select("region", "set_id")
        .distinct()
    )


def _count_singleton_shingles(sampled_sets: DataFrame, pass_idx: int) -> DataFrame:
    """Count the shingles unique to each document within one screening pass's hash partition."""
    return (
        sampled_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .filter(F.pmod("shingle", F.lit(_SCREENING_PASSES)) == pass_idx)
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter(F.col("doc_id") == F.col("last"))
        .groupBy("doc_id")
        .count()
    )


def _can_meet_threshold(overlap: Column, min_percent: int) -> Column:
    """Check whether ``overlap`` can meet the threshold, using the set's size as a lower bound on the union size."""
    return 100 * overlap >= min_percent * F.col("size")
