"""Find near-duplicate clusters and pairs by the exact Jaccard similarity of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.columns import pack_passthrough_columns
from tripflow.llm.frames import salted_join, semi_join_wide, split_by_keys, stored_steps
from tripflow.llm.jaccard.components import connected_components
from tripflow.llm.jaccard.neighbourhoods import (
    build_prefix_regions,
    find_candidate_ids,
    get_screening_fraction,
)
from tripflow.llm.jaccard.regions import join_regions, find_region_edges
from tripflow.llm.jaccard.shingles import build_shingle_sets
from tripflow.workspace import ScratchFolder, materialize


@dataclass(frozen=True)
class SimilarPairs:
    """Result of ``find_similar_pairs``. Documents with identical shingle sets are represented by their minimum id.

    ``copies`` maps each duplicate ``doc_id`` to its ``representative``. ``links`` has one row per pair of similar
    representatives: ``doc_id``, a greater ``other_id`` and their Jaccard ``similarity``.
    """

    copies: DataFrame
    links: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    doc_id: str = "doc_id",
    text: str = "text",
    shingles_per_task: int = 500_000,
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its cluster.

    Each document becomes a set of distinct shingles of ``shingle_words`` words after ASCII lowercasing; a shorter
    text forms a single shingle. Two documents share an edge if their Jaccard similarity is at least ``min_percent``
    percent. Apart from collisions of the 64-bit shingle hashes, the result is exact and no edge is missed.

    1. Prune documents that cannot meet the threshold, and deduplicate identical sets.
    2. Group the remaining sets into candidate regions by their rarest shingles.
    3. Recursively partition those by pivots into overlapping Voronoi regions, and join each region exactly.
    4. Merge the edges of all regions into connected components.

    A null or empty text has no shingles and no edges. A row with a null id has no edges and no component. Rows
    with the same id form one node with the edges of all their texts, and each row is returned. Empty input gives
    empty output. No other input column is read. ``shingles_per_task`` affects only task size, not the result.
    """
    with stored_steps(docs.sparkSession) as scratch:
        sizes, duplicates, members = _generate_candidates(
            docs, shingle_words, min_percent, doc_id, text, scratch
        )
        edges = join_regions(members, min_percent, shingles_per_task, scratch)
        components = connected_components(edges.unionByName(duplicates), scratch)
        labelled = sizes.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        result = labelled.select(
            "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
        )
        return materialize(result, "near_duplicates")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    doc_id: str = "doc_id",
    text: str = "text",
    shingles_per_task: int = 500_000,
) -> SimilarPairs:
    """Return all similar pairs behind ``cluster_near_duplicates``, for inspecting clusters or tuning the threshold.

    Identical sets are listed in ``copies`` and never paired. Distinct sets that are all similar produce an edge for
    every pair, so clustering is far cheaper when only the groups are needed.

    Null or empty texts and rows with a null id are excluded from both results, and long texts are not truncated.
    Rows with the same id form one node, with the maximum similarity over their texts. Empty input gives empty
    results. No other input column is read. ``shingles_per_task`` affects only task size, not the result.
    """
    with stored_steps(docs.sparkSession) as scratch:
        _, duplicates, members = _generate_candidates(
            docs, shingle_words, min_percent, doc_id, text, scratch
        )
        copies = (
            duplicates.filter(F.col("doc_id") != F.col("label"))
            .toDF("doc_id", "representative")
            .distinct()
        )
        edges = find_region_edges(members, min_percent, shingles_per_task, scratch)
        return SimilarPairs(materialize(copies, "copies"), materialize(edges, "links"))


def drop_near_duplicates(
    docs: DataFrame, components: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep the document with the minimum id in each component, and all rows with a null id.

    If several rows share that minimum id, keep the one whose text sorts last.
    """
    id_counts = components.groupBy("doc_id", "component_id").count()
    is_duplicate = F.col("doc_id") != F.col("component_id")
    packed = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), pack_passthrough_columns(docs, ())
    ).dropna(subset="doc_id")
    candidates, unaffected = split_by_keys(
        packed, id_counts.filter(is_duplicate | (F.col("count") > 1)), "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row")[text].desc())
    )
    representatives = candidates.join(
        components.filter(is_duplicate), "doc_id", "left_anti"
    )
    deduplicated = (
        representatives.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
    return (
        unaffected.union(deduplicated)
        .select("row.*")
        .union(docs.filter(F.col(doc_id).isNull()))
    )


def _generate_candidates(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    doc_id: str,
    text: str,
    scratch: ScratchFolder,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``n_shingles``, each duplicate set's ``label``, and the distinct candidate sets by region."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must lie above 0 and up to 100 percent"
        )
    spark = docs.sparkSession
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
    )
    with stored_steps(spark) as screening_scratch:
        sampled_sets = screening_scratch.store(
            build_shingle_sets(
                texts, shingle_words, get_screening_fraction(min_percent)
            ).drop("digest")
        )
        sizes = scratch.store(
            sampled_sets.select("doc_id", F.col("size").alias("n_shingles"))
        )
        candidate_ids = scratch.store(
            find_candidate_ids(
                sampled_sets.dropna(subset="doc_id"), min_percent, screening_scratch
            )
        )
    sets, duplicates = _deduplicate_sets(
        build_shingle_sets(
            semi_join_wide(texts, candidate_ids, "doc_id"), shingle_words
        ),
        scratch,
    )
    with stored_steps(spark) as prefix_scratch:
        return (
            sizes,
            duplicates,
            scratch.store(build_prefix_regions(sets, min_percent, prefix_scratch)).join(
                sets, "set_id"
            ),
        )


def _deduplicate_sets(
    all_sets: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct shingle sets, and a ``label`` for each document whose set occurs more than once.

    Each distinct set gets a new ``set_id`` and keeps its minimum ``doc_id``, which is also the label. Sets are
    deduplicated map-side before the shuffle.
    """
    with stored_steps(all_sets.sparkSession) as dedup_scratch:
        all_sets = dedup_scratch.store(all_sets.filter(F.col("size") > 0))
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
        deduplicated = all_sets.withColumn("place", row_number).filter(
            F.col("place") == 1
        )
        sets = deduplicated.select(
            F.monotonically_increasing_id().alias("set_id"),
            "doc_id",
            "size",
            "shingles",
        )
        groups = all_sets.groupBy("digest").agg(
            F.min("doc_id").alias("label"), F.count("*").alias("copies")
        )
        dup_groups = dedup_scratch.store(groups.filter(F.col("copies") > 1))
        duplicates = salted_join(
            all_sets.select("doc_id", "digest"),
            dup_groups,
            "digest",
            uses="copies",
            spread_by="doc_id",
        )
        return scratch.store(sets), scratch.store(duplicates.select("doc_id", "label"))
