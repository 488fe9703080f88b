"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the previous stage's output and is materialized before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import repartition_small_input, stored_steps
from tripflow.llm.jaccard.join import drop_near_duplicates, cluster_near_duplicates
from tripflow.llm.quality import evaluate_quality, fit_references
from tripflow.llm.queries import mix_corpus, pack_corpus
from tripflow.llm.repeats.removal import remove_repeats
from tripflow.sources.raw_tables import read_table
from tripflow.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null, empty or short text."""
    return (
        evaluate_quality(docs, fit_references(docs))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID per near-duplicate cluster.

    Documents with no words or a null ID are not clustered and are retained.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), cluster_near_duplicates(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 35 words and drop documents that become empty.

    Documents without repeated passages, including those with null or empty text, pass through unchanged.
    """
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    cleaned_df = remove_repeats(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", n_chars
    )
    return cleaned_df.filter(is_unchanged | (F.col("text") != "")).select(
        DOCUMENT_COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, returning zero, one or two copies of each.

    A null source is treated as a separate source. Documents with no words are never sampled.
    """
    return mix_corpus(docs.select(DOCUMENT_COLUMNS)).corpus


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs in chunks, each with a checksum and its position in a packed sequence.

    Null or empty text yields a single end token. Each copy of a document is packed independently.
    """
    return pack_corpus(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with stored_steps(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, repartition_small_input(docs), sf_dir))
        return materialize(
            final_stage(spark, repartition_small_input(docs), sf_dir), final_name
        )
