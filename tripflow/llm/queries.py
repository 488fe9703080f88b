"""Predefined corpus queries over the ``documents``, ``pages`` and ``embeddings`` tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.columns import text_or_empty, word_count, split_words
from tripflow.llm.frames import repartition_small_input
from tripflow.llm.hamming import find_nearest_codes, binary_quantize
from tripflow.llm.jaccard.join import cluster_near_duplicates
from tripflow.llm.language import identify_languages, train_language_model
from tripflow.llm.mixing import MixResult, mix_sources
from tripflow.llm.packing import pack_documents, get_tokenizer_path
from tripflow.llm.quality import score_corpus
from tripflow.llm.quota_flow import Source
from tripflow.llm.repeats.removal import remove_repeats
from tripflow.llm.sharding import assign_shards
from tripflow.llm.site_templates import extract_main_text, learn_templates
from tripflow.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tripflow.sources.raw_tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
NUM_NEIGHBOURS = 10
QUERY_STRIDE = 100
NUM_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and pass/fail flag, using references fitted on the same corpus."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return score_corpus(docs).drop("lang")


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by Hamming distance on sign-quantized vectors."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", binary_quantize("embedding").alias("code")
    )
    queries = codes.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_codes(
        codes, queries, NUM_NEIGHBOURS, row_id="vec_id"
    ).withColumnRenamed("id", "vec_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    pages = _read(spark, data_dir, "pages")
    extracted = extract_main_text(pages, learn_templates(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_subtrees")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed 1,024-token sequences and a checksum of its token IDs."""
    segments = pack_corpus(_read(spark, data_dir, "documents"))
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(_read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's removed word count and a hash of the remaining words."""
    cleaned = remove_repeats(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_removed", split_words("text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def feistel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shuffled shards whose row counts differ by at most one."""
    content = text_or_empty("text").cast("binary")
    size = (F.length(content).cast("long") + 8).alias("size")
    docs = read_table(spark, data_dir, "documents")
    records = docs.select(
        "doc_id", size, F.crc32(content).alias("text_crc32"), F.lit("rows").alias("law")
    )
    null_grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, NUM_SHARDS).select(
        *records.columns, "shard", "slot", null_grown_shard, "row_number"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = mix_corpus(_read(spark, data_dir, "documents"))
    with_sources = mix.documents.join(
        F.broadcast(mix.sources), F.col("sources")[0].eqNullSafe(F.col("source"))
    )
    return with_sources.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. A quarter of the documents are ``held_out`` from model training."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    docs = _read(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.array_join("languages.language", ",").alias("languages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision and the matching URL rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def mix_corpus(docs: DataFrame) -> MixResult:
    """Build a mix of 1.5x the corpus word count, capped at two epochs per document, cycling source weights 3, 1, 2."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(
        docs,
        F.array("source"),
        word_count("text"),
        assign_weights,
        budget=1.5,
        max_epochs=2,
    )


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences. Sorting keeps the output deterministic even after a shuffle."""
    return pack_documents(
        docs.sortWithinPartitions("doc_id"),
        get_tokenizer_path(TOKENIZER),
        SEQUENCE_LENGTH,
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, table))
