"""Route text to shards, co-locating all occurrences of a window without replicating every document to every shard.

A window's anchor is the minimum hash of its shorter word n-grams, as in winnowing (Schleimer, Wilkerson and
Aiken, 2003). Identical windows have the same anchor, and about ten consecutive windows share one. A window whose
anchor occurs at only one position cannot be repeated. Every other window is routed to the shard of its anchor's
owner, one of the documents containing that anchor, which keeps the windows of a long passage together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    TokenizedTexts,
    mark_run_starts,
    reduce_sliding_windows,
    hash_pairs,
    split_text_batches,
)
from tripflow.llm.frames import salted_join, split_by_keys, stored_steps
from tripflow.operators.lookups import broadcast_if_small
from tripflow.workspace import ScratchFolder

# Rows that match on both columns have the same text, even if IDs are null or duplicated.
DOCUMENT_KEY = ["id_hash", "text_hash"]
KEY_COLUMNS = "id_hash long, text_hash int"

_MAX_EXCERPT_WINDOWS = 2048


def shard_excerpts(
    docs: DataFrame, width: int, shard_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Return excerpts whose windows may be repeated, with document key, ``start`` word offset, ``text`` and ``shard``.

    Each shard holds about ``shard_words`` words. All occurrences of a window share a shard unless its owner exceeds
    that size, as with a huge group of duplicates. Such skewed owners are salted across shards with negative IDs.
    """
    spark = docs.sparkSession
    with stored_steps(spark) as anchor_scratch:
        schema = f"{KEY_COLUMNS}, anchor long, first int, windows int"
        runs = anchor_scratch.store(
            docs.mapInArrow(partial(_find_anchor_runs, width=width), schema)
        )
        anchor_stats = runs.groupBy("anchor").agg(
            F.count("*").alias("places"), F.min("id_hash").alias("owner")
        )
        repeated_anchors = anchor_scratch.store(
            anchor_stats.filter(F.col("places") > 1)
        )
        candidate_runs, _ = split_by_keys(runs, repeated_anchors, "anchor")
        matched_runs = salted_join(
            candidate_runs,
            repeated_anchors,
            "anchor",
            uses="places",
            spread_by="id_hash",
        )
        sorted_runs = F.sort_array(F.collect_set(F.struct("first", "windows", "owner")))
        runs_by_doc = scratch.store(
            matched_runs.groupBy(DOCUMENT_KEY).agg(sorted_runs.alias("runs"))
        )
    schema = f"{KEY_COLUMNS}, owner long, start long, words long, text string"
    candidate_docs, _ = split_by_keys(docs, runs_by_doc, "id_hash")
    excerpts = candidate_docs.join(runs_by_doc, DOCUMENT_KEY).mapInArrow(
        partial(_extract_excerpts, width=width), schema
    )
    return _with_shards(scratch.store(excerpts), shard_words, scratch)


def _with_shards(
    excerpts: DataFrame, shard_words: int, scratch: ScratchFolder
) -> DataFrame:
    total_words = excerpts.agg(F.sum("words")).first()[0] or 0
    num_shards = max(
        math.ceil(total_words / shard_words),
        excerpts.sparkSession.sparkContext.defaultParallelism,
    )
    shards_per_owner = excerpts.groupBy("owner").agg(
        F.ceil(F.sum("words") / shard_words).alias("parts")
    )
    skewed_owners = broadcast_if_small(
        scratch.store(shards_per_owner.filter(F.col("parts") > 1))
    )
    # Salt by position in the stored file, which distinguishes even identical rows and is stable across task retries.
    salted_excerpts = excerpts.withColumn(
        "lot", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    salted_shard = F.xxhash64("owner", F.pmod("lot", "parts")).bitwiseOR(-(2**63))
    shard = F.when(
        F.col("parts").isNull(), F.pmod("owner", F.lit(num_shards))
    ).otherwise(salted_shard)
    return salted_excerpts.join(skewed_owners, "owner", "left").select(
        shard.alias("shard"), *DOCUMENT_KEY, "start", "text"
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share the same anchor position."""
    anchor_words = max(1, width // 2 - 1)
    for batch in split_text_batches(batches):
        tokenized = TokenizedTexts(batch["text"])
        hashes = reduce_sliding_windows(tokenized.hashes(), anchor_words, hash_pairs)
        doc_indices, window_starts = tokenized.windows(width)
        anchors = reduce_sliding_windows(hashes, width - anchor_words + 1, np.minimum)[
            window_starts
        ]
        # In periodic text, an anchor that slides out of the window is replaced by the same hash at another position.
        run_starts = np.flatnonzero(
            mark_run_starts(doc_indices)
            | mark_run_starts(anchors)
            | (hashes[window_starts - 1] == anchors)
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices[run_starts])
                    for name in DOCUMENT_KEY
                },
                "anchor": anchors[run_starts].view(np.int64),
                "first": (
                    window_starts[run_starts]
                    - tokenized.offsets[doc_indices[run_starts]]
                ).astype(np.int32),
                "windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
            }
        )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same owner into bounded-length excerpts and extract their text."""
    for batch in split_text_batches(batches):
        tokenized = TokenizedTexts(batch["text"])
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        word_offsets, window_counts, owners = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        is_excerpt_start = (
            mark_run_starts(doc_indices)
            | mark_run_starts(owners)
            | mark_run_starts(word_offsets // _MAX_EXCERPT_WINDOWS)
        )
        is_excerpt_start[1:] |= word_offsets[1:] != (word_offsets + window_counts)[:-1]
        excerpt_starts = np.flatnonzero(is_excerpt_start)
        lengths = (
            np.add.reduceat(window_counts, excerpt_starts, dtype=np.int64) + width - 1
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices[excerpt_starts])
                    for name in DOCUMENT_KEY
                },
                "owner": owners[excerpt_starts],
                "start": word_offsets[excerpt_starts].astype(np.int64),
                "words": lengths,
                "text": tokenized.phrases(
                    tokenized.offsets[doc_indices[excerpt_starts]]
                    + word_offsets[excerpt_starts],
                    lengths,
                ),
            }
        )
