"""Substring deduplication: remove every passage that occurs more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.columns import pack_passthrough_columns
from tripflow.llm.frames import split_by_keys, stored_steps
from tripflow.llm.repeats.automata import locate_passages
from tripflow.llm.repeats.passages import find_repeated_passages
from tripflow.llm.repeats.routing import DOCUMENT_KEY, shard_excerpts
from tripflow.workspace import materialize


def remove_repeats(
    docs: DataFrame,
    window_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = 250_000,
) -> DataFrame:
    """Remove from ``text_col`` every window of ``window_words`` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including those within a single
    document. Remaining words keep the whitespace that follows them. ``removed_spans`` lists the removed word ranges
    as ``[start, end)``, and ``n_removed`` is their total word count.

    1. Stream all documents and route candidate excerpts to shards.
    2. Verify the repeated passages in each shard.
    3. Compile those passages into Aho-Corasick automata to locate every occurrence in the shard's text.

    Null, empty and short texts are unchanged, and long texts are processed in full. Duplicate rows are treated like
    any other duplicate text; IDs may be null. Every row is returned once, and empty input yields empty output.
    The added columns overwrite input columns of the same name. ``shard_words`` affects task size, never the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    content = F.col(text_col).cast("string")
    key_cols = [
        F.xxhash64(id_col, content).alias("id_hash"),
        F.hash(content).alias("text_hash"),
    ]
    with stored_steps(docs.sparkSession) as scratch:
        excerpts = shard_excerpts(
            docs.select(*key_cols, content.alias("text")),
            window_words,
            shard_words,
            scratch,
        )
        passages = scratch.store(find_repeated_passages(excerpts, window_words))
        spans = materialize(
            _merge_spans_per_document(locate_passages(excerpts, passages)),
            "repeated_spans",
        )
    keyed_docs = docs.select(
        *key_cols, pack_passthrough_columns(docs, ("removed_spans", "n_removed"))
    )
    candidate_docs, unchanged_docs = split_by_keys(keyed_docs, spans, "id_hash")
    original_text = F.col("row")[text_col].cast("string")
    matched_spans = F.col("spans")
    # Only send texts that have spans to remove to the Python worker.
    cleaned_text = F.coalesce(
        F.arrow_udf(_remove_spans_batch, "string")(
            F.when(matched_spans.isNotNull(), original_text), matched_spans
        ),
        original_text,
    )
    cleaned_docs = candidate_docs.join(spans, DOCUMENT_KEY, "left").withColumn(
        "row", F.col("row").withField(text_col, cleaned_text)
    )
    removed_spans = F.coalesce(matched_spans, F.array())
    return cleaned_docs.unionByName(
        unchanged_docs.withColumn("spans", F.lit(None))
    ).select(
        "row.*",
        removed_spans.alias("removed_spans"),
        _total_length(removed_spans).alias("n_removed"),
    )


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _merge_spans_per_document(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.distinct()
        .withColumn("opens", F.col("start") > F.coalesce(previous_max_end, F.lit(-1)))
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.large_binary()), spans)
    return pa.array(
        (
            (
                _remove_spans(text.as_py(), doc_spans.as_py())
                if doc_spans.is_valid
                else None
            )
            for text, doc_spans in rows
        ),
        pa.string(),
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    padded_bytes = np.frombuffer(b" " + text, np.uint8)
    is_space = (padded_bytes == 0x20) | (
        (padded_bytes >= 0x09) & (padded_bytes <= 0x0D)
    )
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_starts = [0, *(word_starts[span["end"]] for span in spans)]
    retained_ends = [*(word_starts[span["start"]] for span in spans), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(retained_starts, retained_ends)
    ).rstrip()
