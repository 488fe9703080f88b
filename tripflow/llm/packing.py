"""Sequence packing: concatenate the tokens of all documents and split the stream into fixed-length sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import CHUNK_BYTES, lengths_to_offsets, split_text_batches
from tripflow.llm.columns import integer_divide
from tripflow.llm.frames import with_partition_offsets
from tripflow.llm.tokens import BatchEncoder
from tripflow.workspace import materialize

# Token ids are stored as little-endian unsigned integers of this many bytes.
TOKEN_ID_BYTES = 4


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: Path | str,
    sequence_length: int = 1024,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per document segment.

    Each row has ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence) and ``doc_offset`` (the document's global token offset).
    Every sequence but the last is full. ``tokenizer_path`` is a ``tokenizers`` file on the driver.

    The order and partitioning of ``docs`` are preserved, so no text or tokens are shuffled. The first pass
    tokenizes, computes offsets within each partition and writes the token ids to shared storage. The second adds
    the totals of the preceding partitions and splits at multiples of ``sequence_length``.

    ``end_id`` is appended to every document and is the only token for null or empty text. Long documents can span
    multiple sequences. Rows with null or duplicate ids are packed normally and can be distinguished by
    ``doc_offset``. Empty input returns no rows. Only the ``doc_id`` and ``text`` columns are read.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    texts_df = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    tokenized_df = _tokenize_documents(
        texts_df, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
    )
    materialized_df = materialize(
        tokenized_df.withColumn("partition", F.spark_partition_id()), "token_ids"
    )
    offsets_df, _ = with_partition_offsets(materialized_df, F.col("doc_tokens"))
    # Deriving the length from the ids column makes Spark read it once per document rather than once per segment.
    doc_start = F.col("doc_offset")
    doc_end = F.col("doc_offset") + integer_divide(F.length("ids"), TOKEN_ID_BYTES)
    sequence_ids = F.sequence(
        integer_divide(doc_start, sequence_length),
        integer_divide(doc_end - 1, sequence_length),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    start = F.greatest(sequence_start - doc_start, F.lit(0))
    length = F.least(doc_end, sequence_start + sequence_length) - doc_start - start
    return (
        offsets_df.withColumn(
            "doc_offset", F.col("partition_offset") + F.col("in_partition")
        )
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            F.col("ids")
            .substr(
                (start * TOKEN_ID_BYTES + 1).cast("int"),
                (length * TOKEN_ID_BYTES).cast("int"),
            )
            .alias("ids"),
            "doc_tokens",
            "sequence_id",
            (doc_start + start - sequence_start).alias("offset"),
            "doc_offset",
        )
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, with padded ``ids``, ``n_tokens`` and document ``boundaries``."""
    boundary = F.struct("offset", "length", "doc_id", "start")
    sorted_segments = F.sort_array(
        F.collect_list(F.struct(boundary.alias("boundary"), "ids"))
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little") * sequence_length)
    ids = F.aggregate(
        F.reverse(F.col("pieces.ids")),
        padding,
        lambda acc, segment: F.concat(segment, acc),
    )
    return (
        segments_df.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            ids.substr(1, sequence_length * TOKEN_ID_BYTES).alias("ids"),
            "n_tokens",
            F.col("pieces.boundary").alias("boundaries"),
        )
    )


def _tokenize_documents(
    texts_df: DataFrame, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Return each document's token ids, token count and token offset within its partition."""
    tokenizer_broadcast = texts_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, but by default the tokenizer starts a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, chunk_offset = None, 0
        for chunk in split_text_batches(batches, 2 * CHUNK_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            ids, counts = encoder.encode(chunk["text"])
            stream = np.insert(ids, np.cumsum(counts), end_id).astype(
                f"<u{TOKEN_ID_BYTES}"
            )
            offsets = lengths_to_offsets(counts + 1)
            buffers = [
                None,
                pa.py_buffer((offsets * TOKEN_ID_BYTES).astype(np.int32)),
                pa.py_buffer(stream),
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": pa.Array.from_buffers(pa.binary(), len(counts), buffers),
                    "doc_tokens": counts + 1,
                    "in_partition": chunk_offset + offsets[:-1],
                }
            )
            chunk_offset += offsets[-1]

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        tokenize, f"doc_id {id_type}, ids binary, doc_tokens long, in_partition long"
    )
