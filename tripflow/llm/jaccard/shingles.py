"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tripflow.llm.arrays import (
    TokenizedTexts,
    mark_run_starts,
    reduce_sliding_windows,
    hash_pairs,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)


def build_shingle_sets(
    texts: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Build the set of ``shingles`` for each ``doc_id`` and ``text``, along with its ``size`` and 128-bit ``digest``.

    Shingles are 64-bit hashes. A ``sample_fraction`` below 1 keeps only the shingles in that fraction of the hash
    range, which is the same for every document. Size and digest always describe the full set.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            hashes, offsets = _compute_distinct_shingles(chunk["text"], width)
            in_sample = hashes <= max_hash
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(hashes[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                    "shingles": build_list_array(
                        hashes[in_sample].view(np.int64),
                        np.diff(lengths_to_offsets(in_sample)[offsets]),
                    ),
                }
            )

    return texts.mapInArrow(
        hash_texts, "doc_id long, size long, digest binary, shingles array<long>"
    )


def _compute_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Pad non-empty texts shorter than the shingle width so that they produce one shingle.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    word_offsets = lengths_to_offsets(lengths)
    padded = np.zeros(word_offsets[-1], np.uint64)
    padded[concat_ranges(word_offsets[:-1], words.counts)] = words.hashes()
    num_shingles = np.maximum(lengths - width + 1, 0)
    hashes = reduce_sliding_windows(padded, width, hash_pairs)[
        concat_ranges(word_offsets[:-1], num_shingles)
    ]
    offsets = lengths_to_offsets(num_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = mark_run_starts(hashes)
    is_first_occurrence[offsets[:-1][num_shingles > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
