"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use tens of bytes per byte of text, so tasks process text in chunks of this size.
CHUNK_BYTES = 1024 * 1024

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totaling at most ``max_bytes``. An oversized text gets its own slice."""
    return iter_weighted_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds at most ``max_bytes``, or a single oversized text."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
        # Spark reuses Python workers. The Arrow allocator and the system allocator used by NumPy would
        # otherwise each retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single 64-bit hash."""
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded as ``codes`` into a ``vocabulary``.

    Texts are split on ASCII whitespace, and a null text has no words. Text ``i`` has ``counts[i]`` words,
    starting at position ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(token_lists.values).to_numpy() > 0
        encoded = token_lists.values.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = lengths_to_offsets(is_word)[
            token_lists.offsets.to_numpy()
        ]
        self.counts: np.ndarray = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the word at each position. Hashes are deterministic across tasks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in unique_words],
            dtype=np.uint64,
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every n-gram of ``width`` words within a single text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.offsets[:-1], ngram_counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each range of positions with single spaces."""
        words = self.vocabulary.cast(pa.string()).take(
            self.codes[concat_ranges(starts, lengths)]
        )
        return pc.binary_join(build_list_array(words, lengths), " ")
