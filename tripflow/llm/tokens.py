"""Batch text tokenization using a serialized ``tokenizers`` tokenizer."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripflow.llm.arrays import (
    iter_weighted_slices,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)

_REMEMBERED_BYTES = 16 * 1024 * 1024
_BYTES_PER_CALL = 64 * 1024
_JOINED_BYTES = 2 * 1024
_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


class BatchEncoder:
    """Encodes texts to exactly the ids of ``Tokenizer.encode`` without special tokens, padding or truncation.

    A byte-level tokenizer never merges across the space before a word, so texts are split there and each distinct
    segment is encoded once and cached, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _bytes_per_token(self._tokenizer)
            if _supports_word_splitting(self._tokenizer)
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text. A null text has no tokens."""
        texts = texts.fill_null("")
        if self._token_bytes is None:
            return self._encode_each(texts)
        segments, segment_offsets = _split_at_word_boundaries(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        counts = self._counts[cache_indices]
        return self._ids[
            concat_ranges(lengths_to_offsets(self._counts)[cache_indices], counts)
        ], np.diff(lengths_to_offsets(counts)[segment_offsets])

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._counts = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _learn(self, unique_segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached segments, and return the cache index of every segment."""
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(unique_segments), -1)
        input_indices = (
            pc.index_in(self._pieces, value_set=unique_segments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        ends_in_space = pc.utf8_is_space(pc.utf8_slice_codeunits(unique_segments, -1))
        is_joinable = pc.and_not(
            pc.starts_with(unique_segments, " "), ends_in_space
        ).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_joinable, self._encode_joined),
            (~is_joinable, self._encode_each),
        ):
            miss_indices = np.flatnonzero(mask & (cache_indices < 0))
            new_segments = unique_segments.take(miss_indices)
            ids, counts = encode(new_segments)
            cache_indices[miss_indices] = len(self._pieces) + np.arange(
                len(miss_indices)
            )
            self._pieces = pa.concat_arrays([self._pieces, new_segments])
            self._counts, self._ids = np.concatenate(
                (self._counts, counts)
            ), np.concatenate((self._ids, ids))
        return cache_indices

    def _encode_joined(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate and encode short segments, then recover per-segment token counts from token byte lengths."""
        lengths = pc.binary_length(segments).to_numpy()
        batch_sizes = np.array(
            [
                batch.stop - batch.start
                for batch in iter_weighted_slices(lengths, _JOINED_BYTES)
            ],
            dtype=np.int64,
        )
        ids, _ = self._encode_each(
            pc.binary_join(
                build_list_array(segments.cast(pa.string()), batch_sizes), ""
            )
        )
        return ids, np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(lengths)
            )
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, counts = [np.empty(0, np.uint32)], []
        for batch in iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            counts.extend(map(len, encodings))
        return np.concatenate(id_chunks), np.array(counts, dtype=np.int64)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer preserves every byte and starts a new token at the space before each word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(getattr(model, option, True) for option in _UNSUPPORTED_BPE_OPTIONS)
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id. Byte-level tokens use one character per byte; added tokens are plain text."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of segments, and offsets into it for the start of each text and the end of the last.

    Texts are split before each space adjacent to a visible ASCII character. Other neighbours could be Unicode
    whitespace, which the tokenizer would group with the space.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    is_visible = (text_bytes > 0x20) & (text_bytes < 0x7F)
    is_boundary = np.zeros(len(text_bytes) + 1, dtype=bool)
    is_boundary[1:-2] = (text_bytes[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    ), np.searchsorted(boundaries, offsets)
