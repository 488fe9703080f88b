"""Locate passages with Aho-Corasick automata, one dictionary shard at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripflow.llm.arrays import TokenizedTexts, iter_weighted_slices
from tripflow.llm.repeats.routing import DOCUMENT_KEY, KEY_COLUMNS

# An automaton uses about 200 bytes of memory per passage word.
_AUTOMATON_WORDS = 250_000

# Each word is encoded as three 7-bit symbols from disjoint alphabets, so matches align with word boundaries.
# One symbol per word would be slower, because the automaton scans a state's outgoing edges linearly.
_SYMBOLS = 3
_SYMBOL_BITS = 7


def locate_passages(excerpts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the word ranges ``[start, end)`` where each document matches a passage from the same shard.

    Overlapping matches within an excerpt are merged.
    """

    def scan_shard(shard_excerpts: pa.Table, shard_passages: pa.Table) -> pa.Table:
        tokenized = TokenizedTexts(shard_excerpts["text"])
        spans = [
            span
            for batch_slice in iter_weighted_slices(
                shard_passages["words"].to_numpy(), _AUTOMATON_WORDS
            )
            for span in _PassageAutomaton(shard_passages["passage"][batch_slice]).scan(
                tokenized
            )
        ]
        row_indices, starts, ends = np.array(spans, dtype=np.int64).reshape(-1, 3).T
        offsets = shard_excerpts["start"].to_numpy()[row_indices]
        doc_keys = {
            name: shard_excerpts[name].take(row_indices) for name in DOCUMENT_KEY
        }
        return pa.table({**doc_keys, "start": offsets + starts, "end": offsets + ends})

    by_shard = excerpts.groupBy("shard").cogroup(passages.groupBy("shard"))
    return by_shard.applyInArrow(scan_shard, f"{KEY_COLUMNS}, start long, end long")


class _PassageAutomaton:
    def __init__(self, passages: pa.ChunkedArray) -> None:
        tokenized = TokenizedTexts(passages)
        self._vocabulary = tokenized.vocabulary
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in self._spelt(tokenized):
            self._automaton.add_word(passage)
        self._automaton.make_automaton()

    def scan(self, tokenized: TokenizedTexts) -> list[list[int]]:
        """Return the row index, start and exclusive end of each word span covered by passages."""
        spans: list[list[int]] = []
        for row_index, encoded_text in enumerate(self._spelt(tokenized)):
            for last_index, length in self._automaton.iter(encoded_text):
                start = (last_index + 1 - length) // _SYMBOLS
                end = (last_index + 1) // _SYMBOLS
                if (
                    spans
                    and spans[-1][0] == row_index
                    and spans[-1][1] <= start <= spans[-1][2]
                ):
                    spans[-1][2] = end
                else:
                    spans.append([row_index, start, end])
        return spans

    def _spelt(self, tokenized: TokenizedTexts) -> Iterator[str]:
        """Encode each text as a symbol string. All out-of-vocabulary words share one encoding."""
        word_ids = (
            pc.index_in(tokenized.vocabulary, value_set=self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        digit_positions = np.arange(_SYMBOLS)
        digits = (
            word_ids[:, None] >> digit_positions * _SYMBOL_BITS
            & (1 << _SYMBOL_BITS) - 1
        )
        symbols = (
            (digits + (digit_positions + 1 << _SYMBOL_BITS))
            .astype("<u2")[tokenized.codes]
            .tobytes()
            .decode("utf-16-le")
        )
        return (
            symbols[start:end]
            for start, end in pairwise((tokenized.offsets * _SYMBOLS).tolist())
        )
