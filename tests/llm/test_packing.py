from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tripflow.llm import tokens
from tripflow.llm.packing import assemble_sequences, pack_documents, get_tokenizer_path

SPACES = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x85"]
FRAGMENTS = [*SPACES, "a", "The", "'s", "'", "é", "語", "42", "!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def unpack_token_ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.BatchEncoder(tokenizer_json)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode(
            pa.array(["sliced off", *texts], pa.string())[1:]
        )
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_packed_segments_are_contiguous_and_reconstruct_all_documents(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000, "cc"),
        *(generate_text(length, length) for length in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    segments_df = pack_documents(
        add_conflicting_columns(documents(spark, rows), "ids", "offset", "partition"),
        path,
        64,
        end_id=7,
    )
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    token_stream, reconstructed = [], []
    for _, doc_segments in groupby(
        segments_df.orderBy("sequence_id", "offset").collect(),
        lambda segment: segment.doc_offset,
    ):
        token_ids = []
        for segment in doc_segments:
            assert (segment.sequence_id, segment.offset, segment.start) == (
                *divmod(len(token_stream), 64),
                len(token_ids),
            )
            assert (
                0
                < segment.length
                == len(unpack_token_ids(segment.ids))
                <= 64 - segment.offset
            )
            token_ids += unpack_token_ids(segment.ids)
            token_stream += unpack_token_ids(segment.ids)
        assert segment.doc_tokens == len(token_ids)
        reconstructed.append((segment.doc_id, token_ids))
    assert reconstructed == expected

    sequences = sorted(assemble_sequences(segments_df, 64, pad_id=9).collect())
    assert [
        token for row in sequences for token in unpack_token_ids(row.ids)
    ] == token_stream + [9] * (-len(token_stream) % 64)
    assert all(
        row.n_tokens == sum(boundary.length for boundary in row.boundaries)
        for row in sequences
    )


def test_empty_table(spark, path):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), path)).collect() == []
    )
