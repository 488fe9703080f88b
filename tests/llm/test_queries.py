"""Tests for the predefined queries on the smallest sample dataset."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force
from tripflow.llm import expected_sql, queries
from tripflow.llm.packing import get_tokenizer_path

SQL_CASES = {
    queries.jaccard_components: expected_sql.JACCARD_COMPONENTS,
    queries.repeated_passages: expected_sql.REPEATED_PASSAGES,
    queries.url_verdicts: expected_sql.URL_VERDICTS,
}


def column(sample_dir, table_name, column_name):
    """Return a column's values keyed by the table's ID (its first column)."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("query", SQL_CASES)
def test_query_matches_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_CASES[query], sample_dir)


def test_quality_filter_matches_labels(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    labels = column(sample_dir, "labels", "quality")
    rows = queries.divergence_quality(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        i: brute_force.compute_base_metrics(text) for i, text in texts.items()
    }
    assert all(
        row.kept == (labels[row.doc_id] == 1 and not row.base_failed)
        for row in rows
        if row.doc_id in labels
    )


def test_hamming_search_has_full_recall(spark, sample_dir):
    vectors = column(sample_dir, "embeddings", "embedding")
    codes = {
        i: sum(1 << bit for bit, value in enumerate(vector) if value > 0)
        for i, vector in vectors.items()
    }
    expected = brute_force.find_nearest_neighbours(
        codes, {i: code for i, code in codes.items() if i % 100 == 0}, 10
    )
    assert (
        collect_sorted_rows(queries.hamming_neighbours(spark, sample_dir)) == expected
    )


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (i, extract_article_text(page), len(extract_article_text(page)))
        for i, page in column(sample_dir, "pages", "html").items()
    ]
    assert collect_sorted_rows(
        queries.page_main_text(spark, sample_dir), "page_id", "text", "n_chars"
    ) == sorted(expected)


def test_packed_segment_checksums_match_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER)))
    texts = column(sample_dir, "documents", "text")
    token_ids = {
        i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for i, text in texts.items()
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        == row.ids_crc32
        for row in segments
    )
    end_offsets = [1024 * row.sequence_id + row.offset + row.length for row in segments]
    assert (
        max(end_offsets)
        == sum(row.length for row in segments)
        == sum(map(len, token_ids.values()))
    )


def test_shards_contain_each_document_exactly_once(spark, sample_dir):
    encoded_texts = {
        i: text.encode() for i, text in column(sample_dir, "documents", "text").items()
    }
    rows = queries.feistel_shards(spark, sample_dir).collect()
    expected = {
        i: (len(text_bytes) + 8, zlib.crc32(text_bytes), "rows")
        for i, text_bytes in encoded_texts.items()
    }
    assert {row.doc_id: row[1:4] for row in rows} == expected
    assert sorted(24 * row.slot + row.shard for row in rows) == list(
        range(len(encoded_texts))
    )


def test_source_mix_samples_each_source_to_target_size(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sampled_by_source = Counter()
    for row in rows:
        sampled_by_source[row.source] += row.taken
    assert all(
        sampled_by_source[row.source] == round(row.target) <= 2 * row.source_size
        for row in rows
    )
    assert all(row.taken <= 2 * row.size for row in rows)
    total_words = sum(
        len(brute_force.words(text))
        for text in column(sample_dir, "documents", "text").values()
    )
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * total_words
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    rows = queries.language_mixtures(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )
