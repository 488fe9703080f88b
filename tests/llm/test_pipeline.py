from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_df, write_parquet
from tests.llm.corpus import make_near_duplicate, generate_text, add_conflicting_columns
from tripflow.llm.packing import get_tokenizer_path
from tripflow.llm.queries import TOKENIZER

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

EDGE_CASE_ROWS = [
    (None, generate_text("no id", 80), None, None, None),
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    *[(3, generate_text("twice", 80), "aa", "web", 1)] * 2,
    (4, generate_text("long", 30_000), "aa", "books", 1),
]


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 120) for doc_id in range(12)}
    passage = generate_text("passage", 60)
    # Synthetic documents with deliberately low-quality or duplicated content.
    dirty_docs = {
        20: generate_text("junk", 120).upper().replace(" ", "!! "),
        21: "Too short.",
        22: clean_docs[0],
        23: make_near_duplicate(clean_docs[1], 1, 2),
        24: f"{generate_text('first', 70)} one\n{passage}",
        25: f"{passage}\ntwo {generate_text('second', 70)}",
    }
    rows = [
        (doc_id, text, "aa", "web", len(text))
        for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    write_parquet(tmp_path / "documents.parquet", rows, COLUMNS)
    token_ids_by_copy = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_copy.setdefault((segment.doc_id, segment.doc_offset), []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    decoded_docs = [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for (doc_id, _), token_ids in token_ids_by_copy.items()
    ]
    expected = clean_docs | {
        24: f"{generate_text('first', 70)} one",
        25: f"two {generate_text('second', 70)}",
    }
    assert set(decoded_docs) == set(expected.items())
    total_words = sum(len(text.split()) for text in expected.values())
    assert sum(len(text.split()) for _, text in decoded_docs) == pytest.approx(
        1.5 * total_words, abs=60
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", {None: 1, 3: 2, 4: 1}),
        ("jaccard_join", {None: 1, 1: 1, 2: 1, 3: 1, 4: 1}),
        ("substring_dedup", {None: 1, 1: 1, 2: 1, 4: 1}),
        ("source_mixing", {None: 2, 3: 4, 4: 1}),
        ("packing", {None: 1, 1: 1, 2: 1, 3: 2, 4: 1}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = add_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, **COLUMNS),
        "kept",
        "component_id",
        "n_removed",
        "taken",
        "ids",
    )
    result_df = stage(spark, docs_df, "")
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert dict(result_df.dtypes) == COLUMNS
    assert Counter(row.doc_id for row in result_df.collect()) == kept
    assert stage(spark, make_df(spark, [], **COLUMNS), "").collect() == []
