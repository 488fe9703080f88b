import math
import random
from collections import Counter

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tripflow.llm.quality import evaluate_quality, fit_references, score_corpus

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic texts that are deliberately corrupted.
LOW_QUALITY_TEXTS = {
    "shouting": generate_text("shouting", 200).upper().replace(" ", "!! "),
    "symbols": generate_text("symbols", 200).replace(" ", "$$$ "),
    "menu": generate_text("menu", 60).replace(" ", " | "),
    "keywords": " ".join(
        word for word in generate_text("keywords", 400).split() if len(word) > 3
    ),
}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for language in ("aa", "bb")
        for seed in range(12)
    ]
    low_quality_duplicates = [(None, LOW_QUALITY_TEXTS["shouting"], "aa")] * 6
    rare_language_rows = [(1, generate_text(1, 200, "cc"), "cc"), (2, None, None)]
    return fit_references(
        add_conflicting_columns(
            documents(
                spark, rows + low_quality_duplicates + rare_language_rows, "lang"
            ),
            "words",
            "language",
        )
    )


def test_fits_reference_per_frequent_language_despite_low_quality_text(references):
    assert [reference.language for reference in references] == ["aa", "bb"]
    for reference in references:
        assert set(LANGUAGES[reference.language][0]) <= reference.word_shares.keys()
        assert 0.2 < sum(reference.word_shares.values()) < 0.4
        assert (
            sum(reference.class_shares) == pytest.approx(1)
            and reference.class_shares[-1] == 0
        )


def test_base_metrics_match_brute_force(spark, references):
    rng = random.Random(1)
    fragments = ["a", "b", "<", " ", " ", "\n", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=length)) for length in range(0, 400, 7)
    ]
    repeated_passage = generate_text("half", 15)
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        *(
            f"{repeated_passage} {generate_text(2, gap_words)} {repeated_passage}"
            for gap_words in (29, 30)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "x x x",
        "x x x x",
        "ha " * 30_000 + generate_text("long", 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "same id"), (0, "same id")]
    docs_df = add_conflicting_columns(
        documents(spark, [(*row, None) for row in rows], "lang"),
        "KEPT",
        "n_words",
        "words",
    )
    evaluated_df = evaluate_quality(docs_df, references)
    expected = sort_rows(
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    )
    assert collect_sorted_rows(evaluated_df, "doc_id", *BASE_COLUMNS) == expected
    assert evaluated_df.columns[:6] == [
        "doc_id",
        "text",
        "lang",
        "row",
        "odd name.`",
        "words",
    ]
    assert_no_python_udfs(evaluated_df)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # Among 400,000 distinct n-grams, about twenty pairs collide on a 32-bit hash.
    distinct_words = " ".join(f"w{i}" for i in range(400_000))
    docs_df = documents(
        spark,
        [(1, distinct_words, None), (2, f"{distinct_words} w7 w8 w9", None)],
        "lang",
    )
    assert collect_sorted_rows(
        evaluate_quality(docs_df, []), "doc_id", "n_repeat_words"
    ) == [(1, 0), (2, 6)]


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    clean_docs = [
        (generate_text("fresh", 300), "aa"),
        (generate_text("fresh", 50, "bb"), "bb"),
        (generate_text("mislabelled", 300, "bb"), "aa"),
        (generate_text("unlabelled", 300), None),
        (generate_text("without reference", 300, "cc"), "cc"),
    ]
    rows = (
        [(0, *doc) for doc in clean_docs]
        + [(1, text, "aa") for text in LOW_QUALITY_TEXTS.values()]
        + [(2, None, None)]
    )
    evaluated_df = evaluate_quality(documents(spark, rows, "lang"), references)
    assert Counter(
        collect_sorted_rows(evaluated_df, "doc_id", "base_failed", "kept")
    ) == {
        (0, False, True): len(clean_docs),
        (1, False, False): len(LOW_QUALITY_TEXTS),
        (2, True, False): 1,
    }


def test_distances_match_jensen_shannon_and_are_null_below_min_length(
    spark, references
):
    def jensen_shannon_distance(left, right):
        pairs = [*zip(left, right), *zip(right, left)]
        return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)

    def add_other_bucket(shares):
        return [*shares, 1 - sum(shares)]

    text = generate_text("measured", 149) + " 7#"
    class_predicates = (
        str.isspace,
        lambda c: c.islower() or c.isdigit(),
        str.isupper,
        lambda c: c == ".",
    )
    class_shares = add_other_bucket(
        [sum(map(predicate, text)) / len(text) for predicate in class_predicates]
    )
    word_distance = min(
        jensen_shannon_distance(
            add_other_bucket([text.split().count(word) / 150 for word in shares]),
            add_other_bucket(list(shares.values())),
        )
        for shares in (reference.word_shares for reference in references)
    )
    evaluated_df = evaluate_quality(
        documents(spark, [(1, text, "aa"), (2, text[:149], "aa")], "lang"), references
    )
    assert collect_sorted_rows(
        evaluated_df, "doc_id", "character_distance", "word_distance"
    ) == [
        pytest.approx(
            (
                1,
                min(
                    jensen_shannon_distance(class_shares, reference.class_shares)
                    for reference in references
                ),
                word_distance,
            )
        ),
        (2, None, None),
    ]


def test_score_corpus_matches_fit_then_evaluate(spark):
    rows = [(seed, generate_text(seed, 200), "aa") for seed in range(8)] + [
        (8, generate_text(8, 200, "cc"), "cc")
    ]
    rows += [(9, LOW_QUALITY_TEXTS["symbols"], "aa")] * 2 + [
        (None, text, None) for text in EDGE_CASE_TEXTS
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows, "lang"), "kept", "n_chars", "word_counts"
    )
    scored_df = score_corpus(docs_df)
    evaluated_df = evaluate_quality(docs_df, fit_references(docs_df)).drop("text")
    assert scored_df.columns == evaluated_df.columns
    assert Counter(scored_df.collect()) == Counter(evaluated_df.collect())
    assert (
        collect_sorted_rows(scored_df.filter("doc_id = 9"), "base_failed", "kept")
        == [(False, False)] * 2
    )


def test_empty_table_yields_no_references_and_falls_back_to_base_rules(spark):
    empty_df = documents(spark, [], "lang")
    assert fit_references(empty_df) == []
    assert evaluate_quality(empty_df, []).collect() == []
    assert score_corpus(empty_df).collect() == []
    assert collect_sorted_rows(
        evaluate_quality(
            documents(spark, [(1, LOW_QUALITY_TEXTS["symbols"], None)], "lang"), []
        ),
        "kept",
    ) == [(True,)]
