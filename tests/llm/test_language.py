import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tripflow.llm.language import identify_languages, train_language_model


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in LANGUAGES
        for seed in range(5)
    ]
    edge_cases = [
        (None, None, "aa"),
        (None, "", "bb"),
        (None, "123", "cc"),
        (None, generate_text("unlabelled", 900, "cc"), None),
    ]
    return train_language_model(
        add_conflicting_columns(documents(spark, rows + edge_cases, "lang"), "language")
    )


def test_detects_only_the_true_language_for_unseen_texts(spark, model):
    rows = [
        (None, generate_text(length, length, lang), lang)
        for lang in LANGUAGES
        for length in (*range(5, 30), 60_000)
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + rows[:1], "lang"), "score", "prediction"
    )
    predictions = identify_languages(docs, model).drop("text").collect()
    assert len(predictions) == len(rows) + 1
    assert all(
        row.lang_pred == row.lang and row.languages == [(row.lang, 1.0)]
        for row in predictions
    )
    assert all(0.99 < row.score <= 1 for row in predictions)


def test_reports_language_proportions_and_ignores_single_foreign_word(spark, model):
    parts = {
        lang: generate_text("mixed", length, lang)
        for lang, length in (("bb", 600), ("cc", 200), ("aa", 100))
    }
    docs = documents(
        spark, [(1, "\n".join(parts.values())), (2, f"{parts['bb']} kakimo")]
    )
    mixed_row, foreign_word_row = sorted(identify_languages(docs, model).collect())
    total_bytes = sum(len(text.encode()) for text in parts.values())
    assert [prediction.language for prediction in mixed_row.languages] == list(parts)
    assert dict(mixed_row.languages) == pytest.approx(
        {lang: len(parts[lang].encode()) / total_bytes for lang in parts}, abs=0.01
    )
    assert (mixed_row.lang_pred, mixed_row.score) == mixed_row.languages[0]
    assert foreign_word_row.languages == [("bb", 1.0)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 34 \U0001f600", "\u0301", "語", "1x"]
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [(row.lang_pred, row.score, row.languages) for row in predictions[:5]] == [
        ("und", 0.0, [])
    ] * 5
    assert all(
        row.lang_pred in LANGUAGES and 0 < row.score <= 1 for row in predictions[5:]
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "yy"), (2, "same words", "xx")], "lang")
    assert (
        collect_sorted_rows(
            identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
        )
        == [("xx", 0.5)] * 2
    )


def test_empty_tables(spark, model):
    empty_df = documents(spark, [], "lang")
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "words")]), train_language_model(empty_df)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
