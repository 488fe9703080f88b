import random

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tripflow.llm.repeats.removal import remove_repeats


def assert_matches_brute_force(cleaned_rows, input_rows, width):
    retained_words = brute_force.remove_repeated_passages(
        [text for _, text in input_rows], width
    )
    expected = [
        (doc_id, doc_words, len(brute_force.words(text)) - len(doc_words))
        for (doc_id, text), doc_words in zip(input_rows, retained_words)
    ]
    assert sort_rows(
        (row.doc_id, brute_force.words(row.text), row.n_removed) for row in cleaned_rows
    ) == sort_rows(expected)


def test_removes_all_occurrences_of_repeats_and_preserves_other_text(spark):
    passage = generate_text("passage", 35)
    short_passage = generate_text("short", 34)
    long_text = generate_text("long", 30_000)
    texts = [
        f"  Before,\tit:\n{passage}\nand  after.\n",
        f"{generate_text(1, 50)} {'  '.join(passage.split())}",
        passage.upper(),
        *(f"x{seed} {short_passage} y{seed}" for seed in range(3)),
        *EDGE_CASE_TEXTS * 2,
        "a " * 35,
        "b " * 36,
        "c d e " * 13,
        f"{generate_text('own', 40)} between {generate_text('own', 40)}",
        long_text,
        make_near_duplicate(long_text, 1, 40),
        *(generate_text(seed, 100) for seed in range(10, 30)),
    ]
    rows = [*enumerate(texts), *[(90, generate_text("row", 40))] * 2]
    rows += [(None, passage), (None, generate_text("no id", 60)), (1, "same id")]
    cleaned_rows = remove_repeats(
        add_conflicting_columns(documents(spark, rows), "n_removed", "spans", "id_hash")
    ).collect()
    assert_matches_brute_force(cleaned_rows, rows, 35)
    assert all(
        (row.doc_id, row.text) in rows for row in cleaned_rows if not row.n_removed
    )
    first_doc = next(row for row in cleaned_rows if row.doc_id == 0)
    assert (first_doc.text, first_doc.removed_spans, first_doc.spans) == (
        "  Before,\tit:\nand  after.",
        [(2, 37)],
        "extra",
    )


def test_removes_all_occurrences_when_duplicate_group_exceeds_shard_size(spark):
    rng = random.Random(8)
    base_text = generate_text("base", 80)
    near_duplicates = [make_near_duplicate(base_text, seed, 8) for seed in range(80)]
    small_vocab_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(30)
    ]
    rows = list(enumerate([*near_duplicates, *small_vocab_texts, *[base_text] * 40]))
    assert_matches_brute_force(
        remove_repeats(documents(spark, rows), 10, shard_words=300).collect(), rows, 10
    )


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
