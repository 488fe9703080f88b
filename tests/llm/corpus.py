"""Helpers for building small test corpora. All words, languages, pages and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Three synthetic languages, each defined by its stop words and the syllables used to generate all other words.
LANGUAGES = {
    "aa": (
        "ta ko mi na ru se".split(),
        "ka ki ko ta to mi mo na ni ra ru sa se yo".split(),
    ),
    "bb": (
        "und der ist vel zum ein".split(),
        "sch ber gen ung ach lich ter vor wal str eis pf".split(),
    ),
    "cc": ("же на по да ли но".split(), "ра ло ви не да ст ко ми жу ше бы тр".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\u00a0b\u2003c d",
    "\U0001f600 \U0001f600 É é",
    "nul\x00byte \n\n",
]


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` words split into sentences and lines. About a third are stop words."""
    rng = random.Random(str(seed))
    stop_words, syllables = LANGUAGES[language]
    parts = []
    for position in range(n_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 1 / 3 else rare_word
        parts.append(word.capitalize() if position % 12 == 0 else word)
        parts.append({11: ". ", 23: ".\n"}.get(position % 24, " "))
    return "".join(parts).rstrip()


def make_near_duplicate(text: str, seed: object, n_edits: int) -> str:
    """Create a near duplicate of ``text`` by replacing ``n_edits`` randomly chosen words."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    return make_df(
        spark,
        rows,
        doc_id="bigint",
        text="string",
        **dict.fromkeys(extra_columns, "string"),
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in ("row", "odd name.`", *names)}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "InPandas", "InArrow"))
