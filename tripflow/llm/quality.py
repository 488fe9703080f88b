"""Quality filtering: keep documents whose character and common-word distributions resemble prose.

Implemented entirely with DataFrame expressions. Scoring needs no shuffle; fitting the references shuffles counts.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.columns import (
    pack_passthrough_columns,
    let,
    text_or_empty,
    split_words,
)
from tripflow.operators.frames import prevent_inlining
from tripflow.workspace import materialize

# Each character is assigned to the first matching class. Whitespace between words is then split out of the
# first class into its own, and a final catch-all class holds symbols and control characters.
CHARACTER_CLASSES = {
    "small letters and digits": r"[\p{Ll}\s\p{Lo}\p{Lm}\p{M}\p{N}\p{Z}]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "punctuation": r"""[.,;:?'"()、。，\p{Pd}\p{Pi}\p{Pf}]+""",
}

# Latin-script text mostly consists of this subset of the first class, which a much cheaper regex can strip.
_PLAIN_CHARACTERS = f"[ {string.ascii_lowercase}]+"

_POSITION_BITS = 32

_ADDED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "character_distance",
    "word_distance",
)
_REFERENCES_TYPE = "array<struct<places:array<int>,word_shares:array<double>,class_shares:array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require ``min_words`` words, with at most ``max_repeat_percent`` percent in repeated trigrams.
    Histograms of short texts are noisy, so each distance applies only to texts of at least its guard length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.14
    character_guard: int = 150
    max_word_distance: float = 0.27
    word_guard: int = 150


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of character classes and common words in a typical document of one language."""

    language: str | None
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


def fit_references(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    num_common_words: int = 16,
    min_words: int = 50,
    min_documents: int = 5,
) -> list[LanguageReference]:
    """Fit a reference for each language with at least ``min_documents`` documents of ``min_words`` or more words.

    A language's common words are its alphabetic words with the highest document frequency. Each relative frequency
    is the median over the qualifying documents, so it is robust to junk or duplicates in less than half of them.
    Documents without a language are treated as a separate language. Empty input yields no references.
    """
    tokenized = _tokenize_documents(docs, text_col, language_col)
    common_words = _find_common_words(
        tokenized.filter(F.size("words") >= min_words), num_common_words
    )
    return _compute_median_references(
        _build_profiles(tokenized, _vocabulary(common_words.values())),
        common_words,
        min_words,
        min_documents,
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Add quality metrics and the pass/fail flag ``kept`` to each document.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by trigrams that occur more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``character_distance`` and ``word_distance``: Jensen-Shannon distances, from 0 to 1, to the nearest
      reference of any language, so mislabelled documents are not penalized. Null below the guard length.

    Documents labelled with a language that has no reference get null distances, and only the base rules apply. Null
    or empty texts have no words and fail those rules. Texts are not truncated, rows are evaluated independently,
    and empty input yields empty output. Input columns with the names above are overwritten.
    """
    vocabulary = _vocabulary(reference.word_shares for reference in references)
    return _apply_quality_rules(
        _build_profiles(_tokenize_documents(docs, text_col, language_col), vocabulary),
        references,
        vocabulary,
        rules,
    )


def score_corpus(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    language_col: str = "lang",
    num_common_words: int = 16,
    min_documents: int = 5,
) -> DataFrame:
    """Return the ``evaluate_quality`` output without the text column, using references fitted on the same corpus.

    Each document's histograms are computed once and materialized for both fitting and scoring. Edge cases and
    empty input are handled as in ``evaluate_quality``.
    """
    tokenized = _tokenize_documents(docs, text_col, language_col, dropped=[text_col])
    common_words = _find_common_words(
        tokenized.filter(F.size("words") >= rules.min_words), num_common_words
    )
    vocabulary = _vocabulary(common_words.values())
    profiles = materialize(_build_profiles(tokenized, vocabulary), "quality_profiles")
    return _apply_quality_rules(
        profiles,
        _compute_median_references(
            profiles, common_words, rules.min_words, min_documents
        ),
        vocabulary,
        rules,
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _tokenize_documents(
    docs: DataFrame, text_col: str, language_col: str, dropped: Sequence[str] = ()
) -> DataFrame:
    return docs.select(
        pack_passthrough_columns(docs, (*_ADDED_COLUMNS, *dropped)),
        text_or_empty(text_col).alias("text"),
        text_or_empty(language_col).alias("language"),
        prevent_inlining(split_words(text_col)).alias("words"),
    )


def _build_profiles(tokenized: DataFrame, vocabulary: Mapping[str, int]) -> DataFrame:
    """Compute the per-document features for fitting and scoring: base metrics plus character and word histograms."""
    return _add_sorted_windows(_add_character_columns(tokenized)).select(
        "row",
        "language",
        F.length("text").alias("n_chars"),
        *(
            metric.cast("long").alias(name)
            for name, metric in _compute_base_metrics().items()
        ),
        _character_class_fractions().alias("class_shares"),
        _count_vocabulary_words(F.col("words"), vocabulary).alias("word_counts"),
    )


def _compute_median_references(
    profiles: DataFrame,
    common_words: Mapping[str, Sequence[str]],
    min_words: int,
    min_documents: int,
) -> list[LanguageReference]:
    if not common_words:
        return []
    vocabulary = _vocabulary(common_words.values())
    indices_by_language = {
        language: [vocabulary[word] for word in words]
        for language, words in common_words.items()
    }
    word_indices = F.try_element_at(
        _typed_literal(indices_by_language, "map<string,array<int>>"), F.col("language")
    )
    fractions = F.concat(
        "class_shares",
        _counts_to_fractions(
            _array_take(F.col("word_counts"), word_indices), F.col("n_words")
        ),
    )
    medians = (
        profiles.filter(F.col("n_words") >= max(min_words, 1))
        .select("language", F.posexplode(fractions).alias("bin", "share"))
        .groupBy(
            "language", "bin", F.floor(F.col("share") * 10_000).alias("basis_points")
        )
        .count()
        .groupBy("language", "bin")
        .agg(
            F.percentile("basis_points", 0.5, F.col("count")).alias("median"),
            F.sum("count").alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    medians_by_language: dict[str, list[float]] = {}
    for row in sorted(medians.collect()):
        medians_by_language.setdefault(row.language, []).append(row.median / 10_000)
    num_classes = len(CHARACTER_CLASSES) + 2
    return [
        LanguageReference(
            language or None,
            _normalize_distribution(bins[:num_classes]),
            dict(zip(common_words[language], bins[num_classes:])),
        )
        for language, bins in medians_by_language.items()
    ]


def _apply_quality_rules(
    profiles: DataFrame,
    references: Sequence[LanguageReference],
    vocabulary: Mapping[str, int],
    rules: QualityRules,
) -> DataFrame:
    n_chars = F.col("n_chars")
    n_words = F.col("n_words")
    is_comparable = F.col("language").isin(
        "", *(reference.language for reference in references if reference.language)
    )
    character_distance, word_distance = _min_reference_distances(references, vocabulary)
    metrics = F.struct(
        *_compute_base_metrics(),
        F.when(
            is_comparable & (n_chars >= rules.character_guard), character_distance
        ).alias("character_distance"),
        F.when(is_comparable & (n_words >= rules.word_guard), word_distance).alias(
            "word_distance"
        ),
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    character_check_failed = F.col("character_distance") > rules.max_character_distance
    word_check_failed = F.col("word_distance") > rules.max_word_distance
    passed = ~F.coalesce(
        base_failed | character_check_failed | word_check_failed, F.lit(False)
    )
    return (
        profiles.select("row", F.inline(F.array(metrics)))
        .withColumns({"base_failed": base_failed, "kept": passed})
        .select("row.*", *_ADDED_COLUMNS)
    )


def _add_character_columns(tokenized: DataFrame) -> DataFrame:
    """Add ``word_chars`` and ``rest``, the text without spaces or lowercase ASCII letters that later regexes scan."""
    remaining_text = F.regexp_replace("text", _PLAIN_CHARACTERS, "")
    return tokenized.withColumns(
        {"word_chars": F.length(F.array_join("words", "")), "rest": remaining_text}
    )


def _add_sorted_windows(tokenized: DataFrame) -> DataFrame:
    """Add ``windows``: a sorted array of word trigrams, each packed as a short hash (high bits) and position (low bits).

    Spark uses a primitive array sort only outside lambdas, and only if the element type is non-nullable.
    """

    def slice_hashes(start: int) -> Column:
        return F.slice("hashes", start, F.greatest(F.size("hashes") - 2, F.lit(0)))

    def combine_hashes(left: Column, right: Column) -> Column:
        return F.shiftrightunsigned(left, 1).bitwiseXOR(right)

    def pack_window(key: Column, position: Column) -> Column:
        return F.shiftleft(F.coalesce(key, F.lit(0)), _POSITION_BITS).bitwiseOR(
            position
        )

    keys = F.zip_with(
        F.zip_with(slice_hashes(1), slice_hashes(2), combine_hashes),
        slice_hashes(3),
        combine_hashes,
    )
    hashed = tokenized.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    return hashed.withColumn(
        "windows", F.sort_array(F.transform(keys, pack_window))
    ).drop("hashes")


def _compute_base_metrics() -> dict[str, Column]:
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count("rest", F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_words_in_repeated_windows(
            F.col("words"), F.col("windows")
        ),
    }


def _count_words_in_repeated_windows(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes duplicates adjacent. The few candidates that share a short hash are re-sorted by a 64-bit hash.
    """

    def same_short_hash(left: Column, right: Column) -> Column:
        return F.shiftrightunsigned(left.bitwiseXOR(right), _POSITION_BITS) == 0

    def with_full_hash(packed_window: Column) -> Column:
        position = packed_window.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        key = F.xxhash64(
            F.get(words, position),
            F.get(words, position + 1),
            F.get(words, position + 2),
        )
        return F.struct(key.alias("key"), position.alias("at"))

    candidates = F.sort_array(
        F.transform(
            F.array_distinct(_find_adjacent_duplicates(windows, same_short_hash)),
            with_full_hash,
        )
    )
    starts = let(
        candidates,
        lambda values: _find_adjacent_duplicates(
            values, lambda left, right: left["key"] == right["key"]
        ),
    )["at"]
    covered_positions = F.transform(
        F.array_distinct(starts), lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_adjacent_duplicates(
    sorted_values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every adjacent pair that satisfies ``is_match``."""
    next_values = F.slice(sorted_values, 2, F.size(sorted_values))
    pairs = F.zip_with(
        sorted_values,
        next_values,
        lambda left, right: F.when(is_match(left, right), F.array(left, right)),
    )
    return F.flatten(F.array_compact(pairs))


def _min_reference_distances(
    references: Sequence[LanguageReference], vocabulary: Mapping[str, int]
) -> tuple[Column, Column]:
    """Return a profile's minimum character-class distance and minimum common-word distance over all references."""
    reference_records = [
        {
            "places": [vocabulary[word] for word in reference.word_shares],
            "word_shares": _normalize_distribution(
                [
                    *reference.word_shares.values(),
                    1 - sum(reference.word_shares.values()),
                ]
            ),
            "class_shares": list(reference.class_shares),
        }
        for reference in references
    ]
    reference_array = _typed_literal(reference_records, _REFERENCES_TYPE)

    def character_distance(reference: Column) -> Column:
        return jensen_shannon_distance(F.col("class_shares"), reference["class_shares"])

    def word_distance(reference: Column) -> Column:
        common_word_fractions = _counts_to_fractions(
            _array_take(F.col("word_counts"), reference["places"]), F.col("n_words")
        )
        word_distribution = let(
            common_word_fractions,
            lambda fractions: F.array_append(fractions, 1 - _array_sum(fractions)),
        )
        return jensen_shannon_distance(word_distribution, reference["word_shares"])

    return F.array_min(F.transform(reference_array, character_distance)), F.array_min(
        F.transform(reference_array, word_distance)
    )


def _find_common_words(docs: DataFrame, top_n: int) -> dict[str, list[str]]:
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    top_words = (
        docs.select("language", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("language", "word")
        # Match inside the aggregation to run the regex once per group. A filter would be pushed below the groupBy.
        .agg(
            F.when(~F.col("word").rlike(r"[^\p{L}\p{M}]"), F.count("*")).alias("count")
        )
        .filter(F.col("count") > 0)
        .select("language", rank.alias("rank"), "word")
        .filter(F.col("rank") <= top_n)
    )
    common_words: dict[str, list[str]] = {}
    for row in sorted(top_words.collect()):
        common_words.setdefault(row.language, []).append(row.word)
    return common_words


def _vocabulary(word_lists: Iterable[Iterable[str]]) -> dict[str, int]:
    """Map each word to its index in ascending sort order, which is the same in Python and Spark."""
    return {word: index for index, word in enumerate(sorted(set().union(*word_lists)))}


def _count_vocabulary_words(words: Column, vocabulary: Mapping[str, int]) -> Column:
    """Count each vocabulary word by run length. Each is appended once before sorting so absent words also have a run."""
    matched_words = F.filter(words, lambda word: word.isin(list(vocabulary)))
    sorted_words = F.sort_array(
        F.concat(matched_words, _typed_literal(list(vocabulary), "array<string>"))
    )

    def run_ends(values: Column) -> Column:
        return F.array_compact(
            F.transform(
                values,
                lambda word, i: F.when(~word.eqNullSafe(F.get(values, i + 1)), i),
            )
        )

    def run_lengths(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1)) - 1
        )

    return let(let(sorted_words, run_ends), run_lengths)


def _character_class_fractions() -> Column:
    """Compute each character class's fraction, stripping classes from ``rest`` in turn so later regexes scan less."""

    def count_by_class(
        text: Column, n_chars: Column, patterns: Sequence[str]
    ) -> Column:
        if not patterns:
            return F.array(n_chars)
        return let(
            F.regexp_replace(text, patterns[0], ""),
            lambda remaining: F.concat(
                F.array(n_chars - F.length(remaining)),
                count_by_class(remaining, F.length(remaining), patterns[1:]),
            ),
        )

    class_counts = count_by_class(
        F.col("rest"), F.col("word_chars"), list(CHARACTER_CLASSES.values())
    )
    return let(
        F.length("text"),
        lambda total: _counts_to_fractions(
            F.array_prepend(class_counts, total - F.col("word_chars")), total
        ),
    )


def _counts_to_fractions(counts: Column, total: Column) -> Column:
    return let(
        F.greatest(total, F.lit(1)),
        lambda denominator: F.transform(counts, lambda count: count / denominator),
    )


def _array_take(values: Column, indices: Column) -> Column:
    return F.transform(indices, lambda index: F.get(values, index))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_distribution(fractions: Sequence[float]) -> list[float]:
    clipped = [max(fraction, 0.0) for fraction in fractions]
    return [fraction / (sum(clipped) or 1.0) for fraction in clipped]


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
