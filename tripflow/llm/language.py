"""Language identification for documents that may mix several languages.

Each word is assumed to come from one language and is scored by its byte n-gram likelihood. Expectation-maximisation
(EM) estimates each document's language proportions, and a language is selected only if it improves the
log-likelihood by more than a penalty. The approach follows Lui, Lau and Baldwin (TACL 2014).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    CHUNK_BYTES,
    TokenizedTexts,
    hash_pairs,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    split_text_batches,
)
from tripflow.llm.columns import pack_passthrough_columns

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_MAX_FEATURES = 2**18
# Cap the parameter count regardless of the number of languages, limiting the broadcast to 32 MB.
_MODEL_CELLS = 2**23
# Smoothing weight of the cross-language mean in each n-gram distribution, which avoids zero probabilities.
_BACKGROUND_WEIGHT = 0.01
# Cap a word's log-likelihood gap to its best language, in nats, to limit the influence of names and typos.
_MAX_WORD_EVIDENCE = 12.0
_BYTES_PER_WORD = 6
_PREDICTION_TYPE = "struct<lang_pred:string,score:double,languages:array<struct<language:string,share:double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities of hashed n-grams."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """EM settings. An extra language must gain more than ``penalty`` nats plus ``penalty_per_word`` per word."""

    penalty: float = 8.0
    penalty_per_word: float = 0.02
    max_iterations: int = 30
    tolerance: float = 0.002


def train_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Train a model from the n-gram counts of labelled documents. Each task emits only its partial sums."""
    labelled_df = docs.select(
        F.col(language).cast("string").alias("language"),
        F.col(text).cast("string").alias("text"),
    )
    labelled_df = labelled_df.filter(F.col("language").isNotNull())
    doc_counts = dict(sorted(labelled_df.groupBy("language").count().collect()))
    if not doc_counts:
        return LanguageModel((), np.empty(0), np.empty((0, 1), np.float32))
    lang_to_index = {lang: index for index, lang in enumerate(doc_counts)}
    shape = (
        len(lang_to_index),
        max(1, min(_MAX_FEATURES, _MODEL_CELLS // len(lang_to_index))),
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(shape)
        for chunk in split_text_batches(batches, 4 * CHUNK_BYTES):
            for lang in chunk["language"].unique().to_pylist():
                words = TokenizedTexts(
                    chunk["text"].filter(pc.equal(chunk["language"], lang))
                )
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for word_ids, feature_ids in _iter_ngram_features(
                    _normalize_words(words.vocabulary), shape[1]
                ):
                    partial_counts[lang_to_index[lang]] += np.bincount(
                        feature_ids, word_counts[word_ids], shape[1]
                    )
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch({"cell": cells, "uses": partial_counts.ravel()[cells]})

    totals = (
        labelled_df.mapInArrow(count_ngrams, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    ngram_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _BACKGROUND_WEIGHT) * ngram_probs + _BACKGROUND_WEIGHT * (
        ngram_probs.mean(axis=0) + 1 / shape[1]
    )
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(
        tuple(lang_to_index), np.log(priors), np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    settings: MixtureSettings = MixtureSettings(),
    text: str = "text",
) -> DataFrame:
    """Add the detected ``languages`` with their shares, the dominant language as ``lang_pred``, and its ``score``.

    The score ranges from 0 to 1. It is the dominant language's share, or its posterior probability for monolingual
    text. Predictions use the full text and no other column, and require no shuffle. Ties are broken by the higher
    training document count, then by language name.

    Text that is null or contains no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Rows are classified independently, and empty input returns an empty DataFrame. Input columns with
    the same names as the output columns are overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_priors, model.log_likelihoods)
    )
    # Intermediate arrays have one row per language, so shrink the chunks as the language count grows.
    chunk_bytes = CHUNK_BYTES * 8 // max(len(model.languages), 8)

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*model_broadcast.value)
        return pa.concat_arrays(
            [
                _predict(texts[text_slice], local_model, settings)
                for text_slice in iter_text_slices(texts, chunk_bytes)
            ]
        )

    prediction = F.arrow_udf(predict, _PREDICTION_TYPE)(F.col(text).cast("string"))
    passthrough = pack_passthrough_columns(docs, ("lang_pred", "score", "languages"))
    return docs.select(passthrough, prediction.alias("prediction")).select(
        "row.*", "prediction.*"
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase each word, replace each run of characters other than letters and marks with a space, and trim."""
    return pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", " ")
    )


def _iter_ngram_features(
    words: pa.Array, num_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word ids and hashed feature ids of all byte n-grams in the space-padded words."""
    lengths = pc.binary_length(words).to_numpy() + 2
    padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    byte_values = np.frombuffer(padded.encode(), np.uint8)[: lengths.sum()].astype(
        np.uint64
    )
    word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    hashes = np.zeros(len(byte_values) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = hash_pairs(hashes[:-1], byte_values[offset:])
        in_same_word = word_ids[: len(hashes)] == word_ids[offset:]
        feature_ids = (hashes[in_same_word] >> np.uint64(32)) * np.uint64(
            num_features
        ) >> np.uint64(32)
        yield word_ids[offset:][in_same_word], feature_ids.view(np.int64)


@dataclass(frozen=True)
class _WordLikelihoods:
    """Likelihoods of each document's distinct words, stored contiguously by document.

    ``likelihoods`` has shape (languages, words), and ``weights`` holds the amount of text each word accounts
    for. Document ``i`` spans ``counts[i]`` columns, always at least one.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def of(self, doc_indices: np.ndarray) -> _WordLikelihoods:
        columns = concat_ranges(
            lengths_to_offsets(self.counts)[doc_indices], self.counts[doc_indices]
        )
        return _WordLikelihoods(
            self.likelihoods.take(columns, axis=1),
            self.weights[columns],
            self.counts[doc_indices],
        )

    def total(self, word_values: np.ndarray | float) -> np.ndarray:
        """Return the weighted sum over each document's words."""
        return np.add.reduceat(
            word_values * self.weights, lengths_to_offsets(self.counts)[:-1], axis=-1
        )

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.total(np.log(self._mixed(shares)))

    def fit(self, language_mask: np.ndarray, settings: MixtureSettings) -> np.ndarray:
        """Estimate the shares of the languages in ``language_mask`` with EM. Convergence is checked per document."""
        shares = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
        active_docs = np.arange(len(self.counts))
        word_likelihoods = self
        for _ in range(settings.max_iterations):
            old_shares = shares[:, active_docs]
            expected_counts = old_shares * word_likelihoods.total(
                word_likelihoods.likelihoods / word_likelihoods._mixed(old_shares)
            )
            shares[:, active_docs] = new_shares = expected_counts / expected_counts.sum(
                axis=0
            )
            unconverged = np.flatnonzero(
                np.abs(new_shares - old_shares).max(axis=0) > settings.tolerance
            )
            if not len(unconverged):
                break
            if len(unconverged) < len(active_docs):
                active_docs = active_docs[unconverged]
                word_likelihoods = word_likelihoods.of(unconverged)
        return shares

    def _mixed(self, shares: np.ndarray) -> np.ndarray:
        return (np.repeat(shares, self.counts, axis=1) * self.likelihoods).sum(axis=0)


def _compute_word_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, _WordLikelihoods]:
    """Return the indices and word likelihoods of the texts that contain at least one letter."""
    words = TokenizedTexts(texts)
    normalized_words = _normalize_words(words.vocabulary)
    vocab_size = len(words.vocabulary)
    scores = np.zeros((len(model.languages), vocab_size))
    for word_ids, feature_ids in _iter_ngram_features(
        normalized_words, model.log_likelihoods.shape[1]
    ):
        for lang_index, log_likelihoods in enumerate(model.log_likelihoods):
            scores[lang_index] += np.bincount(
                word_ids, log_likelihoods[feature_ids], vocab_size
            )
    # Rescale the scores because each byte was counted once per n-gram length.
    likelihoods = np.exp(
        np.maximum(
            (scores - scores.max(axis=0)) / _MAX_NGRAM_LENGTH, -_MAX_WORD_EVIDENCE
        )
    )
    has_letter = pc.match_substring_regex(normalized_words, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    doc_word_keys = np.repeat(np.arange(len(texts)), words.counts) << 32 | words.codes
    doc_word_keys, term_freqs = np.unique(
        doc_word_keys[has_letter[words.codes]], return_counts=True
    )
    codes = doc_word_keys & 0xFFFFFFFF
    counts = np.bincount(doc_word_keys >> 32, minlength=len(texts))
    weights = (
        term_freqs
        * (pc.binary_length(normalized_words).to_numpy()[codes] + 1)
        / _BYTES_PER_WORD
    )
    doc_word_likelihoods = likelihoods.astype(np.float32).take(codes, axis=1)
    return np.flatnonzero(counts), _WordLikelihoods(
        doc_word_likelihoods, weights.astype(np.float32), counts[counts > 0]
    )


def _select_languages(
    word_likelihoods: _WordLikelihoods,
    log_priors: np.ndarray,
    settings: MixtureSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shares of each document's selected languages and the posterior of its best single language.

    Greedy forward selection starts from that language. It adds the others in descending order of their share in
    the full mixture, and stops when the log-likelihood gain no longer exceeds the penalty.
    """
    doc_indices = np.arange(len(word_likelihoods.counts))
    monolingual_scores = word_likelihoods.total(np.log(word_likelihoods.likelihoods))
    log_joint = monolingual_scores + log_priors[:, None]
    top_lang = log_joint.argmax(axis=0)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    shares = np.zeros(monolingual_scores.shape, np.float32)
    best_scores = monolingual_scores[top_lang, doc_indices]
    shares[top_lang, doc_indices] = 1
    penalty = settings.penalty + settings.penalty_per_word * word_likelihoods.total(1.0)
    ranked_langs = np.argsort(
        -(
            word_likelihoods.fit(np.ones(monolingual_scores.shape), settings)
            + 2 * shares
        ),
        axis=0,
        kind="stable",
    )
    active_docs = doc_indices
    for num_langs in range(2, len(log_priors) + 1):
        language_mask = np.zeros((len(log_priors), len(active_docs)))
        np.put_along_axis(
            language_mask, ranked_langs[:num_langs, active_docs], 1, axis=0
        )
        candidate_shares = word_likelihoods.fit(language_mask, settings)
        candidate_scores = word_likelihoods.log_likelihood(candidate_shares)
        accepted = np.flatnonzero(
            candidate_scores - best_scores[active_docs] > penalty[active_docs]
        )
        if not len(accepted):
            break
        active_docs = active_docs[accepted]
        word_likelihoods = word_likelihoods.of(accepted)
        shares[:, active_docs], best_scores[active_docs] = (
            candidate_shares[:, accepted],
            candidate_scores[accepted],
        )
    return shares, posterior


def _predict(
    texts: pa.Array, model: LanguageModel, settings: MixtureSettings
) -> pa.StructArray:
    labels = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(labels), len(texts)))
    posterior = np.zeros(len(texts))
    if model.languages:
        valid_indices, word_likelihoods = _compute_word_likelihoods(texts, model)
        if len(valid_indices):
            shares[1:, valid_indices], posterior[valid_indices] = _select_languages(
                word_likelihoods, model.log_priors, settings
            )
    lang_indices, doc_indices = np.nonzero(shares)
    nonzero_shares = shares[lang_indices, doc_indices]
    order = np.lexsort((lang_indices, -nonzero_shares, doc_indices))
    lang_structs = pa.StructArray.from_arrays(
        [labels.take(lang_indices[order]), nonzero_shares[order]], ["language", "share"]
    )
    langs_per_doc = np.count_nonzero(shares, axis=0)
    score = np.where(langs_per_doc > 1, shares.max(axis=0), posterior)
    columns = [
        labels.take(shares.argmax(axis=0)),
        score,
        build_list_array(lang_structs, langs_per_doc),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])
