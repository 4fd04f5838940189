"""Language identification for multilingual documents (based on Lui et al., TACL 2014).

Each word is assumed to come from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation estimates each language's share of a document's words. Languages are then
added greedily by descending share, each only if it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeline.llm.arrays import (
    flatten_bytes,
    extract_alphabetic_words,
    lengths_to_offsets,
    concat_ranges,
)
from gaugeline.llm.documents import (
    SLICE_BYTES,
    sliced_udf,
    slice_by_size,
    sanitized_text,
    with_fields,
)

UNDETERMINED = "und"
# Feature hashing and the limit on languages together bound the model size.
MAX_LANGUAGES = 500
FEATURE_BITS = 16
NGRAM_LENGTHS = (2, 3, 4)
SMOOTHING = 0.05
EM_STEPS = 8
# Penalty for each additional language, in nats: a fixed term plus a per-word term.
PENALTY, PENALTY_PER_WORD = 4.0, 0.02

# A single word must not rule out a language, since names and loanwords occur in all of them.
_MIN_LIKELIHOOD = np.float32(1e-4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Language labels in code point order, with per-language log probabilities of n-gram hashes."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model on the n-gram counts of `text` per `lang`, skipping rows with a null `lang`."""
    training_docs = labelled_docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    lang_rows = (
        training_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds {MAX_LANGUAGES} languages at most")
    languages = sorted(row.lang for row in lang_rows)

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_lang = {}
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_size(batch["text"])
        ):
            for lang in rows["lang"].unique().to_pylist():
                lang_texts = rows["text"].filter(pc.equal(rows["lang"], lang))
                counts_by_lang[lang] = counts_by_lang.get(lang, 0) + _count_ngrams(
                    lang_texts
                )
        for lang, ngram_counts in counts_by_lang.items():
            ngram_ids = np.flatnonzero(ngram_counts)
            flat_idx = (languages.index(lang) << FEATURE_BITS) + ngram_ids
            yield pa.record_batch([flat_idx, ngram_counts[ngram_ids]], ["cell", "n"])

    totals = (
        training_docs.mapInArrow(count_partition_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**FEATURE_BITS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    nonempty_idx = np.flatnonzero(counts.any(axis=1))
    smoothed = counts[nonempty_idx] + SMOOTHING
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    padded = np.pad(log_probabilities, ((0, 0), (0, 1)))
    return LanguageModel([languages[i] for i in nonempty_idx], padded)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_shares`, the primary language `lang_pred`, and its share of the words as `score`.

    Reads only `text` and requires no shuffle. Texts without letters get `und`, a zero score and no
    shares, as do all texts if the model is empty. Ties go to the language that sorts first. For a
    monolingual text, `score` is the mean posterior probability that a word is in that language.
    """
    schema = "lang_pred string, score double, lang_shares map<string, double>"
    limit = 4 * SLICE_BYTES // max(4, len(model.languages))
    udf = sliced_udf(lambda texts: _identify_batch(texts, model), schema, limit)
    return with_fields(docs, udf(sanitized_text()))


class _Mixtures:
    """Per-document mixture models over a word likelihood matrix with one row per language."""

    def __init__(self, likelihoods: np.ndarray, sizes: np.ndarray) -> None:
        self.likelihoods, self.sizes = likelihoods, sizes
        self._starts = lengths_to_offsets(sizes)[:-1]

    def only(self, doc_idx: np.ndarray) -> _Mixtures:
        """Return the mixtures for the documents at the given indices."""
        word_idx = concat_ranges(self._starts[doc_idx], self.sizes[doc_idx])
        return _Mixtures(self.likelihoods.take(word_idx, axis=1), self.sizes[doc_idx])

    def estimate(self, allowed: np.ndarray) -> np.ndarray:
        """Estimate each document's shares of its allowed languages by EM, initialised uniformly."""
        shares = allowed / allowed.sum(axis=0)
        for _ in range(EM_STEPS):
            posteriors = self._joint(shares)
            posteriors /= posteriors.sum(axis=0)
            shares = (
                np.add.reduceat(posteriors, self._starts, axis=1, dtype=np.float64)
                / self.sizes
            )
            shares[shares < 1e-20] = 0
        return shares

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood under the given language shares."""
        word_loglik = np.log(self._joint(shares).sum(axis=0))
        return np.add.reduceat(word_loglik, self._starts, dtype=np.float64)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        joint = np.repeat(shares.astype(np.float32), self.sizes, axis=1)
        joint *= self.likelihoods
        return joint


def _select_languages(mixtures: _Mixtures) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shares over its selected languages and over all languages."""
    all_allowed = np.ones((len(mixtures.likelihoods), len(mixtures.sizes)), bool)
    full_shares = mixtures.estimate(all_allowed)
    ranking = np.argsort(-full_shares, axis=0, kind="stable")
    shares = (np.arange(len(full_shares))[:, None] == ranking[0]).astype(float)
    loglik = mixtures.log_likelihood(shares)
    full_loglik = mixtures.log_likelihood(full_shares)
    penalty = PENALTY + PENALTY_PER_WORD * mixtures.sizes
    for candidates in ranking[1:]:
        # The gain from adding one language is bounded by the gain from adding all of them.
        active = np.flatnonzero(full_loglik - loglik > penalty)
        if not len(active):
            break
        subset = mixtures.only(active)
        allowed = shares[:, active] > 0
        allowed[candidates[active], np.arange(len(active))] = True
        trial_shares = subset.estimate(allowed)
        trial_loglik = subset.log_likelihood(trial_shares)
        improved = trial_loglik - loglik[active] > penalty[active]
        shares[:, active[improved]], loglik[active[improved]] = (
            trial_shares[:, improved],
            trial_loglik[improved],
        )
    return shares, full_shares


def _identify_batch(
    texts: pa.Array, model: LanguageModel
) -> tuple[list, np.ndarray, list]:
    labels = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    lang_shares = [[]] * len(texts)
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
    if not model.languages or not len(rows_with_letters):
        return labels, scores, lang_shares
    words = extract_alphabetic_words(texts.take(rows_with_letters))
    likelihoods = _word_likelihoods(words.vocabulary, model).take(words.ids, axis=1)
    shares, full_shares = _select_languages(
        _Mixtures(likelihoods, np.diff(words.offsets))
    )
    primary = shares.argmax(axis=0)
    scores[rows_with_letters] = np.minimum(
        full_shares[primary, np.arange(len(primary))], 1.0
    )
    for row, lang_idx, doc_shares in zip(rows_with_letters, primary, shares.T.tolist()):
        labels[row] = model.languages[lang_idx]
        lang_shares[row] = [
            (lang, share) for lang, share in zip(model.languages, doc_shares) if share
        ]
    return labels, scores, lang_shares


def _word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood per language, relative to its most likely language.

    N-grams overlap, so the log-likelihood is divided by the number of n-gram lengths.
    """
    features, offsets = _hash_ngrams(vocabulary)
    byte_logliks = (
        table.take(features).sum(axis=0) for table in model.log_probabilities
    )
    word_logliks = np.stack(
        [np.add.reduceat(loglik, offsets[:-1]) for loglik in byte_logliks]
    )
    likelihood_ratios = np.exp(
        (word_logliks - word_logliks.max(axis=0)) / len(NGRAM_LENGTHS)
    )
    return np.maximum(likelihood_ratios, _MIN_LIKELIHOOD)


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    words = extract_alphabetic_words(texts)
    features, offsets = _hash_ngrams(words.vocabulary)
    weights = np.repeat(
        np.bincount(words.ids, minlength=len(words.vocabulary)), np.diff(offsets)
    )
    counts = sum(np.bincount(row, weights, 2**FEATURE_BITS + 1) for row in features)
    return counts[:-1].astype(np.int64)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each length at every byte offset of the space-padded words.

    N-grams that extend past the end of a padded word get the sentinel index `2**FEATURE_BITS`.
    """
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", vocabulary, "", " "))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    padded = np.pad(data, (0, max(NGRAM_LENGTHS)))
    ngrams = np.zeros(len(data), np.uint32)
    features = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        ngrams = ngrams << 8 | padded[length - 1 : length - 1 + len(data)]
        if length in NGRAM_LENGTHS:
            hashes = ngrams * _HASH_MULTIPLIER >> (32 - FEATURE_BITS)
            features.append(
                np.where(remaining_bytes >= length, hashes, 2**FEATURE_BITS)
            )
    return np.stack(features).astype(np.intp), offsets
