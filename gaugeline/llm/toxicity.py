"""Toxicity scoring for documents, applied to deobfuscated text (see `deobfuscation`).

A small weighted lexicon is learned from labels. A document's evidence is the sum of its term
weights, which logistic regression maps to a score. Terms that also have benign uses are
down-weighted in long documents, while unambiguous abuse keeps its weight at any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exists,
    first,
    greatest,
    lit,
    log,
    rtrim,
    split,
    transform,
    when,
    xxhash64,
)

from gaugeline.llm.arrays import (
    TokenizedTexts,
    extract_alphabetic_words,
    list_array,
    lengths_to_offsets,
)
from gaugeline.llm.deobfuscation import CharacterModel, deobfuscate, fit_character_model
from gaugeline.llm.documents import (
    select_keyed_texts,
    sliced_udf,
    slice_by_size,
    sanitized_text,
    with_fields,
)
from gaugeline.scratch import Store, scratch_tables

THRESHOLD = 0.7
# Maximum number of labelled ids used for training.
MAX_LABELLED = 30_000
# Number of candidate terms collected per round. Does not affect which terms are learned.
FETCHED_TERMS = 2_000
# A term is a whole word or a stem: a prefix of longer words with a trailing "*", which groups
# inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Term frequency is capped per typical-length text. The cap scales up for longer texts.
TYPICAL_TEXT_WORDS = 500
MAX_TERM_FREQUENCY = 4
# Minimum log-likelihood gain, in nats, on the labels of the documents containing a term.
MIN_SUPPORT = 6.0
# Occurrences in clean texts, up to this fraction of the toxic count, are treated as label noise.
LABEL_NOISE = 0.05

# Votes are quantized so that their sums are exact in any order.
_VOTE_SCALE = 16
# Shingle size, in words, for near-duplicate detection.
_SHINGLE_WORDS = 5
# Spark's and NumPy's logarithms may differ in the last digits.
_EPSILON = 1e-9
_RIDGE = 0.05
_NEWTON_STEPS = 30


class ToxicityModel(NamedTuple):
    """Character model, (toxic, clean) counts per term, and logistic intercept and slope."""

    characters: CharacterModel
    terms: dict[str, tuple[int, int]]
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit the character model on all `docs`, and the lexicon on the `toxic` flags in `labels`.

    Uses a deterministic sample of up to `max_labelled` ids. Null ids and labels are ignored.
    Conflicting labels are resolved by majority vote, with ties counted as toxic. Ids with
    conflicting texts are dropped. Identical texts are deduplicated, again by majority vote.
    Without toxic examples the model has no terms, and every score is below the threshold.
    """
    character_model = fit_character_model(docs)
    with scratch_tables(docs.sparkSession) as store:
        examples = deobfuscate(
            _sample_labelled_texts(docs, labels, max_labelled), character_model
        )
        examples = store(examples.select("toxic", "restored"))
        terms = _learn_terms(examples, store)
        udf = sliced_udf(
            lambda texts: _compute_evidence(texts, terms)[:1], "evidence double"
        )
        evidence_df = with_fields(examples, udf(col("restored"))).select(
            "evidence", "toxic"
        )
        table = evidence_df.toArrow().sort_by(
            [("evidence", "ascending"), ("toxic", "ascending")]
        )
    evidence, is_toxic = (column.to_numpy() for column in table.columns)
    return ToxicityModel(
        character_model, terms, _fit_logistic(_features(evidence), is_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1), `toxic_terms`, and `predicted` (1 if `score >= threshold`, else 0).

    Reads only the text column and requires no shuffle. Null or empty texts match no terms.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        evidence, terms = _compute_evidence(
            model.characters.restore(texts), model.terms
        )
        return _sigmoid((_features(evidence) * model.coefficients).sum(axis=1)), terms

    udf = sliced_udf(score_batch, "score double, toxic_terms array<string>")
    scored = with_fields(docs, udf(sanitized_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _TermOccurrences(NamedTuple):
    """Sparse document-term matrix with one entry per (text, term) pair, sorted by text.

    `counts` is the term frequency, and `lengths` is the word count divided by `TYPICAL_TEXT_WORDS`.
    """

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def find(cls, words: TokenizedTexts, term_ids: pa.Array) -> _TermOccurrences:
        """Count terms per text. `term_ids` has an id or null for each `_extract_terms` entry."""
        ids_by_word = (
            term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
        )
        positions = np.flatnonzero((ids_by_word >= 0).any(axis=0)[words.ids])
        terms = ids_by_word[:, words.ids[positions]]
        pairs = (np.searchsorted(words.offsets, positions, "right") - 1) << 32 | terms
        pairs, counts = np.unique(pairs[terms >= 0], return_counts=True)
        texts, terms = np.divmod(pairs, 2**32)
        return cls(
            texts, terms, counts, np.diff(words.offsets)[texts] / TYPICAL_TEXT_WORDS
        )

    def votes(self) -> np.ndarray:
        """Return each entry's label weight, which is 1 for one occurrence in a typical text.

        Repeated occurrences weigh more, and a single occurrence in a long text weighs less.
        """
        density = np.minimum(
            self.counts / np.maximum(self.lengths, 1), MAX_TERM_FREQUENCY
        )
        return np.ceil(np.log2(1 + density) * _VOTE_SCALE) / _VOTE_SCALE

    def by_text(self, values: np.ndarray | pa.Array, num_texts: int) -> pa.ListArray:
        """Group `values`, one per entry, into a list for each of the `num_texts` texts."""
        return list_array(
            lengths_to_offsets(np.bincount(self.texts, minlength=num_texts)), values
        )


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    majority = (avg(col("toxic").cast("int")) >= 0.5).alias("toxic")
    sample = (
        valid.groupBy("doc_id")
        .agg(majority)
        .sort(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    by_id = (
        select_keyed_texts(docs)
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    has_single_text = (F.min("text_hash") == F.max("text_hash")).alias("agreed")
    texts = by_id.agg(first("text").alias("text"), has_single_text).where("agreed")
    return texts.groupBy("text").agg(majority)


def _learn_terms(examples: DataFrame, store: Store) -> dict[str, tuple[int, int]]:
    """Select from the top candidates, reranking whenever an uncollected one could score higher."""
    base_rate = _base_rate(examples)
    toxic_examples = examples.where("toxic")
    ranked = candidates = store(_find_candidate_terms(examples, base_rate))
    # Break ties in favour of the most discriminative term, then the most specific.
    margin = col("toxic_uses") - col("clean_uses")
    tiebreaks = margin.desc(), col("term").endswith("*"), desc(F.length("term")), "term"
    selected: dict[str, tuple[int, int]] = {}
    while True:
        top = (
            ranked.sort(desc("support"), *tiebreaks)
            .limit(FETCHED_TERMS)
            .sort(*tiebreaks)
            .collect()
        )
        terms = [*selected, *(row.term for row in top)]
        upper_bound = None
        if len(top) == FETCHED_TERMS:
            upper_bound = (
                ranked.where(~col("term").isin(terms)).agg(F.max("ceiling")).first()[0]
            )
        clean = np.array([0.0] * len(selected) + [row.clean for row in top])
        votes = _collect_term_votes(terms, toxic_examples)
        new_ids = _choose_terms(
            terms, votes, clean, base_rate, len(selected), upper_bound or 0.0
        )
        rows = [top[term_id - len(selected)] for term_id in new_ids]
        selected |= {row.term: (row.toxic_uses, row.clean_uses) for row in rows}
        if upper_bound is None or not rows:
            return selected
        ranked = store(
            _rerank_candidates(list(selected), candidates, toxic_examples, base_rate)
        )


def _base_rate(examples: DataFrame) -> float:
    """Return the smoothed fraction of toxic texts. MinHash removes most near-duplicates first."""
    words = examples.select("toxic", split("restored", " ").alias("words"))
    shifted = (F.slice("words", n + 1, F.size("words")) for n in range(_SHINGLE_WORDS))
    min_hash = array_min(
        transform(arrays_zip(*shifted), lambda shingle: xxhash64(shingle))
    )
    deduplicated = words.select("toxic", min_hash).distinct()
    total, toxic = deduplicated.select(count("*"), count_if("toxic")).first()
    return (toxic + 0.5) / (total + 1)


def _find_candidate_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return votes and counts for predominantly toxic terms that could reach `MIN_SUPPORT`."""
    names = ["toxic", "clean", "toxic_uses", "clean_uses"]

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_size(batch["restored"])
        ):
            words = extract_alphabetic_words(rows["restored"])
            encoded = _extract_terms(words.vocabulary).dictionary_encode()
            matches, size = _TermOccurrences.find(words, encoded.indices), len(
                encoded.dictionary
            )
            is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[matches.texts]
            # Cap the counts so that one long example cannot outweigh the others.
            votes = matches.votes() * _VOTE_SCALE
            counts = np.minimum(matches.counts, MAX_TERM_FREQUENCY)
            weights = (
                is_toxic * votes,
                ~is_toxic * votes,
                is_toxic * counts,
                ~is_toxic * counts,
            )
            sums = (
                np.bincount(matches.terms, weight, size).astype(np.int32)
                for weight in weights
            )
            yield pa.record_batch([encoded.dictionary, *sums], ["term", *names])

    partials = examples.mapInArrow(
        count_terms, ", ".join(["term string", *(f"{n} int" for n in names)])
    )
    totals = partials.groupBy("term").agg(*(F.sum(name).alias(name) for name in names))
    totals = totals.withColumns(
        {name: col(name) / _VOTE_SCALE for name in ("toxic", "clean")}
    )
    candidates = totals.where("toxic_uses > clean_uses").withColumn(
        "at_most", col("toxic")
    )
    return _with_support(candidates, base_rate)


def _rerank_candidates(
    selected: list[str],
    candidates: DataFrame,
    toxic_examples: DataFrame,
    base_rate: float,
) -> DataFrame:
    """Rescore candidates not overlapping `selected`, discounting votes as in `_choose_terms`."""

    def sum_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[0][part] for batch in batches for part in slice_by_size(batch[0])
        ):
            words = extract_alphabetic_words(texts)
            terms = _extract_terms(words.vocabulary)
            covered = _TermOccurrences.find(
                words, pc.index_in(terms, pa.array(selected))
            )
            encoded = terms.dictionary_encode()
            matches = _TermOccurrences.find(words, encoded.indices)
            term_lists = covered.by_text(
                pa.array(covered.terms).cast(pa.string()), len(texts)
            )
            signatures = pc.binary_join(term_lists, " ").dictionary_encode()
            pairs = matches.terms << 32 | signatures.indices.to_numpy()[matches.texts]
            pairs, inverse, counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            keys = encoded.dictionary.take(pairs >> 32), signatures.dictionary.take(
                pairs % 2**32
            )
            votes = pa.array(np.bincount(inverse, matches.votes()), pa.float64())
            yield pa.record_batch(
                [*keys, votes, counts], ["term", "explanation", "votes", "alike"]
            )

    schema = "term string, explanation string, votes double, alike bigint"
    groups = (
        toxic_examples.select("restored")
        .mapInArrow(sum_votes, schema)
        .groupBy("term", "explanation")
    )
    groups = groups.agg(*(F.sum(name).alias(name) for name in ("votes", "alike")))

    def discounted_sum(group_size: Column) -> Column:
        discount = when(col("explanation") != "", 2 / (group_size + 3)).otherwise(1)
        # Sum as decimals so that the result does not depend on row order.
        return F.sum((discount * col("votes")).cast("decimal(28, 15)")).cast("double")

    # Selecting more terms can split the groups, so a group size of 1 gives the upper bound.
    totals = groups.groupBy("term").agg(
        discounted_sum(col("alike")).alias("toxic"),
        discounted_sum(lit(1)).alias("at_most"),
    )

    def subsumes(stem: Column, term: Column) -> Column:
        return (stem == term) | stem.endswith("*") & term.startswith(
            rtrim(stem, lit("*"))
        )

    candidate = col("term")
    overlaps = exists(
        lit(selected), lambda x: subsumes(candidate, x) | subsumes(x, candidate)
    )
    remaining = candidates.where(~overlaps).drop("toxic", "at_most")
    return _with_support(remaining.join(totals, "term"), base_rate)


def _with_support(terms: DataFrame, base_rate: float) -> DataFrame:
    """Add `support` and its upper bound `ceiling`; drop terms that cannot reach `MIN_SUPPORT`."""

    def support(toxic: Column) -> Column:
        clean = col("clean")
        rate = greatest((toxic + base_rate) / (toxic + clean + 1), lit(base_rate))
        return toxic * log(rate / base_rate) + clean * log((1 - rate) / (1 - base_rate))

    support_cols = {
        "support": support(col("toxic")),
        "ceiling": support(col("at_most")),
    }
    return terms.withColumns(support_cols).where(col("ceiling") >= MIN_SUPPORT)


def _collect_term_votes(terms: list[str], examples: DataFrame) -> pa.Table:
    """Collect the indices of the matching `terms` and their votes for each example."""

    def match_terms(texts: pa.Array) -> list[pa.Array]:
        words = extract_alphabetic_words(texts)
        lexicon = pa.array(terms, pa.string())
        matches = _TermOccurrences.find(
            words, pc.index_in(_extract_terms(words.vocabulary), lexicon)
        )
        return [
            matches.by_text(values, len(texts))
            for values in (matches.terms, matches.votes())
        ]

    term_votes = sliced_udf(match_terms, "terms array<int>, votes array<float>")(
        col("restored")
    )
    return with_fields(examples, term_votes).select("terms", "votes").toArrow()


def _choose_terms(
    terms: list[str],
    toxic_votes: pa.Table,
    clean: np.ndarray,
    base_rate: float,
    num_fixed: int,
    upper_bound: float,
) -> list[int]:
    """Greedily select non-overlapping terms by support and return the newly selected indices.

    The first `num_fixed` terms are already selected, and the next best is known to be in `terms`.
    Later selections must exceed `upper_bound`, the maximum support of any term outside `terms`.

    Toxic texts covered by the same selected terms have a combined weight below two. This excludes
    benign words in heavily duplicated texts, but keeps insults that usually co-occur with others.
    """
    text_ids = pc.list_parent_indices(toxic_votes["terms"].combine_chunks()).to_numpy()
    term_ids, votes = (
        pc.list_flatten(column).to_numpy() for column in toxic_votes.columns
    )
    signatures = np.zeros(len(toxic_votes), np.int64)
    selected = []
    available = np.ones(len(terms), bool)
    while available.any():
        is_covered = signatures[text_ids] > 0
        pairs = (signatures[text_ids] * len(terms) + term_ids)[is_covered]
        pairs, inverse, counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        discounted = 2 * np.bincount(inverse, votes[is_covered]) / (counts + 3)
        toxic = np.bincount(term_ids[~is_covered], votes[~is_covered], len(terms))
        toxic = toxic + np.bincount(pairs % len(terms), discounted, len(terms))
        rate = np.maximum((toxic + base_rate) / (toxic + clean + 1), base_rate)
        support = toxic * np.log(rate / base_rate) + clean * np.log(
            (1 - rate) / (1 - base_rate)
        )
        best = (
            len(selected)
            if len(selected) < num_fixed
            else int(np.argmax(support * available))
        )
        if len(selected) >= num_fixed and support[best] * available[best] < MIN_SUPPORT:
            break
        if len(selected) > num_fixed and support[best] <= upper_bound * (1 + _EPSILON):
            break
        selected.append(best)
        matching_texts = text_ids[term_ids == best]
        _, group_ids = np.unique(signatures[matching_texts], return_inverse=True)
        signatures[matching_texts] = signatures.max() + 1 + group_ids
        available &= [not _terms_overlap(terms[best], term) for term in terms]
    return selected[num_fixed:]


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether a single word can match both terms."""
    pairs = (left, right), (right, left)
    return left == right or any(
        a.endswith("*") and b.startswith(a[:-1]) for a, b in pairs
    )


def _extract_terms(vocabulary: pa.Array) -> pa.Array:
    """Return all words, then their stems of each length (null unless the word is longer)."""
    lengths = pc.utf8_length(vocabulary)
    parts = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "", "*"
        )
        parts.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return pa.concat_arrays(parts)


def _compute_evidence(
    texts: pa.Array, terms: dict[str, tuple[int, int]]
) -> tuple[np.ndarray, pa.ListArray]:
    """Return evidence and matched terms per deobfuscated text, weighting by odds of toxic use."""
    words = extract_alphabetic_words(texts)
    lexicon = pa.array(terms, pa.string())
    matches = _TermOccurrences.find(
        words, pc.index_in(_extract_terms(words.vocabulary), lexicon)
    )
    toxic, clean = np.reshape(list(terms.values()), (-1, 2))[matches.terms].T
    benign = np.maximum(clean - LABEL_NOISE * toxic, 0) * matches.lengths
    counts = np.minimum(
        matches.counts, MAX_TERM_FREQUENCY * np.maximum(matches.lengths, 1)
    )
    weights = counts * np.log1p(toxic / (benign + 1))
    evidence = np.bincount(matches.texts, weights, len(texts))
    return evidence, matches.by_text(lexicon.take(matches.terms), len(texts))


def _features(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + _RIDGE * coefficients
        hessian = features.T * (scores * (1 - scores)) @ features
        coefficients -= np.linalg.solve(
            hessian + _RIDGE * np.eye(len(gradient)), gradient
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
