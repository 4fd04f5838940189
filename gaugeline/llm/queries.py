"""Named queries that run each corpus operator on a full table and return a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    octet_length,
    sha2,
    size,
)

from gaugeline.llm.bpe import Tokenizer, encode_and_decode
from gaugeline.llm.documents import words
from gaugeline.llm.excerpts import total_span_length
from gaugeline.llm.language import fit_language_model, identify_languages
from gaugeline.llm.lines import remove_duplicate_lines
from gaugeline.llm.mixing import cyclic_weights, with_mixing_features, plan_mix
from gaugeline.llm.neighbours import build_index, search_index
from gaugeline.llm.quality import QUALITY_METRICS, apply_host_rules, measure_quality
from gaugeline.llm.simhash import cluster_near_duplicates, with_fingerprints
from gaugeline.llm.suffix_array import remove_repeated_strings
from gaugeline.llm.suffix_tree import remove_repeated_passages
from gaugeline.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, is_held_out
from gaugeline.llm.toxicity import fit_toxicity_model, score_toxicity

WORD_VOCABULARY = "word_bpe_49k.json"


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the uncased tokenizer (end-of-word markers) from `tokenizer_dir` or `$TOKENIZER_DIR`."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )


def plan_standard_mix(features: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and up to two epochs."""
    return plan_mix(features, cyclic_weights([3, 1, 2]), total_share=1.5, max_epochs=2)


def fit_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a toxicity model on `docs`, excluding held-out labels, and score every document."""
    return score_toxicity(docs, fit_toxicity_model(docs, labels.where(~is_held_out())))


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    metrics = measure_quality(DOCUMENTS.read(spark, data_dir))
    return apply_host_rules(
        metrics.select("doc_id", "source", *QUALITY_METRICS)
    ).select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "host_rejected", "host_rate"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return remove_duplicate_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_exact", "n_near", "near_doc_ids", "text"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    fingerprints = with_fingerprints(_read_texts(spark, data_dir)).drop("text")
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return cluster_near_duplicates(fingerprints).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a checksum."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir))
    with_counts = deduped.withColumns(
        {"kept": words("text"), "n_removed": total_span_length("removed")}
    )
    return with_counts.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings; return counts and a checksum."""
    deduped = remove_repeated_strings(_read_texts(spark, data_dir))
    return deduped.withColumn("n_removed", total_span_length("removed")).select(
        "doc_id",
        (octet_length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `plan_standard_mix` samples from each document."""
    features = with_mixing_features(DOCUMENTS.read(spark, data_dir))
    plan = plan_standard_mix(
        features.select("doc_id", "source", "size", "text_hash", "quality")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), load_word_tokenizer(), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model fitted on the training split."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    n_languages = size("lang_shares").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_languages
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    scored = fit_and_score_toxicity(
        _read_texts(spark, data_dir), LABELS.read(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
