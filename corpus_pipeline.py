"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Null text is treated as empty, empty input
produces empty output, and each stage's docstring describes how it handles duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from gaugeline.llm.bpe import encode_and_decode
from gaugeline.llm.documents import pack_row, unpack_row
from gaugeline.llm.lines import remove_duplicate_lines
from gaugeline.llm.mixing import with_mixing_features, repeat_documents
from gaugeline.llm.queries import (
    fit_and_score_toxicity,
    plan_standard_mix,
    load_word_tokenizer,
)
from gaugeline.llm.simhash import drop_near_duplicates
from gaugeline.llm.tables import DOCUMENTS, LABELS
from gaugeline.scratch import scratch_tables, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows are either all kept or all dropped."""
    scored = fit_and_score_toxicity(
        _inputs(docs, "doc_id", "text"), LABELS.read(spark, sf_dir)
    )
    return scored.where("predicted = 0").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and recompute `n_chars`.

    Every row is kept, even if all its lines are removed. Duplicate rows keep the same lines.
    """
    deduplicated = remove_duplicate_lines(_inputs(docs, "doc_id", "text"))
    return unpack_row(
        deduplicated, "text", length("text").cast("long").alias("n_chars")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Duplicate rows belong to the same cluster, as do
    all texts with no words.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each row zero, one or two times."""
    features = with_mixing_features(_inputs(docs, "doc_id", "text", "source")).drop(
        "text"
    )
    return repeat_documents(plan_standard_mix(features)).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the decoded text."""
    encoded = encode_and_decode(
        docs.select("doc_id", "source", "text"), load_word_tokenizer()
    )
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "source", "n_tokens", "token_ids", digest)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    with scratch_tables(spark) as store:
        for _, stage in preprocessing_stages:
            docs = store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select operator inputs, packing the original into `row` so outputs cannot overwrite it."""
    return pack_row(docs, **{name: col(name) for name in columns})
