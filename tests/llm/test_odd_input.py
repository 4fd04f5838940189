"""Test that every operator accepts empty input and preserves columns it does not write."""

import pytest
from pyspark.sql.functions import coalesce, col, create_map, lit, unhex, when

from gaugeline.llm import queries
from gaugeline.llm.bpe import encode_and_decode
from gaugeline.llm.language import fit_language_model, identify_languages
from gaugeline.llm.lines import remove_duplicate_lines
from gaugeline.llm.mixing import with_mixing_features
from gaugeline.llm.neighbours import build_index, search_index
from gaugeline.llm.quality import apply_host_rules, measure_quality
from gaugeline.llm.simhash import cluster_near_duplicates, with_fingerprints
from gaugeline.llm.suffix_array import remove_repeated_strings
from gaugeline.llm.suffix_tree import remove_repeated_passages
from gaugeline.llm.tables import DOCUMENTS
from tests.llm.made_up import edge_case_texts

# Column names the operators use internally, and some of their output columns.
INTERNAL_COLUMNS = [
    "row",
    "bucket",
    "words",
    "lines",
    "host",
    "key",
    "rank",
    "spans",
    "_work0",
    "_salt",
    "a.b",
]
OUTPUT_COLUMNS = [
    "Score",
    "kept",
    "removed",
    "size",
    "n_lines",
    "fingerprint",
    "token_ids",
]

OPERATORS = {
    "quality": lambda docs: apply_host_rules(measure_quality(docs)),
    "lines": remove_duplicate_lines,
    "simhash": lambda docs: cluster_near_duplicates(with_fingerprints(docs)),
    "passages": remove_repeated_passages,
    "mixing": lambda docs: queries.plan_standard_mix(with_mixing_features(docs)),
    "bpe": lambda docs: encode_and_decode(docs, queries.load_word_tokenizer()),
    "bytes": remove_repeated_strings,
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "toxicity": lambda docs: queries.fit_and_score_toxicity(
        docs, docs.withColumn("toxic", lit(0))
    ),
}


def with_clashing_columns(df):
    return df.withColumns(
        {
            name: create_map(lit(name), lit(1))
            for name in INTERNAL_COLUMNS + OUTPUT_COLUMNS
        }
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_pass_through_or_are_replaced(spark, odd_corpus, name):
    # One text is deliberately not valid UTF-8.
    invalid_utf8 = when(col("text") == "x", unhex(lit("61FF20C3")).cast("string"))
    docs = DOCUMENTS.read(spark, odd_corpus).withColumn(
        "text", coalesce(invalid_utf8, "text")
    )
    result = OPERATORS[name](with_clashing_columns(docs))
    rows = result.collect()
    assert len(rows) == len(edge_case_texts())
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert all(
        row[column] == {column: 1} for row in rows for column in INTERNAL_COLUMNS
    )


def test_vector_search_handles_clashing_columns(spark):
    vectors = spark.range(3).selectExpr(
        "id AS vec_id", "array(1F, float(id)) AS embedding", "1 AS ids"
    )
    vectors = with_clashing_columns(vectors)
    assert search_index(build_index(vectors), vectors).count() == 6


@pytest.mark.parametrize(
    "query",
    [
        queries.host_quality_verdicts,
        queries.deduplicated_lines,
        queries.simhash_components,
        queries.deduplicated_passages,
        queries.mixed_sources,
        queries.token_round_trips,
        queries.deduplicated_bytes,
        queries.document_languages,
        queries.toxicity_scores,
        queries.nearest_embeddings,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
