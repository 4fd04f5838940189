"""Test native execution without Python workers, source skew handling and scratch table cleanup."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from gaugeline.llm import queries
from gaugeline.llm.mixing import with_mixing_features
from gaugeline.llm.quality import apply_host_rules, measure_quality
from gaugeline.llm.simhash import cluster_near_duplicates, with_fingerprints
from gaugeline.llm.suffix_tree import find_repeated_passages
from gaugeline.session import get_shared_folder
from tests.test_hot_keys import max_rows_per_task

NUM_ROWS = 6_000
OPERATORS = {
    "quality": lambda docs: apply_host_rules(measure_quality(docs)),
    "mixing": lambda docs: queries.plan_standard_mix(with_mixing_features(docs)),
    "simhash": lambda docs: cluster_near_duplicates(with_fingerprints(docs)),
    "passages": lambda docs: find_repeated_passages(docs, 5),
}


@pytest.mark.parametrize(
    "query", [queries.host_quality_verdicts, queries.mixed_sources]
)
def test_native_queries_run_without_python_workers(
    spark, odd_corpus, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-program")
    assert query(spark, odd_corpus).collect()


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicates_from_one_source_are_distributed_across_tasks(
    spark, configure, name
):
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "'a b c d e' AS text", "'hot' AS source"
    )
    result = OPERATORS[name](docs)
    assert result.count() == NUM_ROWS and max_rows_per_task(result) < NUM_ROWS / 4
    assert not list(Path(urlsplit(get_shared_folder(spark)).path).glob("tables-*"))
