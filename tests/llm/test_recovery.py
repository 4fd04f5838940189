"""Test that results can be recomputed after executor loss."""

from collections import Counter

import pytest

from gaugeline.llm import queries
from gaugeline.scratch import scratch_tables


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, leaving only the shared folder."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_shuffle_only_data_is_unrecoverable_after_executor_loss(spark):
    with scratch_tables(spark) as materialize:
        df = materialize(spark.range(10)).repartition(3)
        df.collect()
    assert len(df.collect()) == 10
    simulate_executor_loss(spark)
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        df.collect()


@pytest.mark.parametrize(
    "query",
    [
        queries.host_quality_verdicts,
        queries.deduplicated_lines,
        queries.simhash_components,
        queries.deduplicated_passages,
        queries.mixed_sources,
        queries.deduplicated_bytes,
        queries.toxicity_scores,
        queries.nearest_embeddings,
    ],
)
def test_result_survives_executor_loss_and_scratch_table_cleanup(
    spark, sample_dir, query
):
    result = query(spark, sample_dir("sf0.001"))
    before = Counter(map(repr, result.collect()))
    simulate_executor_loss(spark)
    assert before and Counter(map(repr, result.collect())) == before
