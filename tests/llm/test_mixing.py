"""Test source mixing targets against an exact reference, and the weighted sampling distribution."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, count, count_if

from gaugeline.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    plan_mix,
    repeat_documents,
)
from gaugeline.llm.queries import mixed_sources
from tests.compare import assert_same_rows
from tests.llm.made_up import edge_case_texts, split_words


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while capped := [
        n for n in weights if budget * weights[n] / sum(weights.values()) > 2 * sizes[n]
    ]:
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets | {
        name: budget * w / sum(weights.values()) for name, w in weights.items()
    }


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in group) for name, group in by_source.items()}
    for name, target in reference_targets(sizes).items():
        group, epochs = by_source[name], target // max(1, sizes[name])
        assert all(
            r.source_size == sizes[name] and r.target == pytest.approx(target)
            for r in group
        )
        assert {row.copies for row in group} <= {epochs, min(epochs + 1, 2)}
        assert (
            abs(sum(r.copies * r.size for r in group) - target)
            <= max(r.size for r in group) / 2
        )


def make_metadata_df(spark, num_rows, source, quality="1.0", size="10"):
    columns = f"{source} AS source", f"{quality} AS quality", f"{size} AS size"
    return spark.range(num_rows).selectExpr("id AS doc_id", "0L AS text_hash", *columns)


def test_edge_case_corpus_meets_targets(spark, odd_corpus):
    rows = mixed_sources(spark, odd_corpus).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text in edge_case_texts()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_meets_targets(rows)


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark, configure):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN string(id * id % 397) END"
    docs = make_metadata_df(
        spark,
        6000,
        source_expr,
        "if(id % 7 = 0, NULL, id % 5)",
        "id % 40 * sign(id % 397)",
    )

    def build_plan(df):
        return plan_mix(df, cyclic_weights([3, 1, 2]), total_share=1.5)

    baseline = build_plan(docs).collect()
    assert_meets_targets(baseline)
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(build_plan(docs.repartition(5)), baseline)


def test_sampling_respects_quality_and_named_source_weights(spark):
    docs = make_metadata_df(
        spark, 30_000, "if(id < 20000, 'web', 'junk')", "if(id % 2 = 0, 0.9, 0.3)"
    )
    mixed_df = repeat_documents(
        plan_mix(docs, fixed_weights({"web": 1.0}), total_share=0.05)
    )
    total, high_quality_count, junk_count = mixed_df.select(
        count("*"), count_if(col("quality") > 0.5), count_if(col("source") == "junk")
    ).first()
    assert (total, junk_count) == (1500, 0)
    assert high_quality_count / total == pytest.approx(0.745, abs=0.035)
