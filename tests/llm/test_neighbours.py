"""Test approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from gaugeline.llm.neighbours import build_index, search_index
from gaugeline.llm.queries import nearest_embeddings
from gaugeline.llm.small_world import SmallWorldGraph
from gaugeline.llm.tables import EMBEDDINGS
from gaugeline.operators.frames import literal_table
from gaugeline.scratch import stored
from tests.compare import assert_same_rows
from tests.llm.made_up import write_corpus


def reference_nearest_neighbours(rows, is_query, k=20):
    for query_id, query in filter(lambda row: is_query(row[0]), rows):
        scored = [
            (-float(np.cumsum(np.multiply(query, v))[-1]), i)
            for i, v in rows
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("shape", ["sphere", "clusters", "lengths", "near copies"])
def test_single_graph_recall(shape):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "clusters":
        vectors = 0.3 * vectors + rng.normal(size=(30, 32))[rng.integers(30, size=3000)]
    elif shape == "lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    elif shape == "near copies":
        vectors[::3] = vectors[0] + 1e-4 * vectors[::3]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = SmallWorldGraph.build(vectors, 16, 64).search(vectors[:100], 128)[:, :20]
    exact = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert (
        np.mean([np.isin(ids, true_ids).mean() for ids, true_ids in zip(actual, exact)])
        >= 0.95
    )


def test_saved_index_search_merges_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(14).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = literal_table(spark, rows, EMBEDDINGS.schema)
    index = stored(build_index(embeddings_df, shard_vectors=300))
    actual = search_index(
        index, embeddings_df.where("vec_id % 50 = 0"), block_queries=10
    ).collect()
    exact = list(reference_nearest_neighbours(rows, lambda vec_id: vec_id % 50 == 0))
    assert index.count() == 1001 and index.select("shard").distinct().count() == 4
    assert len(actual) == len(exact) and len(set(actual) & set(exact)) >= 0.95 * len(
        exact
    )


def test_handles_invalid_vectors_ties_and_too_few_candidates(spark, tmp_path):
    valid = [
        (0, [1.0, 0.0]),
        (-20, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [-1e30, 1e-30]),
        (5, [0.0, 1.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid,
        valid[0],
        (None, [9.0, 9.0]),
        *((20 * n, v) for n, v in enumerate(invalid, 1)),
    ]
    result = nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    assert_same_rows(
        result, reference_nearest_neighbours(valid, lambda vec_id: vec_id % 20 == 0)
    )
