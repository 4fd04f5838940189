"""Test SimHash fingerprints and clusters against a brute-force pairwise reference."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gaugeline.llm.queries import simhash_components
from gaugeline.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gaugeline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.made_up import edge_case_texts, make_text_df, split_words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint_by_loop(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(ids, fingerprints):
    clusters = list(range(len(ids)))
    for a, b in combinations(range(len(ids)), 2):
        differing_bits = (fingerprints[a] ^ fingerprints[b]) % 2**64
        if clusters[a] != clusters[b] and differing_bits.bit_count() <= 4:
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    members = [
        (doc_id, cluster)
        for doc_id, cluster in zip(ids, clusters)
        if doc_id is not None
    ]
    return clusters, [
        min((i for i, c in members if c == cluster), default=None)
        for cluster in clusters
    ]


@pytest.mark.parametrize(("distance", "seed"), [(0, 0), (1, 0), (3, 1), (4, 0)])
def test_masks_cover_all_differences_at_hamming_distance(distance, seed):
    differences = np.array(
        list(map(sum, combinations([1 << n for n in range(64)], distance))), "u8"
    )
    masks = np.array(covering_masks(distance, seed)).view("u8")
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 26


def test_simhash_matches_reference_on_edge_cases(spark, odd_corpus):
    ids, texts = zip(*edge_case_texts())
    fingerprints = list(map(fingerprint_by_loop, texts))
    clusters, min_ids = reference_connected_components(ids, fingerprints)
    hex_fingerprints = [f"{fingerprint:016x}" for fingerprint in fingerprints]
    assert_same_rows(
        simhash_components(spark, odd_corpus), zip(ids, hex_fingerprints, min_ids)
    )

    deduped_df = drop_near_duplicates(make_text_df(spark, edge_case_texts()))
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for _, doc_id in set(zip(clusters, min_ids))],
    )


def test_clustering_handles_transitive_chains_and_oversized_buckets(spark):
    rng = random.Random(5)
    chain = [rng.getrandbits(63)]
    for _ in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([4, 4, 5])))
        )
    hot_bucket = [
        -1 - sum(1 << bit for bit in rng.sample(range(16), 8)) for _ in range(40)
    ]
    fingerprints = chain + hot_bucket + [chain[30]] * 400
    ids = rng.sample(range(10_000), len(fingerprints))
    df = literal_table(
        spark, zip(ids, fingerprints), "doc_id bigint, fingerprint bigint"
    )
    expected = zip(
        ids, fingerprints, reference_connected_components(ids, fingerprints)[1]
    )
    assert_same_rows(cluster_near_duplicates(df, max_bucket=4), expected)
