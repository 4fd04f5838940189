"""Near-duplicate detection using SimHash and covering LSH (Pagh, SODA 2016).

Each hash table keys the fingerprints by the bits selected by one mask. Any set of `max_distance`
bits is fully excluded by at least one mask, so there are no false negatives.
"""

from __future__ import annotations

import math
import random
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from gaugeline.llm.arrays import pairs_in_runs
from gaugeline.llm.buckets import (
    map_buckets,
    drop_singleton_buckets,
    split_oversized_buckets,
)
from gaugeline.llm.documents import (
    pack_row,
    sliced_udf,
    text_hash,
    unpack_row,
    sanitized_text,
    with_fields,
)
from gaugeline.operators.components import connected_components
from gaugeline.operators.frames import union_all
from gaugeline.operators.lookups import lookup_join
from gaugeline.scratch import Store, scratch_tables
from gaugeline.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Buckets with more distinct fingerprints than this are split using another family of masks.
MAX_BUCKET_SIZE = 4096

_BITS = 64
_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in more than half of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and hashed with XXH64. A text shorter than
    `shingle_words` is a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[_fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return with_fields(
        docs,
        sliced_udf(fingerprint_batch, "fingerprint bigint")(
            sanitized_text().cast("binary")
        ),
    )


def covering_masks(max_distance: int, seed: int = 0) -> list[int]:
    """Return signed 64-bit masks such that any `max_distance` bits are all unset in some mask.

    Each bit is assigned a binary vector of length `max_distance + 1`, and mask `v` selects the bits
    whose vector has an odd dot product with `v`. Any `max_distance` such vectors share a nonzero
    orthogonal vector `v`, which guarantees coverage.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    uniform_counts = [math.ceil(_BITS / len(vectors))] * len(vectors)
    bit_vectors = random.Random(seed).sample(vectors, _BITS, counts=uniform_counts)
    return [
        _bits_to_long([(u & v).bit_count() % 2 for u in bit_vectors]) for v in vectors
    ]


def cluster_near_duplicates(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id`, the minimum id in each row's connected component of near duplicates.

    Rows are linked if their Hamming distance is at most `max_distance`, including texts with no
    words. Rows with a null id can belong to and connect components but never supply the id, so a
    component with only such rows has a null `component_id`.
    """
    rows = pack_row(
        fingerprinted, fingerprint=col("fingerprint"), rank=col("doc_id").cast("long")
    )
    clustered = _with_min_rank(materialize(rows), max_distance, max_bucket)
    return unpack_row(clustered, col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the lowest id, nulls last.

    Ties are broken by text hash. Among exact duplicates, an arbitrary row is kept.
    """
    doc_id = col("doc_id").cast("long")
    rank = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash().alias("text_hash"),
        monotonically_increasing_id().alias("serial"),
    )
    rows = with_fingerprints(pack_row(docs, text=col("text"), rank=rank), shingle_words)
    clustered = _with_min_rank(
        materialize(rows.drop("text")), max_distance, MAX_BUCKET_SIZE
    )
    return clustered.where("rank.serial = least.serial").select("row.*")


def _with_min_rank(rows: DataFrame, max_distance: int, max_bucket: int) -> DataFrame:
    """Add each cluster's minimum `rank` as `least`. Only distinct fingerprints are searched."""
    with scratch_tables(rows.sparkSession) as store:
        distinct = store(rows.groupBy("fingerprint").agg(F.min("rank").alias("rank")))
        edges = _build_edges(
            distinct.select("fingerprint"), max_distance, max_bucket, store
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        with_roots = distinct.join(roots, "fingerprint", "left")
        with_roots = store(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        min_ranks = store(with_roots.groupBy("root").agg(F.min("rank").alias("least")))
        clusters = materialize(
            lookup_join(with_roots, min_ranks, ["root"]).select("fingerprint", "least")
        )
    return lookup_join(rows, clusters, ["fingerprint"], spread_by=["rank"])


def _build_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int, store: Store
) -> DataFrame:
    """Build edges with the same connected components as the graph of all near-duplicate pairs."""
    completed = []
    pending = fingerprints.withColumn("bucket", lit(0))
    for level in count():
        with_masks = pending.withColumn(
            "mask", explode(lit(covering_masks(max_distance, level)))
        )
        key = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
        candidates = store(
            drop_singleton_buckets(
                with_masks.select(key.alias("bucket"), "fingerprint")
            )
        )
        within_limit, pending = split_oversized_buckets(
            candidates, F.count("*") > max_bucket, store
        )
        completed.append(within_limit)
        if pending is None:
            break
    return map_buckets(
        union_all(*completed),
        lambda block: _find_spanning_edges(block, max_distance),
        "node bigint, root bigint",
        order=["fingerprint"],
    )


def _find_spanning_edges(
    block: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Check Hamming distances within each bucket and return at most one edge per fingerprint."""
    fingerprints = block["fingerprint"].to_numpy()
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in pairs_in_runs(block["bucket"].to_numpy()):
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_sets(roots, nodes[left[is_match]], nodes[right[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return distinct[non_roots], distinct[roots[non_roots]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets connected by each edge, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    width = min(shingle_words, len(tokens))
    shingles = map(
        b" ".join, zip(*(islice(tokens, shift, None) for shift in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SHINGLE_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, _BITS)
            .sum(0, np.uint16)
        )
    return _bits_to_long(2 * bit_counts > len(tokens) - width + 1)


def _bits_to_long(bits: np.ndarray | list[int]) -> int:
    return int.from_bytes(np.packbits(bits).tobytes(), signed=True)
