"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

The index is an ordinary table with one row per distinct vector, so it can be saved as Parquet. Each
task searches one shard for one block of queries, and the shards' results are then merged.

Vector tables have `vec_id` and `embedding` columns. A row is ignored if its id is null, or if its
vector is null, zero or has a null or non-finite component. Rows are deduplicated, and vectors
are compared only with others of the same dimension.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from gaugeline.functions.columns import is_finite
from gaugeline.llm.arrays import list_array, offsets_to_parent_indices
from gaugeline.llm.small_world import SmallWorldGraph
from gaugeline.operators.batches import arrow_schema
from gaugeline.scratch import scratch_tables
from gaugeline.session import materialize, get_shuffle_partitions

NUM_NEIGHBOURS = 20
VECTORS_PER_SHARD = 10_000
QUERIES_PER_BLOCK = 10_000
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 160

_INDEX_SCHEMA = (
    "shard bigint, node int, degree int, ids array<bigint>, embedding array<double>, "
    "links array<int>"
)
_HIT_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame,
    *,
    max_neighbours: int = NUM_NEIGHBOURS,
    shard_vectors: int = VECTORS_PER_SHARD,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM,
) -> DataFrame:
    """Build a vector index that supports searches for up to `max_neighbours` results.

    Duplicate vectors share one `node`. Its `ids` holds as many of their smallest ids as any such
    search can return, and `links` is its flattened adjacency list across all layers.
    """
    schema = arrow_schema(_INDEX_SCHEMA)

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("least_id", "ascending")])
        graph = SmallWorldGraph.build(_to_embedding_matrix(shard), degree, beam_width)
        node_and_degree = np.arange(len(shard)), np.full(len(shard), degree)
        links = list_array(*graph.flat_neighbours())
        columns = [
            shard["shard"],
            *node_and_degree,
            shard["ids"],
            shard["embedding"],
            links,
        ]
        return pa.table(columns, schema.names).cast(schema)

    # Spark applies the rank limit before the shuffle, avoiding skew from heavily duplicated vectors.
    rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    lowest_ids = (
        _filter_valid_vectors(vectors)
        .withColumn("rank", rank)
        .where(col("rank") <= max_neighbours + 1)
    )
    with scratch_tables(vectors.sparkSession) as store:
        nodes = store(
            lowest_ids.groupBy("embedding").agg(
                sort_array(collect_set("vec_id")).alias("ids")
            )
        )
        num_shards = _num_chunks(nodes.count(), shard_vectors)
        sharded = nodes.withColumns(
            {
                "shard": pmod(xxhash64("embedding"), lit(num_shards)),
                "length": size("embedding"),
                "lot": xxhash64(lit(1), "embedding"),
                "least_id": col("ids")[0],
            }
        )
        return materialize(
            _group_without_coalescing(sharded, "shard", "length").applyInArrow(
                build_shard, _INDEX_SCHEMA
            )
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    *,
    beam_width: int = SEARCH_BEAM,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the `k` nearest neighbours of each query, excluding the query's own id.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. The score is the exact inner
    product in double precision, and ties go to the smaller id. If an id has several vectors, each
    is a separate query or candidate.
    """
    schema = arrow_schema(_HIT_SCHEMA)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        shard = shard.sort_by("node").combine_chunks()
        vectors = _to_embedding_matrix(shard)
        links = shard["links"].chunk(0).flatten().to_numpy()
        graph = SmallWorldGraph.from_flat(vectors, shard["degree"][0].as_py(), links)
        batches = (
            block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(block), _QUERY_BATCH_SIZE)
        )
        hits = (
            _search_and_rerank(
                graph, vectors, shard["ids"].chunk(0), batch, k, beam_width
            )
            for batch in batches
        )
        return pa.concat_tables(pa.table(columns, schema=schema) for columns in hits)

    valid_queries = materialize(
        _filter_valid_vectors(queries).withColumn("query_hash", xxhash64("embedding"))
    )
    num_blocks = _num_chunks(valid_queries.count(), block_queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    length = size("embedding").alias("length")
    block_id = pmod(xxhash64("vec_id", "query_hash"), lit(num_blocks))
    graphs = index.select("*", length, _explode_range(num_blocks).alias("block"))
    probes = valid_queries.select(
        "*", length, block_id.alias("block"), _explode_range(num_shards).alias("shard")
    )
    keys = "shard", "length", "block"
    hits = (
        _group_without_coalescing(graphs, *keys)
        .cogroup(_group_without_coalescing(probes, *keys))
        .applyInArrow(search_shard, _HIT_SCHEMA)
    )
    score_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", row_number().over(score_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _search_and_rerank(
    graph: SmallWorldGraph,
    vectors: np.ndarray,
    ids: pa.Array,
    batch: pa.Table,
    k: int,
    beam_width: int,
) -> list[np.ndarray]:
    """Search the graph, rerank the candidates by exact score and keep each query's top `k` ids."""
    queries = _to_embedding_matrix(batch)
    query_ids = batch["vec_id"].to_numpy()
    candidates = graph.search(queries, max(beam_width, 2 * k))
    rows, cols = np.nonzero(candidates >= 0)
    nodes = candidates[rows, cols]
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T):
        scores += query_component[rows] * vector_component[nodes]
    id_lists = ids.take(nodes)
    candidate_indices = offsets_to_parent_indices(id_lists.offsets.to_numpy())
    hit_ids = id_lists.flatten().to_numpy()
    order = np.lexsort((hit_ids, -scores[candidate_indices], rows[candidate_indices]))
    order = order[hit_ids[order] != query_ids[rows[candidate_indices[order]]]]
    query_rows = rows[candidate_indices[order]]
    in_top_k = np.arange(len(order)) - np.searchsorted(query_rows, query_rows) < k
    order = order[in_top_k]
    query_rows = query_rows[in_top_k]
    return [
        query_ids[query_rows],
        batch["query_hash"].to_numpy()[query_rows],
        hit_ids[order],
        scores[candidate_indices[order]],
    ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    all_finite = forall("embedding", lambda x: is_finite(x).eqNullSafe(True))
    any_nonzero = exists("embedding", lambda x: x != 0)
    return rows.where(col("vec_id").isNotNull() & all_finite & any_nonzero).distinct()


def _group_without_coalescing(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` without partition coalescing, as the groups are small but compute-heavy."""
    return rows.repartition(
        4 * get_shuffle_partitions(rows.sparkSession), *keys
    ).groupBy(*keys)


def _num_chunks(num_rows: int, chunk_size: int) -> int:
    return max(1, -(-num_rows // chunk_size))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
