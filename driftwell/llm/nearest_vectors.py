"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard of the vectors.

Vectors are rows with an integer `vec_id` and an `embedding`. They are hash-partitioned into shards of bounded size, so
the build cost is linear in the row count. Every block of queries searches every shard. A block is replicated once per
group of shards that fits in a task, and only each query's top results across that group are shuffled back.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwell.llm.pruned_graph import (
    NO_EDGE,
    GraphSettings,
    beam_search,
    build_graph,
    rescale_points,
)
from driftwell.llm.steps import store
from driftwell.llm.words import offsets_from_sizes
from driftwell.operators.frames import named_columns
from driftwell.session import get_shuffle_partitions

DEFAULT_GRAPH_SETTINGS = GraphSettings()
ROWS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 16_384
# Target total of vector components and edges in the shards that one task searches sequentially.
NUMBERS_PER_GROUP = 24 << 20

_RESULT_FIELDS = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Index the vectors and return the materialized graph: `shard`, `node`, `vec_ids`, `embedding` and `neighbours`.

    Identical vectors in a shard share a node. Rows are skipped if their vec_id is null, or their vector is null, empty
    or zero, or has a null or non-finite component. Duplicate rows count once, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(math.ceil(valid_vectors.count() / rows_per_shard), 1)

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        points, first_rows, row_to_node = np.unique(
            _to_embedding_matrix(rows), axis=0, return_index=True, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(points))
        points = points[order]
        row_to_node = np.argsort(order)[row_to_node]
        vec_ids = rows["vec_id"].to_numpy()
        graph = build_graph(rescale_points(points, points), settings)
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(points)),
                "node": np.arange(len(points), dtype=np.int32),
                "vec_ids": _to_list_array(
                    vec_ids[np.lexsort([vec_ids, row_to_node])],
                    np.bincount(row_to_node),
                ),
                "embedding": rows["embedding"].take(first_rows[order]),
                "neighbours": _to_list_array(
                    graph[graph != NO_EDGE], (graph != NO_EDGE).sum(axis=1)
                ),
            }
        )

    sharded = valid_vectors.distinct().select(
        "*",
        *named_columns(shard=f"int(pmod(xxhash64(vec_id, embedding), {num_shards}))"),
    )
    by_shard = sharded.repartitionById(
        min(num_shards, get_shuffle_partitions(sharded.sparkSession)), "shard"
    )
    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"shard int, node int, vec_ids array<long>, embedding {embedding_type}, neighbours array<int>"
    return store(
        by_shard.groupBy("shard", "dimensions").applyInArrow(build_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Return the `k` nearest vectors found per query: query_id, one-based `rank`, vec_id, and the distance as `score`.

    Distances are exact, in double precision, and ties go to the smaller vec_id. A query never matches its own vec_id or
    vectors of another dimension, and returns all candidates if there are fewer than `k`. Queries that `build_index`
    would skip as invalid return no rows. If an id has several vectors, the minimum distance is used.
    """
    queries = store(_filter_valid_vectors(queries).distinct())
    num_blocks = max(math.ceil(queries.count() / QUERIES_PER_BLOCK), 1)
    num_groups = _count_shard_groups(index, num_blocks)

    def search_group(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        results = (
            _search_shard_group(nodes, query_block, k, settings)
            if len(query_block)
            else []
        )
        return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_FIELDS)))

    # Set the partition count explicitly, or Spark would coalesce these small but compute-heavy partitions.
    num_tasks = min(num_groups * num_blocks, get_shuffle_partitions(index.sparkSession))
    task_columns = named_columns(
        task=f"int(pmod(bigint(shard_group) * {num_blocks} + block, {num_tasks}))"
    )
    group_expr = f"shard % {num_groups} AS shard_group"
    block_expr = f"int(pmod(xxhash64(vec_id, embedding), {num_blocks})) AS block"
    nodes = index.selectExpr("*", group_expr, "size(embedding) AS dimensions")
    nodes = nodes.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
    query_blocks = queries.selectExpr(
        "*", block_expr, f"explode(sequence(0, {num_groups - 1})) AS shard_group"
    )
    nodes, query_blocks = (
        side.select("*", *task_columns)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard_group", "block", "dimensions")
        for side in (nodes, query_blocks)
    )
    candidates = nodes.cogroup(query_blocks).applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )
    nearest = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(*named_columns(score="min(score)"))
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return nearest.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimensions"
    )


def _count_shard_groups(index: DataFrame, blocks: int) -> int:
    """Return the fewest shard groups that each fit in a task and keep all cores busy, given `blocks` query blocks."""
    num_shards, index_size = index.selectExpr(
        "max(shard) + 1", "sum(size(embedding) + size(neighbours))"
    ).first()
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    return (
        min(
            num_shards,
            math.ceil(max(index_size / NUMBERS_PER_GROUP, num_cores / blocks)),
        )
        if num_shards
        else 1
    )


def _search_shard_group(
    nodes: pa.Table, query_block: pa.Table, k: int, settings: GraphSettings
) -> list[tuple]:
    """Search the shards sequentially, keeping a running top `k` for each query."""
    top_k = defaultdict(list)
    shard_ids = nodes["shard"].to_numpy()
    for shard in np.unique(shard_ids):
        for query_id, candidates in _search_shard(
            nodes.filter(shard_ids == shard).sort_by("node"), query_block, k, settings
        ):
            top_k[query_id] = _top_k_excluding_self(
                top_k[query_id] + candidates, query_id, k
            )
    return [
        (query_id, vec_id, distance)
        for query_id, nearest in top_k.items()
        for distance, vec_id in nearest
    ]


def _top_k_excluding_self(
    candidates: list[tuple[float, int]], query_id: int, k: int
) -> list[tuple[float, int]]:
    nearest = {}
    for distance, vec_id in sorted(candidates):
        if len(nearest) == k:
            break
        if vec_id != query_id:
            nearest.setdefault(vec_id, (distance, vec_id))
    return list(nearest.values())


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, settings: GraphSettings
) -> Iterator[tuple[int, list]]:
    """Run a beam search on one shard and yield each query's id with its (exact distance, vec_id) candidates."""
    points = _to_embedding_matrix(nodes)
    queries = _to_embedding_matrix(query_block)
    vec_ids = nodes["vec_ids"].to_pylist()
    neighbours = nodes["neighbours"].combine_chunks()
    degrees = neighbours.value_lengths().to_numpy()
    graph = np.full((len(points), degrees.max()), NO_EDGE, np.int32)
    graph[np.arange(degrees.max()) < degrees[:, None]] = neighbours.flatten().to_numpy()
    beams = beam_search(
        rescale_points(points, points),
        graph,
        rescale_points(queries, points),
        max(settings.search_beam, k + 1),
    )

    for query_id, query, beam in zip(
        query_block["vec_id"].to_pylist(), queries, beams, strict=True
    ):
        beam = beam[beam != NO_EDGE]
        distances = np.sqrt(np.square(points[beam] - query).sum(axis=1)).tolist()
        yield query_id, [
            (distance, vec_id)
            for node, distance in zip(beam, distances)
            for vec_id in vec_ids[node][: k + 1]
        ]


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets_from_sizes(sizes).astype(np.int32), values)
