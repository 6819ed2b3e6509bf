import math
from collections import defaultdict

import numpy as np
import pytest

from driftwell.llm import nearest_vectors
from driftwell.llm.nearest_vectors import build_index, search_index
from driftwell.llm.pruned_graph import (
    NO_EDGE,
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(
    rows: list[tuple], query_ids: list[int], k: int = 10
) -> list[tuple]:
    vectors, results = dict(rows), []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = (
            (vec_id, vector)
            for vec_id, vector in vectors.items()
            if len(vector) == len(query)
        )
        neighbors = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbors, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_pruning_keeps_one_edge_per_direction_and_higher_alpha_adds_long_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [30, 0]], np.float32)
    args = points, np.array([0]), np.array([[4, 2, NO_EDGE, 3, 1]])
    assert robust_prune(*args, GraphSettings(degree=4, alpha=1.0)).tolist() == [
        [1, 3, NO_EDGE, NO_EDGE]
    ]
    assert robust_prune(*args, GraphSettings(degree=4, alpha=1.2)).tolist() == [
        [1, 3, 4, NO_EDGE]
    ]


def test_narrow_beam_search_finds_nearest_neighbor():
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(4_200, 6)).astype(np.float32), [4_000]
    )
    graph = build_graph(points, GraphSettings(degree=12))
    nearest = np.linalg.norm(points - queries[:, None], axis=2).argmin(axis=1)
    assert graph.shape == (4_000, 13)
    assert (beam_search(points, graph, queries, 10)[:, 0] == nearest).mean() > 0.95


def test_recall_across_shards_with_dense_cluster_and_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest_vectors, "QUERIES_PER_BLOCK", 40)
    points = np.random.default_rng(1).normal(size=(6_000, 48)).astype(np.float32)
    points[::3] = points[0]
    points[1::6] = points[1] + points[1::6] / 100
    rows = list(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    index_df = build_index(vectors_df, rows_per_shard=2_500)
    results = search_index(index_df, vectors_df.filter("vec_id % 50 = 0")).collect()

    assert index_df.selectExpr(
        "sum(size(vec_ids))", "count(DISTINCT shard)"
    ).first() == (6_000, 3)
    assert recall(results, brute_force_knn(rows, range(0, 6_000, 50))) >= 0.95
    neighbors_by_query = defaultdict(list)
    for query_id, _, vec_id, score in sorted(results):
        assert score == pytest.approx(
            math.dist(rows[query_id][1], rows[vec_id][1]), rel=1e-12
        )
        neighbors_by_query[query_id].append((score, vec_id))
    assert all(
        len(neighbors) == 10 and neighbors == sorted(neighbors)
        for neighbors in neighbors_by_query.values()
    )


def test_search_results_are_independent_of_shard_grouping(spark, monkeypatch):
    points = np.random.default_rng(2).integers(1, 5, size=(1_500, 4)).astype(np.float32)
    rows = list(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    parallelism = spark.sparkContext.defaultParallelism
    index_df = build_index(vectors_df, rows_per_shard=5)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = brute_force_knn(rows, range(0, 1_500, 100))

    assert nearest_vectors._count_shard_groups(index_df, blocks=1) == min(
        parallelism, 300
    )
    assert_same_rows(search_index(index_df, queries_df), expected)
    monkeypatch.setattr(nearest_vectors, "NUMBERS_PER_GROUP", 1)
    assert nearest_vectors._count_shard_groups(index_df, blocks=1) == 300
    assert_same_rows(search_index(index_df, queries_df), expected)


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1, 1]),
        (5, [1, 2]),
        (3, [2, 1]),
        (4, [1, 1]),
        (6, [2.0**100, 0]),
        (7, [1, 0, 0]),
        (8, [0, 1, 0]),
    ]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, -0.0]),
        (13, [1, None]),
        (14, [math.nan, 1]),
        (15, [math.inf, 1]),
    ]
    input_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *valid_rows[:2], *invalid_rows, (None, [1, 1]), (9, [1])],
    )
    vectors_df = with_conflicting_columns(input_df, "shard", "score")
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df),
        brute_force_knn(valid_rows, list(dict(valid_rows))),
    )


def test_handles_empty_input(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []
