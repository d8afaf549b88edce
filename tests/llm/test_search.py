"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np

from tests.llm.corpus import with_conflicting_columns
from tests.rows import collect_sorted
from tillstar.llm.kdtree import EMPTY_SENTINEL, QUERY_BATCH_SIZE, KdTree
from tillstar.llm.search import quantise, top_inner_products


def search(spark, rows, scale, query_filter, **search_options):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = with_conflicting_columns(
        embeddings_df.withColumn("vector", quantise("embedding", scale))
    )
    queries_df = vectors_df.filter(query_filter).withColumnRenamed("vec_id", "query_id")
    result_df = top_inner_products(vectors_df, queries_df, **search_options)
    return collect_sorted(result_df, "query_id", "rank", "vec_id", "score")


def test_sharded_search_with_ties_matches_brute_force(spark):
    points = np.random.default_rng(1).integers(-4, 5, (900, 5))
    points[::3] = 4
    rows = list(enumerate(points.astype(float).tolist()))
    sizes = {"shard_size": 200, "block_size": 40, "leaf_size": 8}
    actual = search(spark, rows, 1, "vec_id % 10 = 0", k=7, **sizes)
    expected = []
    for query_id in range(0, 900, 10):
        scores = enumerate(points @ points[query_id])
        ranking = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranking[:7], 1)
        ]
    assert actual == expected


def test_bounding_boxes_and_score_threshold_prune_search():
    points = np.random.default_rng(2).integers(-1000, 1000, (4096, 3))
    tree = KdTree(np.arange(4096), points, leaf_size=16)
    query_ids = np.full(20, -1)
    _, scores = tree.search(query_ids, points[:20], np.full(20, EMPTY_SENTINEL), k=5)
    assert (scores == -np.sort(-points[:20] @ points.T)[:, :5]).all()
    num_scored = tree.points_scored
    assert num_scored < 0.05 * 20 * 4096
    _, pruned_scores = tree.search(query_ids, points[:20], scores[:, 0] + 1, k=5)
    assert (
        pruned_scores == EMPTY_SENTINEL
    ).all() and tree.points_scored - num_scored < num_scored


def test_kdtree_handles_multiple_query_batches():
    points, queries = np.split(
        np.random.default_rng(3).integers(-9, 9, (3 * QUERY_BATCH_SIZE, 4)), [99]
    )
    tree = KdTree(np.arange(99), points, leaf_size=8)
    query_ids = np.full(len(queries), -1)
    min_scores = np.full(len(queries), EMPTY_SENTINEL)
    ids, _ = tree.search(query_ids, queries, min_scores, k=3)
    assert (ids == np.argsort(-queries @ points.T, kind="stable")[:, :3]).all()


def test_search_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = list(enumerate([[1.0, -0.3], [0.6], [], [0.0, 1.0, 9.0], *invalid_vectors]))
    actual = search(spark, [*rows, rows[1], (None, [1.0])], 2, "vec_id IN (0, 4, 5)")
    assert actual == [(0, 1, 1, 2), (0, 2, 2, 0), (0, 3, 3, -2)]
    assert search(spark, [], 2, "true") == []
