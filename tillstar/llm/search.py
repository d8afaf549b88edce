"""Exact top-k inner product search using one KD-tree per vector shard.

Each query block first searches a single shard. Each query's kth-best score then serves as a lower
bound in the other shards, which prune bounding boxes and results below it. Shards are shuffled and
indexed once per block, so equal block and shard sizes minimise shuffle for a given task memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.kdtree import EMPTY_SENTINEL, KdTree
from tillstar.llm.workspace import workspace
from tillstar.sources.scratch import stage

# Sums fit in 64 bits as long as a vector's dimension times its largest squared component is below this.
MAX_MAGNITUDE = 2.0**61


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(``scale`` * x) so that scores are exact integers.

    Returns null if the vector is null, has a null or non-finite component, or could overflow a
    64-bit score.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    in_range = F.forall(scaled, lambda x: x * x * F.size(vector) < MAX_MAGNITUDE)
    return F.when(in_range, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_size: int = 16_384,
    block_size: int = 16_384,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the top ``k`` matches per ``query_id``, with 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need their id column and a ``vector`` produced by ``quantise``. Self-matches (equal
    ids) are excluded, and ties are broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. Each task holds one shard and one block of roughly the given
    sizes, regardless of duplicate vectors.

    Rows with a null id or vector are dropped. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the maximum vector. Extra columns are ignored.
    If either input is empty, no rows are returned.
    """
    with workspace(vectors.sparkSession) as stage_result:
        points, num_shards = _assign_hash_partitions(
            vectors, "vec_id", "shard", shard_size
        )
        query_blocks, num_blocks = _assign_hash_partitions(
            queries, "query_id", "block", block_size
        )
        points = points.withColumn("block", _explode_range(num_blocks))
        query_blocks = query_blocks.withColumn("shard", _explode_range(num_shards))
        is_first_pass = F.col("shard") == F.col("block") % num_shards

        unbounded_queries = query_blocks.filter(is_first_pass).withColumn(
            "floor", F.lit(None).cast("long")
        )
        candidates = stage(
            _search_tiles(points.filter(is_first_pass), unbounded_queries, k, leaf_size)
        )
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        lower_bounds = candidates.groupBy("query_id").agg(kth_score)
        bounded_queries = query_blocks.filter(~is_first_pass).join(
            lower_bounds, "query_id", "left"
        )
        candidates = candidates.unionByName(
            _search_tiles(points.filter(~is_first_pass), bounded_queries, k, leaf_size)
        )

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return stage_result(
            candidates.select("query_id", rank, "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )


def _assign_hash_partitions(
    df: DataFrame, key: str, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    valid_df = stage(df.groupBy(key).agg(F.max("vector").alias("vector")).dropna())
    num_partitions = max(1, math.ceil(valid_df.count() / target_size))
    return (
        valid_df.withColumn(
            partition_col, F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_tiles(
    points: DataFrame, queries: DataFrame, k: int, leaf_size: int
) -> DataFrame:
    output_cols = ["query_id", "vec_id", "score"]

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table([np.empty(0, np.int64)] * 3, output_cols)
        matrix = _pad_vectors(
            pa.chunked_array(shard["vector"].chunks + block["vector"].chunks)
        )
        query_ids = block["query_id"].to_numpy().astype(np.int64)
        lower_bounds = block["floor"].fill_null(EMPTY_SENTINEL).to_numpy()
        tree = KdTree(shard["vec_id"].to_numpy(), matrix[: len(shard)], leaf_size)
        ids, scores = tree.search(query_ids, matrix[len(shard) :], lower_bounds, k)
        is_match = scores > EMPTY_SENTINEL
        return pa.table(
            [query_ids.repeat(is_match.sum(axis=1)), ids[is_match], scores[is_match]],
            output_cols,
        )

    tiles = points.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
