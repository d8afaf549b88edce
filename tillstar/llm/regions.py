"""Exact Jaccard similarity join using recursive Voronoi partitioning.

A region is a set of candidate pairs: each of its ``home`` sets paired with each ``guest`` set that
has a higher id. Initially every set has both roles. Large regions are split around pivots. A home
set is assigned only to its nearest pivot, while a guest is replicated to every pivot whose window
contains it, so each similar pair lands in exactly one subregion (Jacox and Samet, "Metric space
similarity joins", 2008). Regions that are small, or no longer shrink when split, are compared in tiles.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_unique
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage

# Minimum load, in shingles, that a set adds to a tile. This also bounds the number of pairs per tile.
MIN_LOAD = 256
# A region is split again only if its guest load is at most this fraction of its parent's.
MAX_SPLIT_RATIO = 0.75
# Tolerance that widens windows and narrows cores, so rounding errors never add or drop a link.
EPSILON = 1e-9
MAX_MATRIX_CELLS = 1 << 22


def link_regions(
    members: DataFrame, threshold: Fraction, tile_load: int, pivots: int
) -> DataFrame:
    """Similarity-join the sets (``set_id``, ``copies``, ``shingles``) within each ``region``.

    The result does not list every pair. Instead, ``connected_to`` gives enough edges to span each
    connected component, and a set's ``links`` sum to the total copies of all sets similar to it.
    """
    load = F.greatest(F.size("shingles"), F.lit(MIN_LOAD))
    load_aggs = [
        F.sum(F.when(F.col(side), load)).alias(f"{side}s") for side in ("home", "guest")
    ]
    initial_columns = "true AS home", "true AS guest", "bigint(NULL) AS before"
    members = stage(members.selectExpr("*", *initial_columns))
    link_dfs = []
    while True:
        regions = stage(
            members.groupBy("region", "before")
            .agg(*load_aggs)
            .dropna(subset=["homes", "guests"])
            .withColumn(
                "thinned",
                F.expr(f"before IS NULL OR guests <= {MAX_SPLIT_RATIO} * before"),
            )
            .withColumn(
                "split", F.expr(f"thinned AND least(homes, guests) > {tile_load}")
            )
            .drop("before", "thinned")
        )
        with_loads = join_unique(members, regions, ["region"], "inner")
        link_dfs.append(
            stage(
                _compare_in_tiles(with_loads.where("NOT split"), threshold, tile_load)
            )
        )
        if regions.where("split").isEmpty():
            return reduce(DataFrame.unionByName, link_dfs)
        members = stage(
            _split(stage(with_loads.where("split")), float(1 - threshold), pivots)
        )
        link_dfs.append(stage(_link_cores(members.where("pivot_id IS NOT NULL"))))


def _jaccard_distance(one: Column, other: Column) -> Column:
    intersection_size = F.size(F.array_intersect(one, other))
    return 1 - intersection_size / (F.size(one) + F.size(other) - intersection_size)


def _select_pivots(members: DataFrame, radius: float, max_pivots: int) -> DataFrame:
    """Sample up to ``max_pivots`` home sets per region, all more than ``radius`` apart."""
    sample_hash = F.xxhash64("region", "set_id")
    candidates = (
        members.where("home")
        .groupBy("region", F.pmod(sample_hash, F.lit(max_pivots)))
        .agg(F.min_by(F.struct("set_id", "shingles"), sample_hash).alias("pivot"))
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("pivot")).alias("drawn"))
    )

    def is_well_separated(pivot: Column, index: Column) -> Column:
        preceding = F.slice("drawn", 1, index)
        return F.forall(
            preceding,
            lambda other: _jaccard_distance(pivot.shingles, other.shingles) > radius,
        )

    return stage(
        candidates.select(
            "region", F.filter("drawn", is_well_separated).alias("pivots")
        )
    )


def _split(members: DataFrame, radius: float, pivots: int) -> DataFrame:
    """Partition the members into two regions per pivot: its core, and the rest of its Voronoi cell.

    A guest within ``radius`` of a set in the cell is at most two radii further from that pivot than
    from its nearest pivot. Core sets lie within half a radius of the pivot, so they are known to be
    pairwise similar. They get a ``pivot_id`` and are compared only with guests outside the core.
    """
    shingles = F.col("shingles")
    pivot_sets = F.col("pivots.shingles")
    with_distances = join_unique(
        members, _select_pivots(members, radius, pivots), ["region"]
    ).select(
        *members.drop("pivot_id").columns,
        F.col("pivots.set_id").alias("pivot_ids"),
        F.transform(pivot_sets, lambda pivot: _jaccard_distance(shingles, pivot)).alias(
            "distances"
        ),
    )
    min_distance = F.array_min("distances")
    in_home_cell = F.col("home") & (
        F.array_position("distances", min_distance) == F.col("cell") + 1
    )
    in_window = F.col("guest") & (
        F.col("distance") <= min_distance + 2 * radius + EPSILON
    )
    in_core = (
        in_home_cell & F.col("guest") & (F.col("distance") <= radius / 2 - EPSILON)
    )
    near_core = in_window & ~in_core & (F.col("distance") <= 1.5 * radius + EPSILON)
    is_core = F.col("is_core")
    return (
        with_distances.select("*", F.posexplode("distances").alias("cell", "distance"))
        .withColumn("is_core", F.explode(F.lit([False, True])))
        .select(
            F.xxhash64("region", "cell", "is_core").alias("region"),
            "set_id",
            "copies",
            "shingles",
            (in_home_cell & (in_core == is_core)).alias("home"),
            F.when(is_core, near_core).otherwise(in_window).alias("guest"),
            F.col("guests").alias("before"),
            F.when(is_core & in_core, F.get("pivot_ids", "cell")).alias("pivot_id"),
        )
        .where("home OR guest")
    )


def _link_cores(cores: DataFrame) -> DataFrame:
    cores = cores.select("region", "set_id", "copies", "pivot_id")
    totals = cores.groupBy("region").agg(F.sum("copies").alias("total"))
    with_totals = join_unique(cores, totals, ["region"], sized_like=cores)
    return with_totals.selectExpr(
        "set_id", "pivot_id AS connected_to", "total - copies AS links"
    )


def _compare_in_tiles(
    members: DataFrame, threshold: Fraction, tile_load: int
) -> DataFrame:
    """Compare sets per tile, hashing homes to rows and guests to columns. Most regions are one tile."""
    tiled = (
        members.withColumn("rows", F.ceil(F.col("homes") / tile_load))
        .withColumn("columns", F.ceil(F.col("guests") / tile_load))
        .selectExpr(
            "*",
            "pmod(hash(set_id), rows) AS row",
            "pmod(hash(set_id), columns) AS column",
        )
        .selectExpr(
            "*",
            "explode(array_union("
            " if(home, sequence(row * columns, (row + 1) * columns - 1), array()),"
            " if(guest, sequence(column, rows * columns - 1, columns), array()))) AS tile",
        )
        .selectExpr(
            *("region", "tile", "set_id", "copies", "shingles"),
            "home AND tile div columns = row AS home",
            "guest AND tile % columns = column AS guest",
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        homes, guests = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("home", "guest")
        )
        sizes = pc.list_value_length(tile["shingles"]).to_numpy()
        intersection_sizes = _count_shared_shingles(tile["shingles"], homes, guests)
        union_sizes = sizes[homes, None] + sizes[guests] - intersection_sizes
        is_similar = (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )
        rows, columns = np.nonzero(is_similar & (homes[:, None] < guests))
        src, dst = homes[rows], guests[columns]
        links = np.bincount(np.r_[src, dst], copies[np.r_[dst, src]], len(ids))
        roots = ids[_find_component_roots(len(ids), src, dst)]
        result = pa.table(
            {"set_id": ids, "connected_to": roots, "links": links.astype(np.int64)}
        )
        return result.filter(links > 0)

    schema = "set_id long, connected_to long, links long"
    # Repartition explicitly, or Spark would reuse the partitioning by region and run all of a
    # region's tiles in one task.
    repartitioned = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), "region", "tile"
    )
    return repartitioned.groupBy("region", "tile").applyInArrow(compare_tile, schema)


def _count_shared_shingles(
    sets: pa.ChunkedArray, homes: np.ndarray, guests: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each home and guest pair by multiplying incidence matrices."""
    shingles = pc.list_flatten(sets).to_numpy()
    is_duplicate = pd.Index(shingles).duplicated(keep=False)
    set_indices = pc.list_parent_indices(sets).to_numpy()[is_duplicate]
    columns, distinct = pd.factorize(shingles[is_duplicate])
    counts = np.zeros((len(homes), len(guests)), np.int64)
    block_size = MAX_MATRIX_CELLS // len(sets)
    for start in range(0, len(distinct), block_size):
        in_block = (start <= columns) & (columns < start + block_size)
        matrix = np.zeros(
            (len(sets), min(block_size, len(distinct) - start)), np.float32
        )
        matrix[set_indices[in_block], columns[in_block] - start] = 1
        counts += (matrix[homes] @ matrix[guests].T).astype(np.int64)
    return counts


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each tile member's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
        roots = roots[roots]
    return roots
