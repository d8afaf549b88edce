"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    coalesce_if_tiny,
    is_tiny,
)
from tillstar.operators.skew import estimate_salt_buckets
from tillstar.sources.scratch import stage

SALT, BLOCK = "_salt", "_block"

# IDs that differ only in this many low bits belong to the same block.
BLOCK_BITS = 10
# Maximum number of ID ranges pushed down to a scan, and the leading bits used to cluster IDs.
MAX_ID_RANGES, RANGE_BITS = 16, 10
# Pruning pays off once a history table is this many times the size of the IDs being looked up.
LARGE_HISTORY_FACTOR = 4


def broadcast_if_tiny(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table, unless it is large enough to need a shuffle join."""
    return F.broadcast(rows) if is_tiny(rows) else rows


def join_unique(
    rows: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    matching: Column | None = None,
    keys_like: DataFrame | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join where each row has at most one match in ``right``.

    Rows match on the join keys ``on`` and the optional extra condition ``matching``. The right side
    is broadcast if it is small enough. Otherwise the hot keys of ``rows`` are salted, and only the
    right-side rows for those keys are replicated.

    Skew detection costs an extra scan of the keys, and size estimates are only reliable for stored
    or staged data. If ``rows`` is derived, pass the source of its keys as ``keys_like``. If
    ``right`` is derived, pass a DataFrame that bounds its size as ``sized_like``.
    """
    if fits_broadcast(right if sized_like is None else sized_like):
        return _join(rows, F.broadcast(right), on, how, matching)
    salt_buckets = estimate_salt_buckets(rows if keys_like is None else keys_like, on)
    if salt_buckets is None:
        return _join(rows, right, on, how, matching)
    salted = _add_salt(rows, salt_buckets)
    replicated = _replicate_for_salt(right, salt_buckets)
    return _join(salted, replicated, [*on, SALT], how, matching).drop(SALT)


@contextmanager
def joined_often(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner ``join_unique`` that shuffles and caches staged ``rows`` only once."""
    salt_buckets = estimate_salt_buckets(rows, on)
    join_keys = list(on) if salt_buckets is None else [*on, SALT]
    left = rows if salt_buckets is None else _add_salt(rows, salt_buckets)
    cached = left.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()

    def join(unique_df: DataFrame) -> DataFrame:
        right = (
            unique_df
            if salt_buckets is None
            else _replicate_for_salt(unique_df, salt_buckets)
        )
        return cached.join(right.hint("merge"), join_keys).drop(SALT)

    try:
        yield join
    finally:
        cached.unpersist()


def in_id_ranges(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Filter rows to ranges that cover the IDs in ``wanted``, so that scans can skip files.

    The widest gaps between IDs are excluded, so a few old IDs don't force a scan of all in between.
    """
    return rows.filter(
        _build_range_predicate(column, _collect_id_ranges(wanted, column))
    )


def in_id_blocks(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Prune rows, without shuffling them, to a superset of those whose ID is in ``wanted``.

    Scans only the matching ID ranges, then keeps only the matching blocks if the block list can be
    broadcast. Sequential integer IDs leave few false positives.
    """
    block = F.shiftright(column, BLOCK_BITS)
    blocks = stage(wanted.select(block.alias(BLOCK)).distinct())
    ranges = (
        (low << BLOCK_BITS, ((high + 1) << BLOCK_BITS) - 1)
        for low, high in _collect_id_ranges(blocks, BLOCK)
    )
    pruned = rows.filter(_build_range_predicate(column, ranges))
    return (
        pruned.join(blocks, block == F.col(BLOCK), "semi")
        if fits_broadcast(blocks)
        else pruned
    )


def prune_history_if_large(
    history: DataFrame, wanted: DataFrame, column: str
) -> DataFrame:
    """Apply ``in_id_blocks`` if ``history`` is large enough to benefit, else return it as is."""
    history_bytes, wanted_bytes = (
        estimate_size_bytes(df.select(column)) for df in (history, wanted)
    )
    return (
        in_id_blocks(history, wanted, column)
        if history_bytes > LARGE_HISTORY_FACTOR * wanted_bytes
        else history
    )


def filter_by_ids(history: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Filter a large history to the integer IDs in ``wanted``, which must be staged and unique."""
    ids = wanted.select(column)
    prune = in_id_ranges if fits_broadcast(ids) else in_id_blocks
    return join_unique(prune(history, ids, column), ids, [column], "semi")


def _collect_id_ranges(wanted: DataFrame, column: str) -> list[tuple[int, int]]:
    prefix_keys = F.expr(f"length(bin({column}))"), F.expr(
        f"left(bin({column}), {RANGE_BITS})"
    )
    ids = coalesce_if_tiny(wanted.select(column))
    clusters = ids.groupBy(*prefix_keys).agg(
        F.array(F.min(column), F.max(column)).alias("ends")
    )
    ranges = sorted(
        row.ends for row in clusters.filter("ends[0] IS NOT NULL").collect()
    )
    if not ranges:
        return []
    gaps = ((before[1], after[0]) for before, after in pairwise(ranges))
    widest_gaps = sorted(
        nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain.from_iterable(widest_gaps), ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))


def _build_range_predicate(column: str, ranges: Iterable[tuple[int, int]]) -> str:
    return (
        " OR ".join(f"{column} BETWEEN {low} AND {high}" for low, high in ranges)
        or "false"
    )


def _join(
    rows: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    matching: Column | None,
) -> DataFrame:
    if matching is None:
        return rows.join(right, list(on), how)
    key_aliases = {name: f"_partner_{name}" for name in on}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    joined = rows.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, matching], how
    )
    return joined.drop(*key_aliases.values())


def _add_salt(rows: DataFrame, salt_buckets: Column) -> DataFrame:
    # The input partition ID spreads duplicate rows across buckets and is stable on task retries.
    row_hash = F.hash(*rows.columns).cast("bigint") + F.spark_partition_id()
    return rows.withColumn(SALT, F.pmod(row_hash, salt_buckets))


def _replicate_for_salt(right: DataFrame, salt_buckets: Column) -> DataFrame:
    return right.withColumn(SALT, F.explode(F.sequence(F.lit(0), salt_buckets - 1)))
