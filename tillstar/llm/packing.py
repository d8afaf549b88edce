"""Best-two-fit bin packing of document pieces into training sequences to reduce padding.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for the best-fitting pair of unpacked pieces if that leaves less unused space (Friesen and
Langston, "Analysis of a compound bin packing algorithm", 1991).
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import stage


def pack(pieces: DataFrame, capacity: int, shard_pieces: int = 50_000) -> DataFrame:
    """Assign each piece from ``tokenize_documents`` a ``sequence_id`` and an ``offset`` within it.

    Full-length pieces form their own sequences and skip the shuffle. The rest are hash-partitioned
    into shards without grouping by source or document, so each shard is an unbiased sample that is
    packed independently using only piece lengths. Ties are broken by ``doc_id`` and ``piece``, so
    reruns group the same pieces together. Duplicate pieces are each packed, and empty input returns
    no rows. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are
    overwritten.
    """
    row = F.struct("*").alias("row")
    row_id = F.monotonically_increasing_id().alias("ticket")
    staged_df = stage(pieces.drop("sequence_id", "offset").select(row, row_id))
    full_df, partial_df = (
        staged_df.filter(f"row.length {op} {capacity}") for op in ("=", "!=")
    )
    num_shards = max(1, math.ceil(partial_df.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "descending"), ("piece", "descending")])
        row_ids = shard["ticket"].to_numpy()
        lengths = shard["length"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(shard)), np.int64)
        for indices in best_two_fit(lengths, capacity):
            sequence_ids[indices] = row_ids[indices[0]]
            offsets[indices[1:]] = [
                *accumulate(lengths[index] for index in indices[:-1])
            ]
        return pa.table(
            {"ticket": row_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments_df = (
        partial_df.select("ticket", "row.doc_id", "row.piece", "row.length")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "ticket long, sequence_id long, offset long")
    )
    packed_full_df = full_df.selectExpr(
        "row.*", "ticket AS sequence_id", "0L AS offset"
    )
    packed_partial_df = partial_df.join(assignments_df.hint("shuffle_hash"), "ticket")
    return packed_full_df.union(
        packed_partial_df.select("row.*", "sequence_id", "offset")
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids``, ``doc_ids`` and ``offsets`` of each ``sequence_id``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed sequence as a list of indices into ``lengths``."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"pieces must have from 1 to {capacity} ids")
    pending = _PendingPieces(lengths, capacity)
    while pending.longest(capacity):
        indices, free_space = [], capacity
        while length := pending.longest(free_space):
            indices.append(pending.take(length))
            free_space -= length
        if free_space and len(indices) > 1:
            shortest_length = lengths[indices[-1]]
            pair_lengths = pending.best_pair(free_space + shortest_length)
            if sum(pair_lengths) > shortest_length:
                evicted_index = indices.pop()
                indices.extend(map(pending.take, pair_lengths))
                pending.add(evicted_index)
        yield indices


class _PendingPieces:
    """Unpacked pieces indexed by length, so lookup cost is independent of the number of pieces."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self._lengths = lengths
        self._waiting: dict[int, list[int]] = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int64)
        self._distinct: list[int] = []
        for index in range(len(lengths)):
            self.add(index)

    def add(self, index: int) -> None:
        length = self._lengths[index]
        if not self._waiting[length]:
            insort(self._distinct, length)
        self._waiting[length].append(index)
        self._counts[length] += 1

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if len(self._waiting[length]) == 1:
            self._distinct.remove(length)
        return self._waiting[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the longest pending length that fits in ``free_space``, or 0 if none does."""
        num_fitting = bisect_right(self._distinct, free_space)
        return self._distinct[num_fitting - 1] if num_fitting else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the pair of lengths that best fills ``free_space``, or ``()`` if no pair fits.

        Ties go to the most balanced pair, which saves short pieces for later sequences.
        """
        lengths = np.flatnonzero(self._counts[:free_space])
        shorter = lengths[2 * lengths <= free_space][::-1]
        longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
        sums = (shorter + longer) * ((longer > shorter) | (self._counts[shorter] > 1))
        return (
            (int(longer[sums.argmax()]), int(shorter[sums.argmax()]))
            if sums.any()
            else ()
        )
