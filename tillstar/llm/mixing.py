"""Weighted mixing of sources into shards that are each an unbiased sample of the full mix.

Each source's documents are randomly ordered, repeated for as many epochs as its target requires,
and split into blocks with a fixed word count. A binary tree over the shards splits the per-source
block quotas at each node with a multivariate hypergeometric draw. This is equivalent to sharding a
global shuffle of all blocks, but each shard computes its assignment independently from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.feistel import FeistelPermutation
from tillstar.llm.texts import WORD_PATTERN
from tillstar.llm.workspace import workspace
from tillstar.operators.ordering import running_sum, with_running_aggregates
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import create_small_df, stage

# Each source is an entry in a mix configuration. Higher cardinality indicates the wrong column.
MAX_SOURCES = 100_000
# NumPy's sampler requires fewer than a billion items, so larger mixes use a larger block size.
MAX_BLOCKS = 900_000_000

Source = str | None
Weights = Mapping[Source, float]


class MixPlan(NamedTuple):
    """The documents sampled for a mix and their shard assignments.

    ``documents`` holds each ``doc_id`` and ``source`` with its ``size`` in words, plus the source's
    ``source_size`` and ``target``. ``draws`` has one row per sampled occurrence of a document, with
    its zero-based ``epoch``, its ``shard`` and its sort key within the shard (``place``).
    """

    documents: DataFrame
    draws: DataFrame
    shards: int


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_words: int = 4096,
    shard_blocks: int = 256,
) -> MixPlan:
    """Sample a fraction ``share`` of all words from the sources in proportion to their weights.

    ``weights`` may be a callable that receives the sources sorted by code point, nulls last.
    Sources without a weight are not sampled. Documents are never split, so a source may miss its
    target by up to half a document. Every document in a source is sampled once before any is
    repeated, and at most ``max_repeats`` times. A given seed produces the same mix on any cluster.

    Null is treated as a regular source. Null and blank texts have size 0 and are never sampled.
    Rows with the same ``doc_id`` and source count as one document. Other columns are ignored, and
    empty input produces an empty mix.
    """
    spark = documents.sparkSession
    word_count = F.zeroifnull(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)))).alias(
        "size"
    )
    doc_sizes_df = stage(documents.groupBy("doc_id", "source").agg(word_count))
    source_sizes = _collect_source_sizes(doc_sizes_df)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_capped_targets(source_sizes, weights, share, max_repeats)
    block_words = max(block_words, math.ceil(sum(targets.values()) / MAX_BLOCKS))
    quotas = [math.ceil(targets[source] / block_words) for source in source_sizes]
    num_shards = max(1, math.ceil(sum(quotas) / shard_blocks))

    source_offsets = accumulate(source_sizes.values(), initial=0)
    source_targets_df = create_small_df(
        spark,
        zip(
            source_sizes,
            count(),
            source_offsets,
            source_sizes.values(),
            map(targets.get, source_sizes),
        ),
        "name string, source_no int, source_start long, source_size long, target double",
    )
    with_targets_df = doc_sizes_df.join(
        F.broadcast(source_targets_df), F.expr("source <=> name")
    ).drop("name")
    with workspace(spark) as keep:
        doc_blocks_df = _assign_blocks(
            with_targets_df.filter("size > 0"), max_repeats, block_words, seed
        )
        sharded_df = doc_blocks_df.join(
            _assign_blocks_to_shards(spark, quotas, num_shards, seed),
            ["source_no", "block"],
        )
        sort_key = F.xxhash64("doc_id", "source_no", "epoch", F.lit(seed)).alias(
            "place"
        )
        return MixPlan(
            with_targets_df,
            keep(sharded_df.select("doc_id", "source", "epoch", "shard", sort_key)),
            num_shards,
        )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the sampled rows, with repeats and all columns, as one shuffled partition per shard."""
    keyed_df = documents.select(
        F.struct("doc_id", "source").alias("key"), F.struct("*").alias("row")
    )
    draws_df = plan.draws.select(
        F.struct("doc_id", "source").alias("key"), "shard", "place"
    )
    sharded_df = keyed_df.join(draws_df.hint("shuffle_hash"), "key").repartitionById(
        plan.shards, "shard"
    )
    return sharded_df.sortWithinPartitions("place").select("row.*")


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return the plan's ``documents`` with sampled word counts (``taken``), including repeats."""
    join_key = F.struct("doc_id", "source").alias("key")
    draw_counts_df = plan.draws.groupBy(join_key).count()
    with_counts_df = plan.documents.select("*", join_key).join(
        draw_counts_df, "key", "left"
    )
    sampled_words = (F.col("size") * F.zeroifnull("count")).alias("taken")
    return with_counts_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def compute_capped_targets(
    source_sizes: Mapping[Source, int], weights: Weights, share: float, max_repeats: int
) -> dict[Source, float]:
    """Allocate word targets by weight, redistributing any excess over the ``max_repeats`` cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    remaining_words = Fraction(share) * sum(source_sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(source_sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: source_sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_repeats * source_sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def compute_shard_quotas(
    quotas: Sequence[int], num_shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a shard's block offset and block count per source by traversing the shard tree."""
    low, high = 0, num_shards
    offsets = np.zeros(len(quotas), np.int64)
    counts = np.array(quotas, np.int64)
    while high - low > 1:
        mid = (low + high) // 2
        sample_size = int(counts.sum()) * (mid - low) // (high - low)
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, sample_size)
        if shard_id < mid:
            high, counts = mid, left_counts
        else:
            low = mid
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals_df = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    source_sizes = dict(totals_df.take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    return source_sizes


def _assign_blocks(
    documents: DataFrame, max_repeats: int, block_words: int, seed: int
) -> DataFrame:
    """Assign an offset and block to each document ``epoch`` whose midpoint is within the target.

    All sources share one evenly partitioned global ordering, which avoids the skew of processing
    an entire source in one task.
    """
    order_by = ["source_no", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    return (
        with_running_aggregates(
            documents, [], order_by, before=running_sum(F.col("size"))
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn(
            "start", F.expr("epoch * source_size + zeroifnull(before) - source_start")
        )
        .filter("start + size / 2 < target")
        .withColumn("block", F.expr(f"start div {block_words}"))
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Assign each block to exactly one shard, using consecutive slices of a per-source permutation."""
    schema = pa.schema(
        {"source_no": pa.int32(), "block": pa.int64(), "shard": pa.int32()}
    )

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            offsets, counts = compute_shard_quotas(quotas, num_shards, shard_id, seed)
            sources = np.repeat(np.arange(len(counts)), counts)
            blocks = []
            for source in np.flatnonzero(counts):
                permutation = FeistelPermutation(
                    b"%d" % seed, str(source), quotas[source]
                )
                blocks += map(
                    permutation.forward,
                    range(offsets[source], offsets[source] + counts[source]),
                )
            yield pa.record_batch(
                [sources, blocks, [shard_id] * len(blocks)], schema=schema
            )

    shard_ids_df = spark.range(
        num_shards, numPartitions=min(num_shards, get_shuffle_partitions(spark))
    )
    return stage(
        shard_ids_df.mapInArrow(
            generate_assignments, "source_no int, block long, shard int"
        )
    )
