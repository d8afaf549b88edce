"""Tests for source mixing: hand-computed targets, shard quota statistics and end-to-end totals."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, random_text
from tests.rows import collect_row_counts, collect_sorted
from tillstar.llm.mixing import (
    compute_capped_targets,
    apply_mix,
    plan_mix,
    compute_shard_quotas,
    count_sampled_words,
)
from tillstar.llm.queries import rotating_weights


def test_shortfall_from_capped_sources_is_redistributed():
    sizes = {"a": 900, "b": 90, "c": 10, "d": 0}
    weights = {"a": 3, "b": 1.5, "c": 3, "d": 1}
    assert compute_capped_targets(sizes, weights, 1, 3) == {
        "a": 700,
        "b": 270,
        "c": 30,
        "d": 0,
    }
    assert compute_capped_targets(sizes, {"c": 1}, 1, 3) == {
        "a": 0,
        "b": 0,
        "c": 30,
        "d": 0,
    }


def test_shard_quotas_assign_each_block_once_with_random_shuffle_variance():
    quotas, num_shards = [30_000, 0, 9_993, 7], 400
    allocations = (
        compute_shard_quotas(quotas, num_shards, shard, seed=0)
        for shard in range(num_shards)
    )
    offsets, block_counts = map(np.array, zip(*allocations))
    assert block_counts.sum(axis=0).tolist() == quotas and set(
        block_counts.sum(axis=1)
    ) == {100}
    assert (offsets == block_counts.cumsum(axis=0) - block_counts).all()
    assert block_counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.2)


def test_mix_meets_targets_and_shuffles_shards(spark):
    rng = Random(1)
    sources = ["B"] * 6000 + ["a"] * 2000 + ["é"] * 30 + [None] * 900
    rows = [
        (i, random_text(rng, rng.randint(1, 20)), source)
        for i, source in enumerate(sources)
    ]
    docs_df = create_documents_df(spark, rows)
    mix_options = {"weights": rotating_weights, "block_words": 100, "shard_blocks": 200}
    mix = plan_mix(docs_df, **mix_options)
    sampled_words = Counter()
    repeat_counts = defaultdict(set)
    targets = {}
    result = count_sampled_words(mix).collect()
    for row in result:
        sampled_words[row.source] += row.taken
        repeat_counts[row.source].add(row.taken / row.size)
        targets[row.source] = row.target
    assert repeat_counts == {"B": {0, 1}, "a": {2, 3}, "é": {3}, None: {2, 3}}
    assert targets["a"] == 2 * targets["B"] == 2 * targets[None]
    assert sum(targets.values()) == sum(row.size for row in result)
    assert all(
        abs(sampled_words[source] - target) <= 10 for source, target in targets.items()
    )
    assert collect_row_counts(
        plan_mix(docs_df.repartition(3), **mix_options).draws
    ) == collect_row_counts(mix.draws)

    mixed_df = apply_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    mixed_rows = mixed_df.select("doc_id", "source", F.spark_partition_id()).collect()
    expected_counts = Counter({row.doc_id: row.taken // row.size for row in result})
    assert Counter(row.doc_id for row in mixed_rows) == expected_counts
    assert len({row[2] for row in mixed_rows}) == mix.shards > 1
    assert len({row.source for row in mixed_rows[:40]}) >= 3


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (3, "x " * 500_000, "b"),
        *[(4, "x y", "c")] * 2,
    ]
    mix = plan_mix(create_documents_df(spark, rows), {"a": 1, "b": 1, "c": 1})
    assert collect_sorted(
        count_sampled_words(mix), "doc_id", "size", "target", "taken"
    ) == [
        (1, 0, 0, 0),
        (2, 0, 499_992, 0),
        (3, 500_000, 499_992, 500_000),
        (4, 4, 12, 12),
    ]
    empty_df = create_documents_df(spark, [])
    mix = plan_mix(empty_df, rotating_weights)
    assert count_sampled_words(mix).isEmpty() and apply_mix(empty_df, mix).isEmpty()
