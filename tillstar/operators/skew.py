"""Detection of hot keys that would skew a shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# With fewer sampled rows, a key is too small to cause skew and its estimate is too noisy.
MIN_SAMPLED_ROWS = 20
# Salt buckets per partition's worth of rows. Small buckets spread evenly when hash-partitioned.
SALT_BUCKETS_PER_PARTITION = 8


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression over ``keys`` for each key's salt bucket count, or None if none is hot.

    The count is 1 unless the key fills at least half a shuffle partition, so there are at most
    twice as many hot keys as partitions. The estimate is based on a sample and only affects
    partitioning, never results.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    sample = df.select(key_hash.alias("digest")).sample(SAMPLE_FRACTION, seed=0)
    sorted_counts = sample.rollup("digest").count().orderBy(F.desc("count"), "digest")
    counts = dict(sorted_counts.limit(2 * num_partitions + 1).collect())
    rows_per_partition = counts.pop(None, 0) / num_partitions
    salt_buckets = {
        key: math.ceil(SALT_BUCKETS_PER_PARTITION * count / rows_per_partition)
        for key, count in counts.items()
        if count >= max(MIN_SAMPLED_ROWS, rows_per_partition / 2)
    }
    if not salt_buckets:
        return None
    entries = ", ".join(f"{key}L, {count}" for key, count in salt_buckets.items())
    return F.when(
        key_hash.isin(*salt_buckets), F.expr(f"map({entries})")[key_hash]
    ).otherwise(1)
