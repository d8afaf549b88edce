"""DataFrame size estimates for choosing between a small-data fast path and a scalable plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.session import get_shuffle_partitions

TINY_SETTING = "spark.tillstar.tinyBytes"
TINY_BYTES = 1 << 20
# A hash table cannot spill to disk, and is several times larger than its source files.
HASHED_BYTES_PER_TASK = 1 << 22


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on actual file sizes if stored or staged."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` fits in a hash table, assuming no skew."""
    return estimate_size_bytes(df) <= HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        df.sparkSession
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is too small for parallelism to be worth the overhead."""
    return estimate_size_bytes(df) <= int(
        df.sparkSession.conf.get(TINY_SETTING, str(TINY_BYTES))
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition if it is tiny, so it can be grouped without a shuffle."""
    return df.coalesce(1) if is_tiny(df) else df
