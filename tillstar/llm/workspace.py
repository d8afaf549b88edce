"""Context managers that limit the disk usage and Arrow batch size of multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.scratch import stage, staging_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a temporary staging scope and yield a function that stages results in the outer scope.

    All other data staged in the block is deleted on exit. A step's shuffle files are deleted once
    its result is in shared storage, because recovery from a lost executor starts from there.
    """
    stage_in_outer_scope = partial(copy_context().run, stage)
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging_scope(spark):
            yield stage_in_outer_scope
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``BATCH_BYTES``. Rows are not split.

    Both the executor and its Python worker hold each batch off-heap, where it cannot spill to disk.
    """
    previous_value = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, previous_value)
