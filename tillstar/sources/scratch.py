"""Stage intermediate results in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillstar.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _get_app_folder(spark: SparkSession) -> str:
    folder = f"{get_shared_folder(spark)}/tillstar-{uuid4().hex}"
    files = Files(spark, folder)
    files.make_folder(folder)
    files.remove_on_exit(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    return f"{_get_app_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, so it doesn't accumulate in long runs."""
    folder = new_scratch_path(spark, "scope")
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        Files(spark, folder).remove(folder)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and return a DataFrame with truncated lineage.

    Uses Parquet rather than a checkpoint so that downstream steps get column pruning and joins
    are planned with accurate size statistics.
    """
    spark = rows.sparkSession
    folder = f"{_active_scope.get() or _get_app_folder(spark)}/stage-{uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of counts or dates without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
