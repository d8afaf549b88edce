"""Apply micro-batches to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillstar.schema import Table
from tillstar.sources.scratch import staging_scope
from tillstar.sources.warehouse import Draft, Warehouse

FILES_PER_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a reader that limits files per trigger, so a backlog is split across batches."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_inbox(
    spark: SparkSession,
    inbox: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox`` using the table's schema."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(table.ddl)
    return reader.parquet(inbox, recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming job that calls ``process_batch`` in one transaction per batch.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the job processes all
    available data and stops. The batch ID is committed atomically with the batch's changes, so a
    committed batch that Spark retries after a crash is skipped, and a failed batch leaves no
    partial writes.
    """
    checkpoint_path = f"{warehouse.location}/streams/{job_name}"
    if job_name in warehouse.release().batches and not warehouse.files.exists(
        checkpoint_path
    ):
        raise FileNotFoundError(
            f"{job_name} has run before, but its progress at {checkpoint_path} is gone"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(warehouse.spark), warehouse.transaction() as draft:
            if batch_id > draft.batches.get(job_name, -1):
                process_batch(draft, batch)
                draft.batches[job_name] = batch_id

    writer = stream_df.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint_path
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.start()
