"""Replaying stored data through a streaming job, to fill its tables or to rehearse a restart.

The data is delivered in waves. The job is stopped after each, and resumed for the next from
nothing but its saved progress.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.schema import Table
from tillstar.sources.archive import write_delivery
from tillstar.sources.files import Files
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.warehouse import TableReader
from tillstar.streaming.batches import read_inbox

NUM_REPLAY_ROUNDS = 3


class ReplayFeed:
    """A temporary ``inbox`` folder that is populated one replay round at a time.

    ``write_data`` writes all data to subfolders of a staging folder. The subfolders are assigned
    to replay rounds in round-robin order.
    """

    def __init__(self, spark: SparkSession, write_data: Callable[[str], None]) -> None:
        self.inbox = new_scratch_path(spark, "inbox")
        self._held = new_scratch_path(spark, "held")
        self._files = Files(spark, self.inbox)
        self._files.make_folder(self.inbox)
        write_data(self._held)
        self._names = self._files.names(self._held)

    def deliver(self, round_index: int) -> None:
        for name in self._names[round_index::NUM_REPLAY_ROUNDS]:
            self._files.move(f"{self._held}/{name}", f"{self.inbox}/{name}")


def create_table_feed(
    tables: TableReader, table: Table
) -> tuple[ReplayFeed, DataFrame]:
    """Return a table's feed and stream. Rows are hashed into rounds, ignoring date order."""
    df = tables.read(table)
    bucketed_df = df.withColumn(
        "wave", F.pmod(F.xxhash64(*table.columns), NUM_REPLAY_ROUNDS)
    )
    feed = ReplayFeed(tables.spark, bucketed_df.write.partitionBy("wave").parquet)
    return feed, read_inbox(tables.spark, feed.inbox, table)


def create_delivery_feed(archive_df: DataFrame) -> ReplayFeed:
    """Create a feed that replays the CSV files of an archived delivery."""
    return ReplayFeed(archive_df.sparkSession, partial(write_delivery, archive_df))


def replay(start_query: Callable[[], StreamingQuery], *feeds: ReplayFeed) -> None:
    """Run all replay rounds. The query must terminate after processing all available data."""
    for round_index in range(NUM_REPLAY_ROUNDS):
        for feed in feeds:
            feed.deliver(round_index)
        start_query().awaitTermination()
