"""Streaming job that serves KPI requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.reports.serving import with_kpis
from tillstar.schema import DERIVED, KPI_FIELDS, Field, Table
from tillstar.sources.warehouse import Draft, Warehouse
from tillstar.streaming.batches import start_foreach_batch

ANSWERS = Table(
    "answers",
    DERIVED,
    (Field("request_id", "bigint"), Field("found", "boolean"), *KPI_FIELDS),
)


def start_answering(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a job that appends one response per request using the latest release at batch start."""
    return start_foreach_batch(requests, warehouse, "answers", answer_batch, every)


def answer_batch(draft: Draft, requests: DataFrame) -> None:
    draft.append(ANSWERS, with_kpis(requests.drop("endpoint"), draft))
