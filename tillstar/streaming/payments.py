"""Streaming jobs that ingest payment CSV files and keep facts and KPIs up to date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import (
    distinct_days,
    in_trailing_window,
    utc_now,
    utc_today,
)
from tillstar.functions.figures import kpi_sums
from tillstar.operators.keys import with_merchant_key
from tillstar.operators.validity import key_or_unresolved
from tillstar.plans.dimensions import extend_lookups
from tillstar.plans.facts import build_fact_rows, rewrite_fact_partitions
from tillstar.plans.landing import PAYMENTS_WITH_FILE_NAME
from tillstar.plans.ledger import (
    DAILY_SUMMARY,
    LEDGER_FIELDS,
    apply_deltas,
    compute_daily_deltas,
    record_payments,
)
from tillstar.plans.quarantine import (
    find_incomplete_rows,
    incomplete_table,
    malformed_table,
)
from tillstar.schema import DERIVED, KPI_FIELDS, MERCHANT_ID, PAYMENTS, Table
from tillstar.session import run_concurrently
from tillstar.sources.delivery import validate_scanned_lines, scan_lines
from tillstar.sources.warehouse import Draft, Warehouse
from tillstar.streaming.batches import create_file_stream_reader, start_foreach_batch

FACT_LEDGER = Table("fact_ledger", DERIVED, LEDGER_FIELDS)
KPI_LEDGER = Table("kpi_ledger", DERIVED, LEDGER_FIELDS)
RECENT_DAYS = Table("recent_days", DERIVED, DAILY_SUMMARY.fields)
LIVE_KPIS = Table("live_kpis", DERIVED, (MERCHANT_ID, *KPI_FIELDS))


def start_landing(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a job that appends valid CSV lines to the mirror table and quarantines the rest."""
    lines = scan_lines(create_file_stream_reader(warehouse.spark), inbox)
    return start_foreach_batch(lines, warehouse, "landing", land_batch, every)


def land_batch(draft: Draft, lines: DataFrame) -> None:
    validated_df = validate_scanned_lines(lines, PAYMENTS)
    run_concurrently(
        draft.spark,
        partial(
            draft.append, PAYMENTS_WITH_FILE_NAME, validated_df.filter("reason IS NULL")
        ),
        partial(
            draft.append,
            malformed_table(PAYMENTS),
            validated_df.filter("reason IS NOT NULL"),
        ),
    )


def start_fact_upsert(
    payments: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job that upserts one fact row per payment. It must be the fact table's only writer.

    Merchant history is not modified: payments with no matching version get the merchant key -1.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        upsert_batch(draft, batch, clock())

    return start_foreach_batch(payments, warehouse, "fact_upsert", process_batch, every)


def upsert_batch(draft: Draft, batch: DataFrame, run_time: datetime) -> None:
    """Append new facts, rewriting only the partitions where the ledger shows superseded rows."""
    _, changes_df = run_concurrently(
        draft.spark,
        partial(
            draft.append,
            incomplete_table(PAYMENTS),
            find_incomplete_rows(batch, PAYMENTS),
        ),
        partial(record_payments, draft, FACT_LEDGER, batch),
    )
    payments_df = changes_df.drop("previous")
    superseded_df = changes_df.select("payment_id", "previous.payment_date").dropna()
    _, delete_days, insert_days = run_concurrently(
        draft.spark,
        partial(extend_lookups, draft, payments_df, run_time),
        partial(distinct_days, superseded_df, "payment_date"),
        partial(distinct_days, payments_df, "payment_date"),
    )
    keyed_df = with_merchant_key(payments_df, draft, days=insert_days)
    resolved_df = keyed_df.withColumn("merchant_fk", key_or_unresolved("merchant_fk"))
    rewrite_fact_partitions(
        draft,
        build_fact_rows(resolved_df, draft, run_time),
        superseded_df,
        (),
        delete_days,
        insert_days,
    )


def start_live_kpis(
    payments: DataFrame,
    warehouse: Warehouse,
    today: Callable[[], date] = utc_today,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job that maintains active merchants' KPIs as of ``today``.

    The date returned by ``today`` must never decrease.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        update_kpis(draft, batch, today())

    return start_foreach_batch(payments, warehouse, "live_kpis", process_batch, every)


def update_kpis(draft: Draft, batch: DataFrame, as_of: date) -> None:
    """Update the trailing-window KPIs. Aggregates are stored per day so old days can expire."""
    deltas_df = compute_daily_deltas(record_payments(draft, KPI_LEDGER, batch))
    daily_df = apply_deltas(draft.read(RECENT_DAYS), deltas_df)
    draft.replace(
        RECENT_DAYS, daily_df.filter(in_trailing_window("payment_date", as_of))
    )
    draft.replace(
        LIVE_KPIS, draft.read(RECENT_DAYS).groupBy("merchant_id").agg(*kpi_sums())
    )
