"""Incremental load watermark: the latest ingestion date loaded into the fact table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import day, distinct_days
from tillstar.operators.sizes import coalesce_if_tiny
from tillstar.schema import MANAGE_SOURCES, PAYMENTS
from tillstar.sources.layout import conform_to_schema, with_defaults
from tillstar.sources.warehouse import Draft, TableReader

# Control table key for the payment load, and the default watermark before the first load.
PAYMENTS_SOURCE = "merchants.payments"
INITIAL_WATERMARK = date(2000, 1, 1)


def read_watermark(tables: TableReader, source: str = PAYMENTS_SOURCE) -> date:
    control_rows = tables.read(MANAGE_SOURCES).filter(F.col("table_name") == source)
    latest = (
        control_rows.select(F.col("to_ts").cast("date"))
        .orderBy(F.desc("to_ts"))
        .first()
    )
    return latest[0] if latest else INITIAL_WATERMARK


def seed_watermark(
    draft: Draft, run_time: datetime, source: str = PAYMENTS_SOURCE
) -> None:
    """Insert a control row with the initial watermark if the source does not have one."""
    control = draft.read(MANAGE_SOURCES)
    if control.filter(F.col("table_name") == source).isEmpty():
        draft.append(
            MANAGE_SOURCES,
            _build_control_row_if_missing(control, source, run_time),
            may_be_empty=False,
        )


def advance_watermark(
    draft: Draft, watermark: date, run_time: datetime, source: str = PAYMENTS_SOURCE
) -> None:
    """Store the new watermark as ``to_ts``, and keep the previous one as ``from_ts``."""
    control = draft.read(MANAGE_SOURCES)
    seeded = control.unionByName(
        _build_control_row_if_missing(control, source, run_time)
    )
    is_source = F.col("table_name") == source
    updates = {
        "from_ts": F.when(is_source, F.col("to_ts")).otherwise(F.col("from_ts")),
        "to_ts": F.when(is_source, day(watermark).cast("timestamp_ntz")).otherwise(
            F.col("to_ts")
        ),
    }
    draft.replace(MANAGE_SOURCES, seeded.withColumns(updates))


def is_new(watermark: date) -> Column:
    """Return a predicate for rows ingested strictly after the watermark. Null dates never match."""
    return F.col("ingestion_date") > day(watermark)


def read_new_payments(tables: TableReader) -> DataFrame:
    """Read the source payment rows ingested after the stored watermark."""
    return tables.read(PAYMENTS).filter(is_new(read_watermark(tables)))


def get_changed_dates(payments: DataFrame, watermark: date) -> list[date]:
    """Return the payment dates with new rows, so that filters can prune files for other dates."""
    return distinct_days(payments.filter(is_new(watermark)), "payment_date")


def _build_control_row_if_missing(
    control: DataFrame, source: str, run_time: datetime
) -> DataFrame:
    """Return the source's initial control row, or an empty DataFrame if one already exists."""
    table_id = (F.zeroifnull(F.max("table_id")) + 1).alias("table_id")
    existing_count = F.count_if(F.col("table_name") == source).alias("held")
    start = day(INITIAL_WATERMARK)
    row = (
        coalesce_if_tiny(control)
        .agg(table_id, existing_count)
        .filter("held = 0")
        .withColumns({"table_name": F.lit(source), "from_ts": start, "to_ts": start})
    )
    return conform_to_schema(
        with_defaults(row, MANAGE_SOURCES, run_time), MANAGE_SOURCES
    )
