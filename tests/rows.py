"""Helpers for building, writing and collecting test rows. All test merchants and payments are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillstar.functions.dates import OPEN_END_DATE
from tillstar.schema import (
    AMOUNT_TYPE,
    CORE_TABLES,
    KPI_REQUESTS,
    MERCHANTS_CSV,
    PAYMENTS_CSV,
    Table,
)

STORED_AT = datetime(2023, 12, 31, 2)
RUN_TIME = datetime(2024, 4, 1, 2)

METHODS = [(1, "Card", STORED_AT), (2, "Cash", STORED_AT)]
STATUSES = [(1, "Approved", STORED_AT), (2, "Rejected", STORED_AT)]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(10, 2),
}


def jan(number: int | None) -> date | None:
    """Convert a day number to a date, where day 1 is 2024-01-01."""
    return None if number is None else date(2024, 1, 1) + timedelta(number - 1)


def make_payment(
    payment_id,
    on,
    sent,
    merchant="m1",
    amount="10.00",
    status="Approved",
    method="Card",
):
    payment_amount = amount and Decimal(amount)
    return (
        payment_id,
        merchant,
        payment_amount,
        method,
        status,
        jan(on),
        "c1",
        jan(sent),
    )


def make_merchant_record(
    merchant, sent, name, address="1 Road", phone=None, email=None
):
    return (merchant, name, address, phone, email, jan(sent))


def make_merchant_version(surrogate_key, merchant, from_day, to_day=None, name="Shop"):
    details = (name,) * 4 if name == "unknown" else (name, "1 Road", None, None)
    return (
        surrogate_key,
        merchant,
        *details,
        jan(from_day),
        jan(to_day) or OPEN_END_DATE,
        STORED_AT,
        STORED_AT,
    )


def make_fact(
    payment_id, on, merchant_fk=1, amount="10.00", status_fk=1, loaded=STORED_AT
):
    return (
        payment_id,
        merchant_fk,
        1,
        status_fk,
        jan(on),
        Decimal(amount),
        loaded.date(),
        loaded,
    )


def make_control_row(watermark_day, name="merchants.payments", table_id=1):
    watermark_ts = datetime.combine(jan(watermark_day), datetime.min.time())
    return (table_id, name, watermark_ts - timedelta(1), watermark_ts, STORED_AT)


def write_parquet(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.data_type]) for field in table.fields]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(export_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for table in (*CORE_TABLES, KPI_REQUESTS, MERCHANTS_CSV, PAYMENTS_CSV):
        write_parquet(
            export_dir / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return str(export_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
