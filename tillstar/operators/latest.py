"""Deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.records import any_null
from tillstar.schema import PAYMENTS, Table


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by the ``order`` columns, with nulls sorting lowest.

    Uses an aggregate so that hot keys are partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_row = F.max(F.struct(*order, *other_cols)).alias("greatest")
    return (
        df.groupBy(*keys).agg(max_row).select(*keys, "greatest.*").select(*df.columns)
    )


def filter_complete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with no nulls in the table's required columns."""
    return df.filter(~any_null(table.required_columns))


def payment_precedence(columns: Collection[str]) -> list[str]:
    """Return the sort columns for deduplicating payments: ``ingestion_date``, then tiebreakers."""
    tiebreakers = (
        name
        for name in PAYMENTS.columns
        if name not in ("payment_id", "ingestion_date")
    )
    return ["ingestion_date", *(name for name in tiebreakers if name in columns)]


def get_latest_payments(payments: DataFrame) -> DataFrame:
    """Return the latest complete record for each payment.

    ``customer_id`` is the final tiebreaker. Drop it first if unused, to reduce the shuffle size.
    """
    complete = filter_complete_rows(payments, PAYMENTS)
    return get_max_row_per_key(
        complete, ["payment_id"], payment_precedence(payments.columns)
    )
