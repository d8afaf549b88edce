"""Streaming jobs that maintain merchant history and buffer payments for late-arriving merchants.

The tables are append-only, so each batch writes only its changes rather than the full state.
Use ``read_merchant_history``, ``get_pending_payments`` and ``compute_payment_wait_times`` to query
the current state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.history import build_versions, deduplicate_daily_records
from tillstar.operators.joins import join_unique
from tillstar.schema import (
    DERIVED,
    MERCHANT_SCD2,
    MERCHANT_DETAILS,
    MERCHANT_ID,
    VALIDITY_FIELDS,
    Field,
    Table,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Draft, TableReader, Warehouse
from tillstar.streaming.batches import start_foreach_batch

RECEIVED_RECORDS = Table(
    "received_records",
    DERIVED,
    (MERCHANT_ID, Field("from_date", "date"), *MERCHANT_DETAILS),
)
# Each merchant's highest ``revision`` holds its full history and supersedes earlier revisions.
MERCHANT_HISTORY = Table(
    "merchant_history",
    DERIVED,
    (MERCHANT_ID, *VALIDITY_FIELDS, *MERCHANT_DETAILS, Field("revision", "bigint")),
)

BUFFERED_PAYMENT_FIELDS = (
    Field("payment_id", "bigint"),
    MERCHANT_ID,
    Field("received_on", "date"),
)
UNMATCHED_PAYMENTS = Table("waiting_payments", DERIVED, BUFFERED_PAYMENT_FIELDS)
RELEASED_PAYMENTS = Table("released_payments", DERIVED, BUFFERED_PAYMENT_FIELDS)
KNOWN_MERCHANTS = Table(
    "known_merchants", DERIVED, (MERCHANT_ID, Field("known_on", "date"))
)


def start_history(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a job that maintains SCD Type 2 history, independent of record arrival order."""
    return start_foreach_batch(
        records, warehouse, "merchant_history", update_history, every
    )


def update_history(draft: Draft, batch: DataFrame) -> None:
    """Rebuild the SCD2 versions of each merchant in the batch from all of its records.

    Unchanged resends are also stored, since a late-arriving earlier record can make one a change.
    """
    draft.append(RECEIVED_RECORDS, deduplicate_daily_records(batch, MERCHANT_SCD2))
    affected_ids_df = stage(batch.select("merchant_id").distinct())
    records_df = draft.read(RECEIVED_RECORDS).join(
        affected_ids_df, "merchant_id", "semi"
    )
    versions_df = build_versions(
        deduplicate_daily_records(records_df, MERCHANT_SCD2, "from_date"), MERCHANT_SCD2
    )
    draft.append(
        MERCHANT_HISTORY, versions_df.withColumn("revision", F.lit(draft.number))
    )


def read_merchant_history(tables: TableReader) -> DataFrame:
    """Return the latest revision of each merchant's history. Its versions never overlap."""
    revision_window = Window.partitionBy("merchant_id").orderBy(F.desc("revision"))
    ranked_df = tables.read(MERCHANT_HISTORY).withColumn(
        "age", F.dense_rank().over(revision_window)
    )
    return ranked_df.filter("age = 1").drop("revision", "age")


def start_matching(
    payments: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job that buffers payments, with no timeout, until their merchant first arrives."""
    common_cols = ("merchant_id", "ingestion_date")
    events_df = payments.select(
        "payment_id", *common_cols, F.lit(False).alias("is_record")
    ).unionByName(
        records.select(*common_cols, F.lit(True).alias("is_record")),
        allowMissingColumns=True,
    )
    return start_foreach_batch(
        events_df.dropna(subset=common_cols), warehouse, "matching", match_batch, every
    )


def match_batch(draft: Draft, batch: DataFrame) -> None:
    """Buffer payments for unknown merchants and release those whose merchant has arrived.

    A merchant's first known date can only move earlier, so payments with no wait are not stored.
    """
    join_keys = ["merchant_id"]
    first_seen_df = batch.groupBy(join_keys).agg(
        F.expr("min(ingestion_date) FILTER (WHERE is_record) AS seen_on")
    )
    existing_df = _get_first_known_dates(
        draft.read(KNOWN_MERCHANTS).join(first_seen_df, join_keys, "semi")
    ).toDF(*join_keys, "before")
    known_on = F.least("seen_on", "before")
    merchants_df = stage(
        first_seen_df.join(existing_df, join_keys, "left").withColumn(
            "known_on", known_on
        )
    )
    payments_df = batch.filter("NOT is_record").withColumnRenamed(
        "ingestion_date", "received_on"
    )
    joined_df = join_unique(payments_df, merchants_df, join_keys)
    early_payments_df = stage(
        joined_df.filter("known_on IS NULL OR known_on > received_on")
    )
    new_merchants_df = merchants_df.filter("before IS NULL AND known_on IS NOT NULL")
    resolved_df = join_unique(
        draft.read(UNMATCHED_PAYMENTS), new_merchants_df, join_keys, "inner"
    )
    released_df = resolved_df.unionByName(
        early_payments_df.select(resolved_df.columns)
    ).filter("known_on > received_on")
    run_concurrently(
        draft.spark,
        partial(
            draft.append,
            KNOWN_MERCHANTS,
            merchants_df.filter("NOT known_on <=> before"),
        ),
        partial(
            draft.append,
            UNMATCHED_PAYMENTS,
            _get_first_received_dates(early_payments_df.filter("known_on IS NULL")),
        ),
        partial(draft.append, RELEASED_PAYMENTS, released_df),
    )


def get_pending_payments(tables: TableReader) -> DataFrame:
    """Return the buffered payments that still have no merchant record."""
    known_merchants_df = _get_first_known_dates(tables.read(KNOWN_MERCHANTS))
    return join_unique(
        tables.read(UNMATCHED_PAYMENTS), known_merchants_df, ["merchant_id"], "anti"
    )


def compute_payment_wait_times(tables: TableReader) -> DataFrame:
    """Return payments that arrived before their merchant, marked ``released`` or ``waiting``.

    Released payments include their wait time in days.
    """
    buffered_df = tables.read(RELEASED_PAYMENTS).unionByName(
        get_pending_payments(tables)
    )
    joined_df = join_unique(
        buffered_df,
        _get_first_known_dates(tables.read(KNOWN_MERCHANTS)),
        ["merchant_id"],
    )
    return _get_first_received_dates(
        joined_df.filter("known_on IS NULL OR known_on > received_on")
    ).selectExpr(
        "payment_id",
        "merchant_id",
        "received_on",
        "known_on",
        "datediff(known_on, received_on) AS waited_days",
        "if(known_on IS NULL, 'waiting', 'released') AS state",
    )


def _get_first_known_dates(merchants_df: DataFrame) -> DataFrame:
    return merchants_df.groupBy("merchant_id").agg(F.min("known_on").alias("known_on"))


def _get_first_received_dates(payments_df: DataFrame) -> DataFrame:
    grouped = payments_df.groupBy("payment_id", "merchant_id", "known_on")
    return grouped.agg(F.min("received_on").alias("received_on"))
