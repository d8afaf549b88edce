"""Upsert payments into the fact table, and merchant records into the current merchants table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import distinct_days
from tillstar.functions.figures import amount_or_zero
from tillstar.operators.history import get_current_versions, get_dated_records
from tillstar.operators.joins import in_id_blocks
from tillstar.operators.keys import (
    with_lookup_names,
    with_merchant_id,
    with_merchant_key,
)
from tillstar.operators.latest import get_max_row_per_key, get_latest_payments
from tillstar.plans.facts import PaymentBatch, load_facts
from tillstar.plans.landing import land
from tillstar.plans.quarantine import quarantine_incomplete
from tillstar.schema import (
    AMENDMENTS,
    AMOUNT_TYPE,
    DERIVED,
    DIM_MERCHANT,
    FACT_PAYMENTS,
    MERCHANT_SCD2,
    MERCHANT_DETAILS,
    MERCHANT_ID,
    MERCHANTS,
    PARTIAL_PAYMENTS,
    PAYMENTS,
    TOTAL_TYPE,
    Field,
    Table,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Draft, TableReader

FACT_CHANGES = Table(
    "fact_changes",
    DERIVED,
    (
        Field("payment_id", "bigint"),
        Field("action", "string"),
        Field("payment_date", "date"),
        Field("payment_amount", AMOUNT_TYPE),
        Field("stored_facts", "bigint"),
        Field("stored_amount", TOTAL_TYPE),
    ),
)
CURRENT_MERCHANTS = Table(
    "current_merchants",
    DERIVED,
    (MERCHANT_ID, *MERCHANT_DETAILS, Field("since_date", "date")),
)

# A stored fact is unchanged if it matches the source payment on all of these columns.
COMPARED_COLUMNS = (
    "payment_date",
    "payment_amount",
    "merchant_id",
    "payment_method",
    "status",
)


def compare_with_facts(payments: DataFrame, tables: TableReader) -> DataFrame:
    """Return each payment's latest record with its merge ``action`` and stored fact totals."""
    facts = tables.read(FACT_PAYMENTS).drop("ingestion_date", "sys_loading_date")
    candidate_facts = in_id_blocks(facts, payments, "payment_id")
    existing = (
        with_lookup_names(with_merchant_id(candidate_facts, tables, "left"), tables)
        .groupBy("payment_id")
        .agg(
            F.count("*").alias("stored_facts"),
            F.sum("payment_amount").alias("stored_amount"),
            F.max(F.struct(*COMPARED_COLUMNS)).alias("stored"),
        )
    )
    is_unchanged = (F.col("stored_facts") == 1) & (
        F.col("stored") == F.struct(*COMPARED_COLUMNS)
    )
    action = (
        F.when(F.isnull("stored"), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )
    change_columns = {
        "action": action,
        "stored_facts": F.zeroifnull("stored_facts"),
        "stored_amount": amount_or_zero("stored_amount"),
    }
    compared = get_latest_payments(payments).join(existing, "payment_id", "left")
    return compared.withColumns(change_columns).drop("stored")


def apply_partial_delivery(draft: Draft, path: str, run_time: datetime) -> None:
    """Land CSV files that only partially cover their dates, and upsert them into the fact table.

    The rows are not written to the mirror, where a load would treat them as complete dates. They
    are recorded as amendments so that a rerun or backfill from the older mirror cannot revert them.
    """
    land(draft, PARTIAL_PAYMENTS, path)
    upsert_facts(draft, run_time, PARTIAL_PAYMENTS)
    incoming = get_latest_payments(draft.read(PARTIAL_PAYMENTS))
    retained_amendments = draft.read(AMENDMENTS).join(incoming, "payment_id", "anti")
    draft.replace(AMENDMENTS, retained_amendments.unionByName(incoming))


def upsert_facts(
    draft: Draft, run_time: datetime, source_table: Table = PAYMENTS
) -> None:
    """Upsert ``source_table`` into the fact table by payment ID, and write the change feed.

    Facts with no matching source payment are retained.
    """
    quarantine_incomplete(draft, source_table)
    payments = draft.read(source_table).drop("customer_id")
    days = distinct_days(payments, "payment_date")
    compared = compare_with_facts(payments, draft)
    keyed = stage(with_merchant_key(compared, draft, days=days, keys_like=payments))
    changed = PaymentBatch.of(
        keyed.filter("action != 'unchanged'").select(*payments.columns, "merchant_fk")
    )
    run_concurrently(
        draft.spark,
        partial(load_facts, draft, changed, cleared=(), run_time=run_time),
        partial(draft.replace, FACT_CHANGES, keyed),
    )


def initialise_current_merchants(draft: Draft) -> None:
    """Initialise the current merchants table from the dimension's current SCD2 versions."""
    current = get_current_versions(draft.read(DIM_MERCHANT), MERCHANT_SCD2)
    draft.replace(
        CURRENT_MERCHANTS, current.withColumnRenamed("from_date", "since_date")
    )


def upsert_current_merchants(draft: Draft) -> DataFrame:
    """Upsert each merchant's latest source record, and return the ``action`` taken per merchant.

    Records that are older than the stored row, or have the same attributes, are ignored.
    """
    order_columns = ("since_date", *MERCHANT_SCD2.attributes)
    records = get_dated_records(draft.read(MERCHANTS), MERCHANT_SCD2)
    latest = get_max_row_per_key(
        records.withColumnRenamed("from_date", "since_date"),
        ["merchant_id"],
        order_columns,
    )
    record_struct = F.struct(
        "since_date", F.struct(*MERCHANT_SCD2.attributes).alias("details")
    )
    existing = draft.read(CURRENT_MERCHANTS).select(
        "merchant_id", record_struct.alias("held")
    )
    incoming = latest.select("merchant_id", record_struct.alias("sent"))
    should_update = F.expr(
        "sent.since_date >= held.since_date AND sent.details != held.details"
    )
    action = (
        F.when(F.isnull("held"), "insert")
        .when(should_update, "update")
        .otherwise("keep")
    )
    merged = stage(
        existing.join(incoming, "merchant_id", "full")
        .withColumn("action", action)
        .withColumn("now", F.expr("if(action = 'keep', held, sent)"))
        .select("merchant_id", "action", "now.since_date", "now.details.*")
    )
    draft.replace(CURRENT_MERCHANTS, merged)
    return merged.select("merchant_id", "action")
