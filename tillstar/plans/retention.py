"""Move old facts and expired merchant versions to a separate archive warehouse.

The two warehouses cannot commit atomically, so rows first move to an outbox in the live warehouse
and the archive records the last transfer id it received. The job is safe to rerun after a failure.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import functions as F

from tillstar.functions.dates import day, distinct_days
from tillstar.operators.joins import join_unique
from tillstar.schema import DERIVED, DIM_MERCHANT, FACT_PAYMENTS, Table
from tillstar.sources.layout import create_empty_df
from tillstar.sources.scratch import staging_scope
from tillstar.sources.warehouse import Draft, Warehouse

OUTBOXES = {
    table: Table(f"outgoing_{table.name}", DERIVED, table.fields)
    for table in (FACT_PAYMENTS, DIM_MERCHANT)
}
# Metadata keys for the outbox transfer id in the live warehouse and the archive, respectively.
SHIPMENT = "shipment"
RECEIVED = "received_shipment"


def archive_before(warehouse: Warehouse, archive: Warehouse, cutoff: date) -> None:
    """Archive facts dated before ``cutoff`` and unreferenced versions that expired before it.

    Each merchant's version with the highest surrogate key is retained. As a result, every merchant
    stays in the dimension, no facts are newly orphaned, and keys are never reused.
    """
    if archive.location == warehouse.location:
        raise ValueError("the archive needs a location of its own")
    _flush_outbox(warehouse, archive)
    with staging_scope(warehouse.spark), warehouse.transaction() as draft:
        _fill_outbox(draft, cutoff)
    _flush_outbox(warehouse, archive)


def _fill_outbox(draft: Draft, cutoff: date) -> None:
    old_facts = draft.read(FACT_PAYMENTS).filter(F.col("payment_date") < day(cutoff))
    days = distinct_days(
        draft.append(OUTBOXES[FACT_PAYMENTS], old_facts), "payment_date"
    )
    draft.replace_days(FACT_PAYMENTS, create_empty_df(draft.spark, FACT_PAYMENTS), days)

    versions = draft.read(DIM_MERCHANT)
    max_keys = versions.groupBy("merchant_id").agg(
        F.max("merchant_pk").alias("last_pk")
    )
    expired = join_unique(
        versions.filter(F.col("to_date") < day(cutoff)), max_keys, ["merchant_id"]
    )
    referenced = (
        draft.read(FACT_PAYMENTS).selectExpr("merchant_fk AS merchant_pk").distinct()
    )
    unreferenced = expired.filter("merchant_pk < last_pk").join(
        referenced, "merchant_pk", "anti"
    )
    outbox_versions = draft.append(OUTBOXES[DIM_MERCHANT], unreferenced)
    if draft.has(OUTBOXES[DIM_MERCHANT]):
        draft.replace(
            DIM_MERCHANT, versions.join(outbox_versions, "merchant_pk", "anti")
        )
    if any(map(draft.has, OUTBOXES.values())):
        draft.marks[SHIPMENT] = uuid4().hex


def _flush_outbox(warehouse: Warehouse, archive: Warehouse) -> None:
    with warehouse.transaction() as live_draft:
        if not (transfer_id := live_draft.marks.pop(SHIPMENT, None)):
            return
        with archive.transaction() as archive_draft:
            if archive_draft.marks.get(RECEIVED) != transfer_id:
                for table, outbox in OUTBOXES.items():
                    archive_draft.append(table, live_draft.read(outbox))
                archive_draft.marks[RECEIVED] = transfer_id
        for outbox in OUTBOXES.values():
            live_draft.forget(outbox)
