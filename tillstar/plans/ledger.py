"""Incrementally maintain a daily summary from payment batches that may arrive out of order.

Each job's ledger tracks the latest version of every payment it has processed, so a correction can
retract the payment's previous contribution and stale, late-arriving rows are ignored.
Ledgers are append-only: a batch never writes more rows than it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import distinct_days
from tillstar.functions.figures import kpi_contributions, kpi_sums
from tillstar.operators.joins import prune_history_if_large
from tillstar.operators.latest import filter_complete_rows, payment_precedence
from tillstar.schema import (
    DERIVED,
    KPI_FIELDS,
    MERCHANT_DAY_KEY,
    MERCHANT_ID,
    PAYMENTS,
    REJECTED,
    Field,
    Table,
)
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Draft

ENTRY_FIELDS = {
    field.name: field for field in PAYMENTS.fields if field.name != "customer_id"
}
ENTRY_VALUES = payment_precedence(ENTRY_FIELDS)
ENTRY_TYPE = ", ".join(
    f"{name}: {ENTRY_FIELDS[name].data_type}" for name in ENTRY_VALUES
)

# ``previous`` holds the values that an entry supersedes. It is null for a payment's first entry.
LEDGER_FIELDS = (
    *ENTRY_FIELDS.values(),
    Field("previous", f"struct<{ENTRY_TYPE}>", required=False),
)
SUMMARY_LEDGER = Table("summary_ledger", DERIVED, LEDGER_FIELDS)
DAILY_SUMMARY = Table(
    "daily_summary",
    DERIVED,
    (MERCHANT_ID, Field("payment_date", "date"), *KPI_FIELDS),
    day_column="payment_date",
)


def record_payments(draft: Draft, ledger: Table, batch: DataFrame) -> DataFrame:
    """Append the latest version of each new or updated payment and return the new ledger entries.

    A single aggregation compares the batch with the ledger entries in nearby id ranges.
    """
    values = F.struct(*ENTRY_VALUES)
    incoming = filter_complete_rows(batch, PAYMENTS).select(
        "payment_id", values.alias("sent")
    )
    entries = prune_history_if_large(draft.read(ledger), batch, "payment_id")
    existing = entries.select("payment_id", values.alias("previous"))
    changes = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("payment_id")
        .agg(F.max("sent").alias("sent"), F.max("previous").alias("previous"))
        .filter("previous IS NULL OR sent > previous")
    )
    return draft.append(ledger, changes.select("payment_id", "sent.*", "previous"))


def compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Compute KPI deltas per merchant and day from ledger changes, omitting all-zero rows."""
    is_rejected = F.col("status") == REJECTED
    additions = changes.select(*MERCHANT_DAY_KEY, *kpi_contributions(is_rejected))
    retractions = (
        changes.filter("previous IS NOT NULL")
        .select("previous.*")
        .select(*MERCHANT_DAY_KEY, *kpi_contributions(is_rejected, sign=-1))
    )
    has_delta = " OR ".join(f"{field.name} != 0" for field in KPI_FIELDS)
    return (
        additions.union(retractions)
        .groupBy(*MERCHANT_DAY_KEY)
        .agg(*kpi_sums())
        .filter(has_delta)
    )


def apply_deltas(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas to the summary, dropping merchant-day rows with no remaining payments."""
    merged = summary.unionByName(deltas).groupBy(*MERCHANT_DAY_KEY).agg(*kpi_sums())
    return merged.filter("payments_count > 0")


def refresh_daily_summary(draft: Draft, batch: DataFrame) -> None:
    """Apply new and corrected payments, rewriting only the partitions whose KPIs change."""
    deltas = stage(compute_daily_deltas(record_payments(draft, SUMMARY_LEDGER, batch)))
    days = distinct_days(deltas, "payment_date")
    existing = draft.read(DAILY_SUMMARY, days)
    draft.replace_days(DAILY_SUMMARY, apply_deltas(existing, deltas), days)
