"""Optional data quality checks that block publishing, for teams who prefer late data to bad."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import functions as F

from tillstar.operators.constraints import find_duplicate_keys
from tillstar.operators.joins import join_unique
from tillstar.plans.facts import FactLoadResult, PaymentBatch
from tillstar.plans.quarantine import find_incomplete_rows, malformed_table
from tillstar.schema import FACT_PAYMENTS, MERCHANTS, PAYMENTS
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import Release, TableReader


class DeliveryValidationError(ValueError):
    """Raised when a delivery fails validation. The facts and the watermark are unchanged."""


class DateLoss(NamedTuple):
    """Number of facts a reload would lose on one date, and whether it exceeds the threshold."""

    payment_date: date
    stored_facts: int
    lost_facts: int
    blocking: bool


def compute_date_losses(
    release: Release, batch: PaymentBatch, max_lost: float
) -> list[DateLoss]:
    """Count stored facts whose id is not in the batch, per batch date. Moved facts don't count."""
    existing = release.read(FACT_PAYMENTS, batch.days).select(
        "payment_id", "payment_date"
    )
    incoming = batch.payments.selectExpr("payment_id", "true AS stays")
    by_date = join_unique(existing, incoming, ["payment_id"]).groupBy("payment_date")
    counts = dict(
        by_date.agg(F.array(F.count("*"), F.count_if(F.isnull("stays")))).collect()
    )
    date_counts = ((day, *counts.get(day, (0, 0))) for day in sorted(batch.days))
    return [
        DateLoss(day, total, lost, lost > max_lost * total)
        for day, total, lost in date_counts
    ]


def validate_delivery(tables: TableReader) -> None:
    """Reject a landed delivery that has malformed or incomplete rows, or duplicate payment ids."""
    violations = {
        "repeated payment ids": find_duplicate_keys(
            tables.read(PAYMENTS), PAYMENTS.unique
        )
    }
    for mirror in (MERCHANTS, PAYMENTS):
        violations[f"malformed {mirror.name}"] = tables.read(malformed_table(mirror))
        violations[f"incomplete {mirror.name}"] = find_incomplete_rows(
            tables.read(mirror), mirror
        )
    counts = run_concurrently(tables.spark, *(df.count for df in violations.values()))
    if errors := [
        f"{check}: {count}" for check, count in zip(violations, counts) if count
    ]:
        raise DeliveryValidationError(", ".join(errors))


def validate_date_shrinkage(result: FactLoadResult, max_shrink: float) -> None:
    """Reject a load that reduces any date's fact count by more than the fraction ``max_shrink``.

    This catches deliveries that contain only a date's late-arriving rows instead of all its rows.
    """
    errors = [
        f"{day} would go from {result.deleted[day]} facts to {inserted}"
        for day, inserted in sorted(result.inserted.items())
        if inserted < (1 - max_shrink) * result.deleted.get(day, 0)
    ]
    if errors:
        raise DeliveryValidationError(", ".join(errors))
