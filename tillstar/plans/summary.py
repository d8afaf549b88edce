"""Incrementally maintain a daily summary of the fact table, regardless of which job changed it.

Loads, upserts, backfills and repairs all write new files to the partitions they modify. Tracking
the last summarised manifest is therefore enough to pick up deleted and moved payments too.
"""

from __future__ import annotations

import json

from tillstar.reports.star import with_lookup_flag, aggregate_kpis_by_version
from tillstar.schema import (
    DERIVED,
    FACT_PAYMENTS,
    KPI_FIELDS,
    REJECTED,
    STATUS_LOOKUP,
    Field,
    Table,
)
from tillstar.sources.warehouse import TableManifest, Draft

FACT_SUMMARY = Table(
    "fact_summary",
    DERIVED,
    (Field("merchant_fk", "bigint"), Field("payment_date", "date"), *KPI_FIELDS),
    day_column="payment_date",
)
SUMMARISED_FACTS = "summarised_facts"


def refresh_fact_summary(draft: Draft) -> None:
    """Aggregate facts by merchant version and date. Later runs refresh only changed partitions."""
    manifest = draft.contents_of(FACT_PAYMENTS)
    checkpoint = draft.marks.get(SUMMARISED_FACTS)
    days = (
        manifest.days_changed_since(TableManifest.from_json(json.loads(checkpoint)))
        if checkpoint
        else None
    )
    flagged = with_lookup_flag(
        draft.read(FACT_PAYMENTS, days), draft, STATUS_LOOKUP, REJECTED, "rejected"
    )
    summary = aggregate_kpis_by_version(flagged, "payment_date")
    if days is None:
        draft.replace(FACT_SUMMARY, summary)
    else:
        draft.replace_days(FACT_SUMMARY, summary, days)
    draft.marks[SUMMARISED_FACTS] = json.dumps(manifest.to_json(), sort_keys=True)
