"""Build the star schema from a historical extract, in one full load or in catch-up loads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, datetime
from functools import partial

from pyspark.sql import functions as F

from tillstar.functions.dates import day
from tillstar.operators.history import build_versions, deduplicate_daily_records
from tillstar.plans.dimensions import assign_version_keys
from tillstar.plans.facts import load_facts, build_full_batch
from tillstar.plans.nightly import LoadReport, load_extract
from tillstar.plans.quarantine import quarantine_incomplete
from tillstar.plans.setup import create_tables
from tillstar.plans.watermark import advance_watermark
from tillstar.schema import DIM_MERCHANT, MERCHANT_SCD2, MERCHANTS, PAYMENTS
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import Draft, TableReader, Warehouse


def build_history(draft: Draft, run_time: datetime) -> int:
    """Build the merchant dimension from all mirrored records, with surrogate keys starting at 1.

    Returns the number of versions. The dimension must be empty, because reassigning existing keys
    would break the facts' merchant references.
    """
    existing = draft.read(DIM_MERCHANT)
    if not existing.isEmpty():
        raise ValueError(
            "the merchant dimension has rows already; merge the records instead"
        )
    versions = build_versions(
        deduplicate_daily_records(draft.read(MERCHANTS), MERCHANT_SCD2), MERCHANT_SCD2
    )
    keyed = assign_version_keys(versions, existing, run_time)
    draft.replace(DIM_MERCHANT, keyed.rows)
    return len(keyed.numbers)


def build_star_schema(draft: Draft, run_time: datetime) -> int:
    """Load all mirrored payments, even those with no ingestion date, into an empty star schema.

    Returns the number of non-placeholder merchant versions. Placeholders get the subsequent keys.
    """
    _, version_count = run_concurrently(
        draft.spark,
        partial(quarantine_incomplete, draft, PAYMENTS, MERCHANTS),
        partial(build_history, draft, run_time),
    )
    batch = build_full_batch(draft, open_ended=True)
    load_facts(draft, batch, batch.days, run_time)
    if batch.last_ingested:
        advance_watermark(draft, batch.last_ingested, run_time)
    return version_count


def run_catch_up_loads(
    warehouse: Warehouse,
    backlog: TableReader,
    cutoffs: Iterable[date],
    run_time: datetime,
) -> Iterator[LoadReport]:
    """Run one complete load per cutoff, using the backlog rows ingested on or before that date.

    Each report is yielded once its load is published. Runs share no state outside the warehouse.
    """
    create_tables(warehouse, run_time)
    for cutoff in cutoffs:
        is_ingested = F.col("ingestion_date") <= day(cutoff)
        with warehouse.transaction() as draft:
            writes = (
                partial(draft.replace, mirror, backlog.read(mirror).filter(is_ingested))
                for mirror in (MERCHANTS, PAYMENTS)
            )
            run_concurrently(warehouse.spark, *writes)
        yield load_extract(warehouse, run_time)
