"""End-to-end nightly load: land, quarantine, load dimensions and facts, advance the watermark."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, datetime
from enum import Enum
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillstar.operators.sizes import coalesce_if_tiny
from tillstar.plans.dimensions import DimensionLoadResult, load_dimensions
from tillstar.plans.facts import (
    FactLoadResult,
    PaymentBatch,
    changed_intake,
    load_facts,
)
from tillstar.plans.guards import (
    DateLoss,
    compute_date_losses,
    validate_delivery,
    validate_date_shrinkage,
)
from tillstar.plans.landing import land
from tillstar.plans.quarantine import incomplete_table, quarantine_incomplete
from tillstar.plans.setup import create_namespaces, create_tables
from tillstar.plans.watermark import advance_watermark, read_watermark
from tillstar.schema import DIM_MERCHANT, MERCHANTS, PAYMENTS
from tillstar.session import run_concurrently
from tillstar.sources.scratch import staging_scope
from tillstar.sources.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

# Metadata keys saved with the dimensions: digests of the last merged and the initial extract.
MERGED_EXTRACT = "merged_extract"
FIRST_EXTRACT = "first_extract"


class Step(Enum):
    """Load steps reported to the ``on_step`` hook, which can abort the load by raising."""

    DIMENSIONS_WRITTEN = "dimensions written"
    FACTS_WRITTEN = "facts written"
    ALL_WRITTEN = "all written, about to publish"


class LoadStopped(Exception):
    """Raised when a load is stopped intentionally."""


def log_step(step: Step) -> None:
    log.info("%s", step.value)


def stop_at(last_step: Step) -> Callable[[Step], None]:
    """Return an ``on_step`` hook for trial runs. Stopping at ``ALL_WRITTEN`` rolls back facts."""

    def on_step(step: Step) -> None:
        log_step(step)
        if step is last_step:
            raise LoadStopped(step.value)

    return on_step


@dataclass(frozen=True)
class LoadReport:
    """Write metrics for a single run."""

    rows_quarantined: int
    methods_added: int
    statuses_added: int
    versions_added: int
    placeholder_keys: range
    reloaded_dates: list[date]
    facts_deleted: int
    facts_inserted: int
    watermark_before: date
    watermark_after: date

    def summary(self) -> dict[str, int | date]:
        """Return the report with collections replaced by counts, for logs and tables."""
        fields = asdict(self)
        fields["placeholders_added"] = len(fields.pop("placeholder_keys"))
        fields["dates_reloaded"] = len(fields.pop("reloaded_dates"))
        return fields


class GuardedLoadResult(NamedTuple):
    losses: list[DateLoss]
    published: bool


def run_nightly(
    spark: SparkSession,
    merchants_path: str,
    payments_path: str,
    location: str,
    run_time: datetime,
    *,
    multiline: bool = False,
    strict: bool = False,
    max_shrink: float = 1.0,
    all_or_nothing: bool = False,
    by_name: bool = True,
) -> LoadReport:
    """Load a delivery of CSV files into the warehouse at ``location``, creating it if needed.

    Invalid rows are quarantined. With ``strict``, any invalid row rejects the whole delivery.
    With ``multiline``, quoted fields may contain line breaks, but each file is read by one task.
    Disable ``by_name`` for a trial run on a copy, so that the catalog entries stay unchanged.
    See ``load_extract`` for the other options.
    """
    warehouse = Warehouse(spark, location)
    create_tables(warehouse, run_time)
    if by_name:
        create_namespaces(warehouse)
    with staging_scope(spark), warehouse.transaction() as draft:
        run_concurrently(
            spark,
            partial(land, draft, MERCHANTS, merchants_path, multiline),
            partial(land, draft, PAYMENTS, payments_path, multiline),
        )
        if strict:
            validate_delivery(draft)
    return load_extract(
        warehouse, run_time, max_shrink=max_shrink, all_or_nothing=all_or_nothing
    )


def load_extract(
    warehouse: Warehouse,
    run_time: datetime,
    *,
    max_shrink: float = 1.0,
    all_or_nothing: bool = False,
    on_step: Callable[[Step], None] = log_step,
) -> LoadReport:
    """Load the mirror tables into the star schema. Safe to rerun after a failure at any point.

    Facts, their placeholders and the watermark are published atomically. Unless ``all_or_nothing``
    is set, the dimensions are published first, so that a restart need not merge them again.
    The load is rejected if a reloaded date would shrink by more than the fraction ``max_shrink``.
    The initial load of the merchant history treats each merchant's latest version as open-ended,
    so it also matches payments dated after the stored end date of open versions.
    """
    with staging_scope(warehouse.spark), warehouse.transaction() as draft:
        dim_result = _load_dimensions_once(draft, run_time)
        if not all_or_nothing:
            draft.publish()
        on_step(Step.DIMENSIONS_WRITTEN)
        watermark = read_watermark(draft)
        is_initial_load = draft.marks.get(FIRST_EXTRACT) == draft.marks[MERGED_EXTRACT]
        batch = changed_intake(draft, watermark, open_ended=is_initial_load)
        fact_result = _reload_dates(draft, batch, run_time, on_step)
        validate_date_shrinkage(fact_result, max_shrink)
        return _build_load_report(draft, watermark, batch, dim_result, fact_result)


def load_facts_only(warehouse: Warehouse, run_time: datetime) -> LoadReport:
    """Load the mirrored payments against the existing merchant history."""
    with staging_scope(warehouse.spark), warehouse.transaction() as draft:
        watermark = read_watermark(draft)
        batch = _prepare_validated_batch(draft, watermark)
        fact_result = _reload_dates(draft, batch, run_time, log_step)
        return _build_load_report(
            draft, watermark, batch, DimensionLoadResult(), fact_result
        )


def load_facts_guarded(
    warehouse: Warehouse, run_time: datetime, max_lost: float = 0.5, force: bool = False
) -> GuardedLoadResult:
    """Like ``load_facts_only``, but skip the load if any date's loss ratio exceeds ``max_lost``.

    The check runs before loading, so a blocked load changes only the quarantine. ``force`` loads
    regardless of the result. The losses for every date to reload are always returned.
    """
    with staging_scope(warehouse.spark), warehouse.transaction() as draft:
        batch = _prepare_validated_batch(draft, read_watermark(draft))
        losses = compute_date_losses(draft, batch, max_lost)
        should_load = force or not any(loss.blocking for loss in losses)
        if should_load:
            _reload_dates(draft, batch, run_time, log_step)
        return GuardedLoadResult(losses, should_load)


def _prepare_validated_batch(draft: Draft, watermark: date) -> PaymentBatch:
    _, batch = run_concurrently(
        draft.spark,
        partial(quarantine_incomplete, draft, PAYMENTS),
        partial(changed_intake, draft, watermark),
    )
    return batch


def _reload_dates(
    draft: Draft,
    batch: PaymentBatch,
    run_time: datetime,
    on_step: Callable[[Step], None],
) -> FactLoadResult:
    fact_result = load_facts(draft, batch, batch.days, run_time)
    on_step(Step.FACTS_WRITTEN)
    if batch.last_ingested:
        advance_watermark(draft, batch.last_ingested, run_time)
    on_step(Step.ALL_WRITTEN)
    return fact_result


def _build_load_report(
    draft: Draft,
    watermark: date,
    batch: PaymentBatch,
    dim_result: DimensionLoadResult,
    fact_result: FactLoadResult,
) -> LoadReport:
    return LoadReport(
        rows_quarantined=coalesce_if_tiny(
            draft.read(incomplete_table(PAYMENTS))
        ).count(),
        methods_added=dim_result.names.methods + fact_result.names.methods,
        statuses_added=dim_result.names.statuses + fact_result.names.statuses,
        versions_added=dim_result.versions_added,
        placeholder_keys=fact_result.placeholder_keys,
        reloaded_dates=sorted(fact_result.inserted),
        facts_deleted=sum(fact_result.deleted.values()),
        facts_inserted=sum(fact_result.inserted.values()),
        watermark_before=watermark,
        watermark_after=batch.last_ingested or watermark,
    )


def _load_dimensions_once(draft: Draft, run_time: datetime) -> DimensionLoadResult:
    extract_digest = _compute_extract_digest(draft)
    if draft.marks.get(MERGED_EXTRACT) == extract_digest:
        return DimensionLoadResult()
    draft.marks[MERGED_EXTRACT] = extract_digest
    if not draft.contents_of(DIM_MERCHANT).folders:
        draft.marks[FIRST_EXTRACT] = extract_digest
    _, dim_result = run_concurrently(
        draft.spark,
        partial(quarantine_incomplete, draft, PAYMENTS, MERCHANTS),
        partial(load_dimensions, draft, run_time),
    )
    return dim_result


def _compute_extract_digest(release: Release) -> str:
    folders = [
        *release.contents_of(MERCHANTS).folders,
        *release.contents_of(PAYMENTS).folders,
    ]
    return sha256("\n".join(folders).encode()).hexdigest()
