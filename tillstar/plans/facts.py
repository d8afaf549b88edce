"""Load the fact table by rebuilding whole payment date partitions from the mirror.

This handles late-arriving rows, corrections and deletions, provided that a delivery contains every
row for each date it affects. For partial deliveries, see ``upsert``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import days_between, in_dates
from tillstar.operators.joins import in_id_blocks, join_unique, filter_by_ids
from tillstar.operators.keys import with_lookup_keys, with_merchant_key
from tillstar.operators.latest import get_latest_payments
from tillstar.operators.sizes import fits_broadcast, coalesce_if_tiny, is_tiny
from tillstar.operators.validity import join_periods
from tillstar.plans.dimensions import LookupLoadResult, add_placeholders, extend_lookups
from tillstar.plans.quarantine import quarantine_incomplete
from tillstar.schema import AMENDMENTS, FACT_PAYMENTS, MERCHANT_SCD2, PAYMENTS
from tillstar.session import run_concurrently
from tillstar.sources.layout import with_defaults
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Draft, TableReader


class PaymentDateStats(NamedTuple):
    """Row count and latest ingestion date for one payment date."""

    payment_date: date
    rows: int
    last_ingested: date | None


@dataclass(frozen=True)
class PaymentBatch:
    """Stored or staged payments with per-date statistics.

    A batch that is ready to load has one row per id and a ``merchant_fk`` resolved from the stored
    merchant history. The key is null where the history has a gap.
    """

    payments: DataFrame
    days: Mapping[date, PaymentDateStats]

    @classmethod
    def of(cls, payments: DataFrame) -> PaymentBatch:
        dates = payments.select("payment_date", "ingestion_date").filter(
            "payment_date IS NOT NULL"
        )
        by_date = coalesce_if_tiny(dates).groupBy("payment_date")
        stats = by_date.agg(F.count("*"), F.max("ingestion_date"))
        # Safe to collect: there is only one row per date.
        return cls(
            payments,
            {row.payment_date: PaymentDateStats(*row) for row in stats.collect()},
        )

    def only(self, is_wanted: Callable[[PaymentDateStats], bool]) -> PaymentBatch:
        selected = {day: stats for day, stats in self.days.items() if is_wanted(stats)}
        return PaymentBatch(
            self.payments.filter(in_dates("payment_date", selected)), selected
        )

    @property
    def rows(self) -> int:
        return sum(stats.rows for stats in self.days.values())

    @property
    def last_ingested(self) -> date | None:
        return max(
            filter(None, (stats.last_ingested for stats in self.days.values())),
            default=None,
        )


@dataclass(frozen=True)
class FactLoadResult:
    """Result of a fact load. ``deleted`` and ``inserted`` are row counts by payment date."""

    names: LookupLoadResult = LookupLoadResult()
    placeholder_keys: range = range(0)
    deleted: Mapping[date, int] = field(default_factory=dict)
    inserted: Mapping[date, int] = field(default_factory=dict)


def read_mirror_with_upserts(tables: TableReader) -> DataFrame:
    """Read the payments mirror with amendments from later partial deliveries applied.

    This preserves upserted facts when a date is rebuilt. Amendments get a null ingestion date,
    because they must not mark a date as changed or advance the watermark.
    """
    if not tables.has(AMENDMENTS):
        return tables.read(PAYMENTS)
    amendments = tables.read(AMENDMENTS).drop("ingestion_date")
    join_keys = ["payment_id"]
    unamended = join_unique(
        tables.read(PAYMENTS), amendments.select(join_keys), join_keys, "anti"
    )
    return unamended.unionByName(amendments, allowMissingColumns=True)


def intake_on(
    tables: TableReader,
    is_wanted: Callable[[PaymentDateStats], bool],
    open_ended: bool = False,
) -> PaymentBatch:
    """Stage the latest mirror record of each payment for loading, if its date passes ``is_wanted``.

    A date must pass the predicate both before and after cleaning and deduplication, so incomplete
    or superseded rows cannot trigger a load. For ``open_ended``, see ``with_merchant_key``.
    """
    mirror = PaymentBatch.of(read_mirror_with_upserts(tables).drop("customer_id"))
    selected = mirror.only(is_wanted)
    source = mirror.payments
    # Prune before the shuffle: rows on other dates matter only if they supersede a selected row.
    if 0 < selected.rows < mirror.rows / 2 and not fits_broadcast(source):
        source = in_id_blocks(source, selected.payments, "payment_id")
    latest = get_latest_payments(source).filter(in_dates("payment_date", selected.days))
    keyed = with_merchant_key(
        latest,
        tables,
        days=selected.days,
        keys_like=selected.payments,
        open_ended=open_ended,
    )
    return (
        PaymentBatch.of(stage(keyed)).only(is_wanted)
        if selected.days
        else PaymentBatch(keyed, {})
    )


def build_full_batch(tables: TableReader, open_ended: bool = False) -> PaymentBatch:
    """Build a batch with the latest record of every payment in the mirror."""
    return intake_on(tables, lambda _: True, open_ended)


def changed_intake(
    tables: TableReader, watermark: date, open_ended: bool = False
) -> PaymentBatch:
    """Build a batch of all payments on dates that have a payment ingested after the watermark."""
    return intake_on(
        tables, lambda stats: (stats.last_ingested or watermark) > watermark, open_ended
    )


def backfill(
    draft: Draft, start_date: date, end_date: date, run_time: datetime
) -> FactLoadResult:
    """Rebuild the partitions from ``start_date`` to ``end_date``, ignoring the watermark.

    Dates in the range that have no rows in the mirror are emptied.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range ends on {end_date}, before it begins on {start_date}"
        )
    _, batch = run_concurrently(
        draft.spark,
        partial(quarantine_incomplete, draft, PAYMENTS),
        partial(
            intake_on, draft, lambda stats: start_date <= stats.payment_date <= end_date
        ),
    )
    return load_facts(draft, batch, days_between(start_date, end_date), run_time)


def load_facts(
    draft: Draft, intake: PaymentBatch, cleared: Collection[date], run_time: datetime
) -> FactLoadResult:
    """Load a batch, replacing all facts that share its payment ids or fall on a ``cleared`` date.

    Missing lookup values and placeholder merchants are added to the dimensions first.
    """
    if not intake.days and not cleared:
        return FactLoadResult()
    (keyed, placeholder_keys), lookup_result, (superseded, deleted) = run_concurrently(
        draft.spark,
        partial(cover_gaps, draft, intake.payments, run_time),
        partial(extend_lookups, draft, intake.payments, run_time),
        partial(find_replaced, draft, intake.payments, cleared),
    )
    facts = build_fact_rows(keyed, draft, run_time)
    rewrite_fact_partitions(
        draft, facts, superseded, cleared, losing=deleted, gaining=intake.days
    )
    inserted = {day: stats.rows for day, stats in intake.days.items()}
    return FactLoadResult(lookup_result, placeholder_keys, deleted, inserted)


def cover_gaps(
    draft: Draft, payments: DataFrame, run_time: datetime
) -> tuple[DataFrame, range]:
    """Create and assign placeholder merchants for staged payments with a null ``merchant_fk``.

    Returns all payments and the placeholder keys. Only the unmatched payments are joined.
    """
    unmatched = payments.filter("merchant_fk IS NULL").drop("merchant_fk")
    if not is_tiny(payments):
        unmatched = stage(unmatched)
    placeholders = add_placeholders(draft, unmatched, run_time)
    if not placeholders.numbers:
        return payments, placeholders.numbers
    periods = placeholders.rows.selectExpr(
        "merchant_id", "from_date", "to_date", "merchant_pk AS merchant_fk"
    )
    inferred = join_periods(unmatched, periods, MERCHANT_SCD2, "payment_date")
    return (
        payments.filter("merchant_fk IS NOT NULL").unionByName(inferred),
        placeholders.numbers,
    )


def build_fact_rows(
    payments: DataFrame, tables: TableReader, run_time: datetime
) -> DataFrame:
    """Build fact rows from payments that already have a ``merchant_fk``.

    A fact's ``ingestion_date`` is the warehouse load date, not the source's ingestion date.
    """
    resolved = with_lookup_keys(payments.drop("ingestion_date"), tables)
    return with_defaults(resolved, FACT_PAYMENTS, run_time).select(
        *FACT_PAYMENTS.columns
    )


def find_replaced(
    tables: TableReader, payments: DataFrame, cleared: Collection[date]
) -> tuple[DataFrame, dict[date, int]]:
    """Return the superseded facts outside the ``cleared`` dates, and total deletions per date.

    A correction can move a payment to another date, so all partitions are searched for its old row.
    That scan reads only the id column, and only within the incoming id ranges.
    """
    existing = tables.read(FACT_PAYMENTS).select("payment_id", "payment_date")
    is_cleared = in_dates("payment_date", cleared)
    matched = filter_by_ids(existing.filter(~is_cleared), payments, "payment_id")
    superseded = stage(matched.groupBy("payment_id", "payment_date").count())
    to_delete = (
        existing.filter(is_cleared)
        .withColumn("count", F.lit(1))
        .unionByName(superseded)
    )
    return superseded.drop("count"), dict(
        to_delete.groupBy("payment_date").sum("count").collect()
    )


def rewrite_fact_partitions(
    draft: Draft,
    facts: DataFrame,
    superseded: DataFrame,
    cleared: Collection[date],
    losing: Collection[date],
    gaining: Collection[date],
) -> None:
    """Write the new ``facts`` to the ``gaining`` partitions and rewrite the ``losing`` partitions.

    Partitions not in ``cleared`` keep their existing facts, except those in ``superseded``, which
    must contain distinct pairs of ``payment_id`` and ``payment_date``.
    """
    if merge_dates := set(losing) - set(cleared):
        existing = draft.read(FACT_PAYMENTS, merge_dates)
        facts = facts.unionByName(
            join_unique(existing, superseded, superseded.columns, "anti")
        )
    append_dates = set(gaining) - set(losing) - set(cleared)
    draft.replace_days(
        FACT_PAYMENTS, facts, {*losing, *gaining} - append_dates, append_dates
    )
