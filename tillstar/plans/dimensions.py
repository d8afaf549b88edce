"""Dimension load: both lookups, merchant history, and placeholders for late-arriving merchants."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import moment
from tillstar.operators.history import (
    deduplicate_daily_records,
    expire_versions,
    build_new_versions,
)
from tillstar.operators.keys import get_all_lookup_names, assign_surrogate_keys
from tillstar.operators.ordering import NumberedRows, number_rows
from tillstar.operators.sizes import coalesce_if_tiny
from tillstar.operators.validity import build_placeholders
from tillstar.plans.watermark import read_new_payments
from tillstar.schema import (
    DIM_MERCHANT,
    LOOKUPS,
    MERCHANT_SCD2,
    MERCHANTS,
    LookupDimension,
)
from tillstar.session import map_concurrently, run_concurrently
from tillstar.sources.layout import with_defaults
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Draft

# New merchant versions are numbered in this order, so that surrogate keys are deterministic.
VERSION_ORDER = (MERCHANT_SCD2.key, "from_date")


class LookupLoadResult(NamedTuple):
    methods: int = 0
    statuses: int = 0


class DimensionLoadResult(NamedTuple):
    names: LookupLoadResult = LookupLoadResult()
    versions_added: int = 0


def append_lookup_names(
    draft: Draft,
    lookups: Sequence[LookupDimension],
    payments: DataFrame,
    run_time: datetime,
) -> list[int]:
    """Append missing names to each lookup table and return the count added to each.

    Payments are scanned once for all lookups, and lookups with no new names are skipped.
    """
    names = stage(get_all_lookup_names(payments, draft, lookups))
    stats_expr = F.array(F.count_if(F.isnull("key")), F.zeroifnull(F.max("key")))
    stats_by_lookup = dict(
        coalesce_if_tiny(names).groupBy("lookup").agg(stats_expr).collect()
    )

    def append_new_names(lookup: LookupDimension) -> int:
        new_count, max_key = stats_by_lookup.get(lookup.source, (0, 0))
        if new_count:
            new_names = names.filter(
                F.isnull("key") & (F.col("lookup") == lookup.source)
            )
            labels = new_names.select(F.col("name").alias(lookup.label))
            added = number_rows(labels, [lookup.label], lookup.key, max_key, new_count)
            draft.append(lookup.table, added.rows, run_time, may_be_empty=False)
        return new_count

    return map_concurrently(draft.spark, lookups, append_new_names)


def extend_lookups(
    draft: Draft, payments: DataFrame, run_time: datetime
) -> LookupLoadResult:
    """Insert new payment methods and statuses into the lookups. Existing rows never change."""
    return LookupLoadResult(*append_lookup_names(draft, LOOKUPS, payments, run_time))


def load_lookups(draft: Draft, run_time: datetime) -> LookupLoadResult:
    """Extend both lookups from the mirrored payments that are newer than the watermark."""
    return extend_lookups(draft, read_new_payments(draft), run_time)


def assign_version_keys(
    versions: DataFrame, existing: DataFrame, run_time: datetime
) -> NumberedRows:
    """Assign the next surrogate keys to new merchant versions and fill in column defaults."""
    keyed = assign_surrogate_keys(
        versions, existing, MERCHANT_SCD2.surrogate, VERSION_ORDER
    )
    return keyed._replace(rows=with_defaults(keyed.rows, DIM_MERCHANT, run_time))


def set_modified_timestamp(
    versions: DataFrame, is_changed: Column, run_time: datetime
) -> DataFrame:
    modified_at = F.when(is_changed, moment(run_time)).otherwise(F.col("data_modified"))
    return versions.withColumn("data_modified", modified_at)


def merge_merchants(draft: Draft, run_time: datetime) -> int:
    """Insert an SCD2 version for each change in the merchants mirror and expire superseded ones.

    Returns the number of versions inserted. Merchants missing from the mirror are left unchanged.
    """
    existing = draft.read(DIM_MERCHANT)
    daily_records = deduplicate_daily_records(draft.read(MERCHANTS), MERCHANT_SCD2)
    added = assign_version_keys(
        build_new_versions(existing, daily_records, MERCHANT_SCD2), existing, run_time
    )
    if added.numbers:
        with_expiry = expire_versions(existing, added.rows, MERCHANT_SCD2)
        updated = set_modified_timestamp(with_expiry, F.col("expired"), run_time).drop(
            "expired"
        )
        draft.replace(DIM_MERCHANT, updated.unionByName(added.rows))
    return len(added.numbers)


def add_placeholders(
    draft: Draft, payments: DataFrame, run_time: datetime
) -> NumberedRows:
    """Append placeholders for payments with no valid merchant version, so that none is dropped."""
    existing = draft.read(DIM_MERCHANT)
    placeholders = build_placeholders(payments, existing, MERCHANT_SCD2, "payment_date")
    added = assign_surrogate_keys(
        placeholders, existing, MERCHANT_SCD2.surrogate, VERSION_ORDER
    )
    if added.numbers:
        draft.append(DIM_MERCHANT, added.rows, run_time, may_be_empty=False)
    return added


def load_dimensions(draft: Draft, run_time: datetime) -> DimensionLoadResult:
    """Update all three dimensions from the mirror, even if there are no new payments."""
    steps = (partial(step, draft, run_time) for step in (load_lookups, merge_merchants))
    return DimensionLoadResult(*run_concurrently(draft.spark, *steps))
