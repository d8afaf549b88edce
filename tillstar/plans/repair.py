"""Repair jobs for previously loaded data. Each is idempotent and keeps rewrites to a minimum."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import distinct_days, in_dates
from tillstar.functions.records import is_placeholder
from tillstar.operators.constraints import find_duplicate_keys
from tillstar.operators.history import deduplicate_daily_records
from tillstar.operators.joins import join_unique, filter_by_ids
from tillstar.operators.keys import (
    get_merchant_id_mapping,
    flag_orphaned_facts,
    with_lookup_keys,
    with_merchant_key,
)
from tillstar.operators.latest import get_latest_payments
from tillstar.operators.ordering import rank_within
from tillstar.operators.validity import flatten_timeline, join_as_of
from tillstar.plans.dimensions import set_modified_timestamp
from tillstar.plans.quarantine import REASON
from tillstar.schema import (
    DERIVED,
    DIM_MERCHANT,
    FACT_PAYMENTS,
    FOREIGN_KEYS,
    MERCHANT_SCD2,
    MERCHANT_DETAILS,
    MERCHANT_ID,
    MERCHANTS,
    PAYMENTS,
    QUARANTINE,
    VALIDITY_FIELDS,
    Field,
    Table,
)
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Draft

REMOVED_FACTS = Table("removed_facts", QUARANTINE, FACT_PAYMENTS.fields)
ORPHANED_FACTS = Table("orphaned_facts", QUARANTINE, (*FACT_PAYMENTS.fields, REASON))
MERCHANT_TIMELINE = Table(
    "merchant_timeline",
    DERIVED,
    (MERCHANT_ID, *VALIDITY_FIELDS, *MERCHANT_DETAILS, Field("source_pk", "bigint")),
)

# Keep the most recently loaded fact for each payment id; the other columns are tie-breakers.
DEDUP_PRECEDENCE = (
    "sys_loading_date",
    "payment_date",
    "merchant_fk",
    "payment_method_fk",
    "payment_status_fk",
    "payment_amount",
    "ingestion_date",
)


def deduplicate_facts(draft: Draft) -> DataFrame:
    """Keep one fact per payment id. Quarantine and return the removed duplicates.

    Only the id column is shuffled for the whole table. Full rows are ranked only for duplicate
    ids, and only partitions with removed rows are rewritten.
    """
    facts = draft.read(FACT_PAYMENTS)
    key_cols = ["payment_id"]
    duplicate_ids = stage(find_duplicate_keys(facts, key_cols))
    duplicates = stage(join_unique(facts, duplicate_ids, key_cols, "semi"))
    sort_order = [F.desc(name) for name in DEDUP_PRECEDENCE]
    ranked = stage(rank_within(duplicates, key_cols, sort_order, "rank"))
    removed = ranked.filter("rank > 1").drop("rank")
    if days := distinct_days(removed, "payment_date"):
        is_affected = in_dates("payment_date", days)
        unique_facts = join_unique(
            facts.filter(is_affected), duplicate_ids, key_cols, "anti"
        )
        deduplicated = ranked.filter("rank = 1").filter(is_affected).drop("rank")
        draft.append(REMOVED_FACTS, removed)
        draft.replace_days(FACT_PAYMENTS, unique_facts.unionByName(deduplicated), days)
    return removed


def rekey_facts(draft: Draft) -> DataFrame:
    """Update facts to reference the merchant version that was valid on the payment date.

    Returns the mismatched facts with ``old_merchant_fk`` and ``new_merchant_fk``.
    If no version covers the date, the new key is null and the fact keeps its existing key.
    """
    facts = draft.read(FACT_PAYMENTS)
    join_keys = ["merchant_fk", "payment_date"]
    references = stage(
        facts.select(join_keys)
        .distinct()
        .join(get_merchant_id_mapping(draft), "merchant_fk")
    )
    versions = draft.read(DIM_MERCHANT)
    fact_days = distinct_days(references, "payment_date")
    resolved = join_as_of(
        references, versions, MERCHANT_SCD2, "payment_date", days=fact_days
    )
    stale_keys = stage(resolved.filter("NOT version <=> merchant_fk").drop("matches"))
    stale_facts = join_unique(
        facts.select("payment_id", *join_keys), stale_keys, join_keys, "inner"
    )
    key_updates = stale_keys.select(*join_keys, "version").dropna()
    days = distinct_days(key_updates, "payment_date")
    affected = facts.filter(in_dates("payment_date", days))
    joined = join_unique(affected, key_updates, join_keys)
    rekeyed = joined.withColumn("merchant_fk", F.coalesce("version", "merchant_fk"))
    draft.replace_days(FACT_PAYMENTS, rekeyed, days)
    return stale_facts.selectExpr(
        "payment_id",
        "payment_date",
        "merchant_id",
        "merchant_fk AS old_merchant_fk",
        "version AS new_merchant_fk",
    )


def repair_orphans(draft: Draft) -> DataFrame:
    """Re-resolve dangling foreign keys from the latest mirror record of each payment.

    Returns the orphaned facts after the repair. If any of a fact's dangling keys cannot be
    resolved, it keeps its old keys and is quarantined with a ``reason``. Dimensions are not
    modified, and only partitions that contain orphans are rewritten.
    """
    join_keys = ["payment_id"]
    orphans = stage(
        flag_orphaned_facts(draft.read(FACT_PAYMENTS), draft).filter("is_orphan")
    )
    days = distinct_days(orphans, "payment_date")
    source = filter_by_ids(
        draft.read(PAYMENTS), stage(orphans.select(join_keys).distinct()), "payment_id"
    )
    latest = stage(
        get_latest_payments(source).select(
            *join_keys, "merchant_id", "payment_method", "status"
        )
    )
    unkeyed = orphans.withColumn("old", F.struct(*FOREIGN_KEYS)).drop(*FOREIGN_KEYS)
    enriched = stage(join_unique(unkeyed, latest, join_keys))
    resolved = with_lookup_keys(with_merchant_key(enriched, draft, days=days), draft)
    reason = F.coalesce(
        F.when(F.isnull("merchant_id"), "not in the extract"),
        *(
            F.when(F.col(f"dangling.{fk}") & F.isnull(fk), f"no match for {fk}")
            for fk in FOREIGN_KEYS
        ),
    )
    fk_exprs = {
        fk: F.expr(f"if(dangling.{fk} AND reason IS NULL, {fk}, old.{fk})")
        for fk in FOREIGN_KEYS
    }
    rekeyed = resolved.withColumn("reason", reason).withColumns(fk_exprs)
    result = stage(rekeyed.select(ORPHANED_FACTS.columns))
    valid_facts = flag_orphaned_facts(draft.read(FACT_PAYMENTS, days), draft).filter(
        "NOT is_orphan"
    )
    repaired = result.filter("reason IS NULL").drop("reason")
    draft.append(ORPHANED_FACTS, result.filter("reason IS NOT NULL"))
    draft.replace_days(
        FACT_PAYMENTS, valid_facts.select(repaired.columns).union(repaired), days
    )
    return result


def recluster_facts(
    draft: Draft,
    distribute_by: Sequence[str] = FACT_PAYMENTS.distribute_by,
    sort_by: Sequence[str] = FACT_PAYMENTS.sort_by,
) -> None:
    """Rewrite all facts so that each file contains one date and one range of ``distribute_by``."""
    layout = replace(
        FACT_PAYMENTS, distribute_by=tuple(distribute_by), sort_by=tuple(sort_by)
    )
    draft.replace(layout, draft.read(FACT_PAYMENTS))


def fill_placeholders(draft: Draft, run_time: datetime) -> DataFrame:
    """Backfill placeholders with real merchant attributes, keeping their keys and validity dates.

    Uses the first mirror record on or after ``from_date``, falling back to the latest earlier one.
    Returns each placeholder's key with the ``record_date`` used, or null if no record was found.
    """
    versions = draft.read(DIM_MERCHANT)
    join_keys = ["merchant_id", "from_date"]
    placeholders = versions.filter(is_placeholder(MERCHANT_SCD2))
    records = deduplicate_daily_records(draft.read(MERCHANTS), MERCHANT_SCD2)
    nearest = stage(
        _find_nearest_records(placeholders.select(*join_keys).distinct(), records)
    )
    joined = join_unique(placeholders, nearest, join_keys)
    has_record = F.isnotnull("record")
    attributes = {
        name: F.when(has_record, F.col(f"record.{name}")).otherwise(F.col(name))
        for name in MERCHANT_SCD2.attributes
    }
    filled = set_modified_timestamp(
        joined.withColumns(attributes), has_record, run_time
    ).drop("record")
    draft.replace(
        DIM_MERCHANT,
        versions.filter(~is_placeholder(MERCHANT_SCD2)).unionByName(filled),
    )
    return joined.select("merchant_pk", "record.record_date")


def write_timeline(draft: Draft) -> None:
    """Write a non-overlapping merchant history to a separate table. Fact keys are unchanged."""
    draft.replace(
        MERCHANT_TIMELINE, flatten_timeline(draft.read(DIM_MERCHANT), MERCHANT_SCD2)
    )


def _find_nearest_records(
    start_dates: DataFrame, daily_records: DataFrame
) -> DataFrame:
    """Find the merchant's first ``record`` on or after each distinct start date, or its latest."""
    record = F.struct(
        F.col("from_date").alias("record_date"), *MERCHANT_SCD2.attributes
    )
    candidates = daily_records.join(start_dates, "merchant_id", "semi")
    records = candidates.select("merchant_id", "from_date", record.alias("record"))
    desc_window = Window.partitionBy("merchant_id").orderBy(F.desc("from_date"))
    next_record = F.min("record").over(desc_window)
    latest_record = F.max("record").over(Window.partitionBy("merchant_id"))
    return (
        records.unionByName(start_dates, allowMissingColumns=True)
        .withColumn("nearest", F.coalesce(next_record, latest_record))
        .filter("record IS NULL AND nearest IS NOT NULL")
        .selectExpr("merchant_id", "from_date", "nearest AS record")
    )
