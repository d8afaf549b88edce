"""Pre- and post-load checks: dry runs, skipped payments and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import in_dates
from tillstar.functions.figures import amount_or_zero, total
from tillstar.operators.joins import join_unique
from tillstar.operators.keys import with_lookup_keys
from tillstar.operators.latest import get_latest_payments
from tillstar.operators.validity import join_as_of, key_or_unresolved
from tillstar.plans.watermark import get_changed_dates, is_new, read_watermark
from tillstar.schema import DIM_MERCHANT, FACT_PAYMENTS, MERCHANT_SCD2, PAYMENTS
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Release, TableReader


def key_resolution(tables: TableReader) -> DataFrame:
    """Dry-run key resolution, returning each mirrored row's foreign keys and matching version count.

    No dimension rows are inserted: an unknown lookup name resolves to null, and a merchant with no
    version valid on the payment date resolves to -1.
    """
    payments = tables.read(PAYMENTS).drop(
        "payment_amount", "customer_id", "ingestion_date"
    )
    with_versions = join_as_of(
        payments, tables.read(DIM_MERCHANT), MERCHANT_SCD2, "payment_date"
    )
    return with_lookup_keys(with_versions, tables).select(
        "payment_id",
        "merchant_id",
        "payment_date",
        key_or_unresolved("version").alias("merchant_fk"),
        F.zeroifnull("matches").alias("matches"),
        "payment_method_fk",
        "payment_status_fk",
    )


def reload_preview(tables: TableReader) -> DataFrame:
    """Summarize the dates the next load affects, including stored facts missing from the mirror."""
    payments = tables.read(PAYMENTS)
    watermark = read_watermark(tables)
    is_changed_date = in_dates("payment_date", get_changed_dates(payments, watermark))
    extract_stats = (
        payments.filter(is_changed_date)
        .groupBy("payment_date")
        .agg(
            F.count_if(is_new(watermark)).alias("delta_rows"),
            F.max("ingestion_date").alias("high_mark"),
            F.count("*").alias("extract_rows"),
        )
    )
    facts = tables.read(FACT_PAYMENTS).select(
        "payment_id", "payment_date", "payment_amount"
    )
    mirrored_ids = (
        payments.select("payment_id").distinct().withColumn("mirrored", F.lit(True))
    )
    is_unmatched = F.isnull("mirrored")
    fact_stats = (
        join_unique(facts.filter(is_changed_date), mirrored_ids, ["payment_id"])
        .groupBy("payment_date")
        .agg(
            F.count("*").alias("stored_facts"),
            F.count_if(is_unmatched).alias("lost_facts"),
            F.sum(F.when(is_unmatched, F.col("payment_amount"))).alias("lost_amount"),
        )
    )
    return (
        extract_stats.join(fact_stats, "payment_date", "left")
        .fillna(0, ["stored_facts", "lost_facts"])
        .withColumn("lost_amount", amount_or_zero("lost_amount"))
    )


def skipped_payments(tables: TableReader) -> DataFrame:
    """Find payments with no fact row that the next load will skip again, with the ``reason``."""
    output_cols = (
        "payment_id",
        "merchant_id",
        "payment_date",
        "payment_amount",
        "ingestion_date",
    )
    latest = stage(
        get_latest_payments(tables.read(PAYMENTS).drop("customer_id")).select(
            *output_cols
        )
    )
    skipped = latest.filter(
        ~in_dates("payment_date", get_changed_dates(latest, read_watermark(tables)))
    )
    loaded_ids = tables.read(FACT_PAYMENTS).select("payment_id").distinct()
    reason = F.expr(
        "if(ingestion_date IS NULL, 'no_ingestion_date', 'behind_watermark')"
    )
    return skipped.join(loaded_ids, "payment_id", "left_anti").withColumn(
        "reason", reason
    )


def reconciliation(tables: TableReader) -> DataFrame:
    """Reconcile facts per payment date against the mirrored payments that should be loaded by now."""
    payments = tables.read(PAYMENTS).drop("customer_id")
    expected = get_latest_payments(payments.filter(~is_new(read_watermark(tables))))
    group_keys = ("payment_date", "payment_id")
    source = expected.selectExpr(
        *group_keys, "payment_amount AS sent", "NULL AS stored"
    )
    facts = tables.read(FACT_PAYMENTS).selectExpr(*group_keys, "NULL", "payment_amount")
    mismatch_condition = (
        "source_rows = 1 AND (fact_rows > 1 OR source_amount != fact_amount)"
    )
    return (
        source.union(facts)
        .groupBy(*group_keys)
        .agg(
            F.count("sent").alias("source_rows"),
            F.sum("sent").alias("source_amount"),
            F.count("stored").alias("fact_rows"),
            F.sum("stored").alias("fact_amount"),
        )
        .groupBy("payment_date")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            total("source_amount").alias("source_amount"),
            F.sum("fact_rows").alias("fact_rows"),
            total("fact_amount").alias("fact_amount"),
            F.expr("count_if(fact_rows = 0) AS missing_ids"),
            F.expr("count_if(source_rows = 0) AS extra_ids"),
            F.expr(f"count_if({mismatch_condition}) AS differing_ids"),
        )
        .withColumn(
            "balanced", F.greatest("missing_ids", "extra_ids", "differing_ids") == 0
        )
    )


def compute_fact_changes(before: Release, after: Release) -> DataFrame:
    """Compute the net fact table changes between two releases, for downstream consumers.

    ``change`` is the number of facts added (or removed, if negative) per ID, date and amount. Facts
    reloaded unchanged cancel out, and dates whose files did not change are not read.
    """
    group_keys = ("payment_id", "payment_date", "payment_amount")
    changed_dates = after.contents_of(FACT_PAYMENTS).days_changed_since(
        before.contents_of(FACT_PAYMENTS)
    )
    new_facts = after.read(FACT_PAYMENTS, changed_dates).select(
        *group_keys, F.lit(1).alias("sign")
    )
    old_facts = before.read(FACT_PAYMENTS, changed_dates).select(*group_keys, F.lit(-1))
    return (
        new_facts.union(old_facts)
        .groupBy(*group_keys)
        .agg(F.sum("sign").alias("change"))
        .filter("change != 0")
    )
