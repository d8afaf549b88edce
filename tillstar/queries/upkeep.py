"""Queries that rebuild and repair the merchant history and fact table on a working copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import format_validity_dates
from tillstar.functions.figures import total
from tillstar.plans import repair, upsert
from tillstar.plans.rebuild import build_history
from tillstar.queries.periods import EXTRACT_RUN
from tillstar.reports.history import shown_versions
from tillstar.schema import DIM_MERCHANT, FACT_PAYMENTS, MERCHANT_SCD2, MERCHANTS
from tillstar.sources.export import Export


def merchant_history_rebuild(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the merchant dimension from all mirrored records and return its versions."""
    warehouse = Export(spark, export_dir).working_copy(MERCHANTS)
    with warehouse.transaction() as draft:
        build_history(draft, EXTRACT_RUN)
    return shown_versions(warehouse.release().read(DIM_MERCHANT))


def merchant_history_repair(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write a repaired timeline per merchant from the stored history and return its periods."""
    warehouse = Export(spark, export_dir).working_copy(DIM_MERCHANT)
    with warehouse.transaction() as draft:
        repair.write_timeline(draft)
    return (
        warehouse.release()
        .read(repair.MERCHANT_TIMELINE)
        .withColumns(format_validity_dates())
    )


def placeholder_backfill(spark: SparkSession, export_dir: str) -> DataFrame:
    """Backfill placeholder merchants and return their resulting attributes and fact counts."""
    warehouse = Export(spark, export_dir).working_copy(
        DIM_MERCHANT, MERCHANTS, FACT_PAYMENTS
    )
    with warehouse.transaction() as draft:
        placeholders = repair.fill_placeholders(draft, EXTRACT_RUN)
    release = warehouse.release()
    fact_counts = (
        release.read(FACT_PAYMENTS)
        .groupBy(F.col("merchant_fk").alias("merchant_pk"))
        .count()
    )
    return (
        placeholders.join(release.read(DIM_MERCHANT), "merchant_pk")
        .join(fact_counts, "merchant_pk", "left")
        .select(
            "merchant_pk",
            "merchant_id",
            *MERCHANT_SCD2.attributes,
            "record_date",
            F.zeroifnull("count").alias("facts"),
        )
    )


def merchant_current_upsert(spark: SparkSession, export_dir: str) -> DataFrame:
    """Upsert the latest records into the current merchants table; return each row and its action."""
    warehouse = Export(spark, export_dir).working_copy(DIM_MERCHANT, MERCHANTS)
    with warehouse.transaction() as draft:
        upsert.initialise_current_merchants(draft)
        actions = upsert.upsert_current_merchants(draft)
    return (
        warehouse.release().read(upsert.CURRENT_MERCHANTS).join(actions, "merchant_id")
    )


def fact_rekey(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rekey facts to the merchant version valid on their payment date; return the miskeyed ones."""
    with Export(spark, export_dir).working_copy(
        FACT_PAYMENTS, DIM_MERCHANT
    ).transaction() as draft:
        return repair.rekey_facts(draft)


def fact_deduplicate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Deduplicate facts by payment ID and return each with the row count and amount removed."""
    warehouse = Export(spark, export_dir).working_copy(FACT_PAYMENTS)
    with warehouse.transaction() as draft:
        removed = repair.deduplicate_facts(draft)
    removed_totals = removed.groupBy("payment_id").agg(
        F.count("*").alias("removed_rows"),
        total("payment_amount").alias("removed_amount"),
    )
    deduplicated = (
        warehouse.release()
        .read(FACT_PAYMENTS)
        .drop("ingestion_date", "sys_loading_date")
    )
    return deduplicated.join(removed_totals, "payment_id", "left").fillna(
        0, ["removed_rows", "removed_amount"]
    )
