"""Individual steps of the fact load, for debugging why a payment was or was not loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import day, in_dates
from tillstar.operators.joins import join_unique
from tillstar.operators.keys import with_lookup_keys, with_merchant_key
from tillstar.operators.validity import key_or_unresolved
from tillstar.plans import watermark
from tillstar.plans.dimensions import extend_lookups
from tillstar.plans.facts import (
    PaymentBatch,
    build_fact_rows,
    changed_intake,
    find_replaced,
    build_full_batch,
)
from tillstar.plans.nightly import load_facts_only
from tillstar.queries.loads import apply_delivery
from tillstar.queries.periods import DELIVERY_RUN, EXTRACT_RUN
from tillstar.reports.star import volume_aggs
from tillstar.schema import (
    CORE_TABLES,
    DIMENSIONS,
    FACT_PAYMENTS,
    LOOKUPS,
    MANAGE_SOURCES,
    MERCHANT_DAY_KEY,
    PAYMENTS,
)
from tillstar.sources.export import Export
from tillstar.sources.layout import conform_to_schema
from tillstar.sources.scratch import create_small_df


def _get_next_batch(export: Export) -> PaymentBatch:
    return changed_intake(export, watermark.read_watermark(export))


def _join_merchant_versions(export: Export, how: str) -> DataFrame:
    payments = export.read(PAYMENTS).select("payment_id", *MERCHANT_DAY_KEY)
    return with_merchant_key(payments, export, how).withColumnRenamed(
        "merchant_fk", "merchant_pk"
    )


def watermark_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the control table and return its row with the count of new rows for an initial load."""
    warehouse = Export(spark, folder).working_copy(PAYMENTS)
    with warehouse.transaction() as draft:
        watermark.seed_watermark(draft, EXTRACT_RUN)
    snapshot = warehouse.release()
    new_row_count = watermark.read_new_payments(snapshot).agg(F.count("*")).scalar()
    return snapshot.read(MANAGE_SOURCES).withColumn("new_rows", new_row_count)


def watermark_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored watermark with counts of new, old and undated source rows."""
    export = Export(spark, folder)
    watermark_date = watermark.read_watermark(export)
    return export.read(PAYMENTS).agg(
        day(watermark_date).alias("watermark"),
        F.count_if(watermark.is_new(watermark_date)).alias("new_rows"),
        F.count_if(~watermark.is_new(watermark_date)).alias("old_rows"),
        F.count_if(F.isnull("ingestion_date")).alias("undated_rows"),
    )


def incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows ingested after the watermark."""
    return watermark.read_new_payments(Export(spark, folder))


def batch_high_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ingestion date among the new rows, or null if there are none."""
    return incremental_filter(spark, folder).agg(
        F.max("ingestion_date").alias("high_mark")
    )


def changed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new rows for each payment date."""
    dated_payments = incremental_filter(spark, folder).filter(
        "payment_date IS NOT NULL"
    )
    return dated_payments.groupBy("payment_date").agg(F.count("*").alias("new_rows"))


def restated_rows_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return all source rows, old and new, for the payment dates that have new rows."""
    export = Export(spark, folder)
    payments = export.read(PAYMENTS)
    reload_dates = watermark.get_changed_dates(
        payments, watermark.read_watermark(export)
    )
    return payments.filter(in_dates("payment_date", reload_dates))


def stage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest source record for each payment, as staged by a load before it writes."""
    return build_full_batch(Export(spark, folder)).payments.drop("merchant_fk")


def lookup_key_join(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each source row's method and status keys, returning null for unknown names."""
    export = Export(spark, folder)
    output_columns = ("payment_id", "payment_method", "status")
    keyed = with_lookup_keys(export.read(PAYMENTS), export)
    return keyed.select(*output_columns, *(lookup.foreign_key for lookup in LOOKUPS))


def point_in_time_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source row with the merchant key valid on its date, or null if there is none."""
    return _join_merchant_versions(Export(spark, folder), "left")


def point_in_time_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows that match a merchant version, with that version's key."""
    return _join_merchant_versions(Export(spark, folder), "inner")


def unknown_key_default(spark: SparkSession, folder: str) -> DataFrame:
    """Count source rows per merchant key, using -1 for unmatched rows."""
    key = key_or_unresolved("merchant_pk").alias("merchant_fk")
    return (
        point_in_time_left_join(spark, folder)
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )


def fact_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next batch with its three foreign keys resolved against existing dimensions."""
    export = Export(spark, folder)
    keyed = with_lookup_keys(_get_next_batch(export).payments, export)
    merchant_key = key_or_unresolved("merchant_fk").alias("merchant_fk")
    lookup_keys = (lookup.foreign_key for lookup in LOOKUPS)
    return keyed.select(
        "payment_id", *MERCHANT_DAY_KEY, "payment_amount", merchant_key, *lookup_keys
    )


def unresolved_key_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments in the next batch that have no matching merchant version."""
    unmatched = _get_next_batch(Export(spark, folder)).payments.filter(
        "merchant_fk IS NULL"
    )
    return unmatched.select("payment_id", *MERCHANT_DAY_KEY, "payment_amount")


def fact_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the next batch's payments that have a merchant key onto the fact table schema."""
    export = Export(spark, folder)
    matched = _get_next_batch(export).payments.filter("merchant_fk IS NOT NULL")
    with export.working_copy(*DIMENSIONS).transaction() as draft:
        extend_lookups(draft, matched, EXTRACT_RUN)
    return conform_to_schema(
        build_fact_rows(matched, draft, EXTRACT_RUN), FACT_PAYMENTS
    )


def fact_delete_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing facts that the next load would retain."""
    export = Export(spark, folder)
    batch = _get_next_batch(export)
    superseded, _ = find_replaced(export, batch.payments, batch.days)
    other_date_facts = export.read(FACT_PAYMENTS).filter(
        ~in_dates("payment_date", batch.days)
    )
    retained = join_unique(other_date_facts, superseded, superseded.columns, "anti")
    return retained.select(*FACT_PAYMENTS.columns)


def fact_restate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fact load and return the payment volume for each reloaded date."""
    warehouse = Export(spark, folder).working_copy(*CORE_TABLES)
    report = load_facts_only(warehouse, EXTRACT_RUN)
    reloaded_facts = warehouse.release().read(FACT_PAYMENTS, report.reloaded_dates)
    return reloaded_facts.groupBy("payment_date").agg(*volume_aggs())


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the watermark to skip all pending source rows, and return the control table."""
    warehouse = Export(spark, folder).working_copy(MANAGE_SOURCES)
    with warehouse.transaction() as draft:
        if high_watermark := batch_high_mark(spark, folder).first()[0]:
            watermark.advance_watermark(draft, high_watermark, EXTRACT_RUN)
    return warehouse.release().read(MANAGE_SOURCES)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fact load and return the insert and delete counts for the fact and lookup tables."""
    report = load_facts_only(
        Export(spark, folder).working_copy(*CORE_TABLES), EXTRACT_RUN
    )
    counts = (
        ("dim_payment_method", "insert", report.methods_added),
        ("dim_payment_status", "insert", report.statuses_added),
        ("fact_payments", "delete", report.facts_deleted),
        ("fact_payments", "insert", report.facts_inserted),
    )
    return create_small_df(
        spark, counts, "table_name string, action string, row_count bigint"
    )


def warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV delivery end to end into an empty warehouse and return row counts per table."""
    export = Export(spark, folder)
    warehouse = export.working_copy()
    apply_delivery(export, warehouse, DELIVERY_RUN)
    snapshot = warehouse.release()
    row_counts = (
        snapshot.read(table).agg(F.lit(table.name), F.count("*"))
        for table in CORE_TABLES
    )
    return reduce(DataFrame.union, row_counts).toDF("table_name", "row_count")
