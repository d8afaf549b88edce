"""Read-only data quality audits of deliveries, mirror tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import audits, history, loads
from tillstar.schema import MERCHANTS, MERCHANTS_CSV, PAYMENTS, PAYMENTS_CSV
from tillstar.sources.archive import drop_header_lines
from tillstar.sources.export import Export


def column_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count constraint violations for each column of the delivered CSV files."""
    export = Export(spark, folder)
    payments = audits.count_column_violations(
        drop_header_lines(export.read(PAYMENTS_CSV)), PAYMENTS
    )
    merchants = audits.count_column_violations(
        drop_header_lines(export.read(MERCHANTS_CSV)), MERCHANTS
    )
    return payments.union(merchants)


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in primary and unique keys."""
    return audits.key_violations(Export(spark, folder))


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts with a foreign key that has no matching dimension row."""
    return audits.orphaned_facts(Export(spark, folder))


def extract_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: null count, distinct count, maximum length and mode."""
    return audits.column_profiles(Export(spark, folder))


def merchant_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check merchant history for gaps and empty, overlapping, redundant or extra open versions."""
    return history.history_findings(Export(spark, folder))


def payment_key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each source row's foreign keys against the existing dimensions."""
    return loads.key_resolution(Export(spark, folder))


def reload_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the dates that the next load would rebuild and the stored facts it would drop."""
    return loads.reload_preview(Export(spark, folder))


def payments_behind_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments missing from the fact table that the watermark filter will keep skipping."""
    return loads.skipped_payments(Export(spark, folder))


def source_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the fact table with its source for each payment date."""
    return loads.reconciliation(Export(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find case or whitespace variants of more frequent merchant IDs, methods and statuses."""
    return audits.spelling_variants(Export(spark, folder))
