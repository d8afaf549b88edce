"""Payment analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import payments, star
from tillstar.sources.export import Export


def star_payment_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts joined to their merchant, payment method and status dimensions."""
    return star.payment_view(Export(spark, folder))


def payment_mix_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume and active merchants by month, method and status, with all subtotals."""
    return star.payment_mix(Export(spark, folder))


def ingestion_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics on the lag to first ingestion for each payment date."""
    return payments.ingestion_lags(Export(spark, folder))


def payment_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and durations of payment status transitions."""
    return payments.status_transitions(Export(spark, folder))


def duplicate_charge_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments that are suspected duplicate charges for the same purchase."""
    return payments.duplicate_charges(Export(spark, folder))


def rejected_payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected payment with its first approved retry within a week, if any."""
    return payments.recoveries(Export(spark, folder))


def payment_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts whose amount is an outlier for their merchant."""
    return payments.amount_outliers(Export(spark, folder))


def payment_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted, reproducible sample stratified by merchant and rejection flag."""
    return payments.audit_sample(Export(spark, folder))
