"""Merchant analytics: record history, payment activity and entity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import month_ends
from tillstar.queries.periods import STAR_AS_OF
from tillstar.reports import history, identity, merchants
from tillstar.sources.export import Export


def merchant_record_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Return every merchant record with its attribute hash and recency rank."""
    return history.staged_records(Export(spark, folder))


def merchant_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change to a merchant's name, address, phone or email."""
    return history.change_log(Export(spark, folder))


def merchant_month_end_snapshots(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF, months: int = 6
) -> DataFrame:
    """Return each merchant's attributes and volume at the latest month ends up to ``as_of``."""
    return merchants.build_month_end_snapshots(
        Export(spark, folder), month_ends(as_of, months)
    )


def top_rejected_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten merchants by rejected amount for each week."""
    return merchants.top_rejected(Export(spark, folder))


def merchant_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's weekly volume, growth and running total."""
    return merchants.weekly_trend(Export(spark, folder))


def merchant_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank merchants by amount, with cumulative shares and ABC tiers."""
    return merchants.concentration(Export(spark, folder))


def merchant_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention by week for each weekly cohort of new merchants."""
    return merchants.cohort_retention(Export(spark, folder))


def merchant_activity_spells(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Return each merchant's periods of activity, with a dormancy flag."""
    return merchants.activity_spells(Export(spark, folder), as_of)


def merchant_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group merchants that are linked by shared phone numbers or emails."""
    return identity.identity_groups(Export(spark, folder))


def merchant_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of merchants with nearly identical names and addresses."""
    return identity.near_duplicates(Export(spark, folder))
