"""Individual KPIs and their underlying facts and lookups, for tracing KPI discrepancies."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.figures import COUNT_KPI_BY_AMOUNT_KPI, format_amount
from tillstar.operators.joins import join_unique
from tillstar.queries.kpis import merchant_kpis_7d
from tillstar.queries.periods import STAR_AS_OF
from tillstar.reports.audits import FOREIGN_KEYS
from tillstar.reports.kpis import read_recent_facts
from tillstar.reports.serving import get_known_merchant_ids
from tillstar.reports.star import read_flagged_facts, volume_aggs
from tillstar.schema import (
    DIM_MERCHANT,
    FACT_PAYMENTS,
    KPI_REQUESTS,
    MERCHANT_SCD2,
    Table,
)
from tillstar.sources.export import Export


def merchant_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each logged request as ``found`` if its merchant exists in the dimension."""
    export = Export(spark, folder)
    requests = export.read(KPI_REQUESTS).select("merchant_id", "request_id")
    known_merchants = get_known_merchant_ids(export).withColumn("found", F.lit(True))
    return join_unique(requests, known_merchants, ["merchant_id"]).fillna(False)


def first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's lowest-key version, the expected result of a single-row lookup."""
    first_version = F.min(F.struct("merchant_pk", *MERCHANT_SCD2.attributes)).alias(
        "first"
    )
    versions = Export(spark, folder).read(DIM_MERCHANT)
    return (
        versions.groupBy("merchant_id")
        .agg(first_version)
        .select("merchant_id", "first.*")
    )


def star_navigation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact count and total amount for every member of the three dimensions."""
    export = Export(spark, folder)
    volumes = (
        _aggregate_member_volumes(export, key, dim) for key, dim in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, volumes)


def _aggregate_member_volumes(
    export: Export, foreign_key: str, dimension: Table
) -> DataFrame:
    members = export.read(dimension).selectExpr(
        f"{dimension.unique[0]} AS member_pk", f"'{dimension.name}' AS dimension"
    )
    by_member = export.read(FACT_PAYMENTS).groupBy(
        F.col(foreign_key).alias("member_pk")
    )
    return members.join(by_member.agg(*volume_aggs()), "member_pk", "left").fillna(0)


def status_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts for rejected payments."""
    return read_flagged_facts(Export(spark, folder)).filter("rejected").drop("rejected")


def trailing_days_filter(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Return the facts in the trailing week."""
    return read_recent_facts(Export(spark, folder), as_of).drop("rejected")


def filtered_count(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Count total and rejected facts per date in the trailing week, including orphaned facts."""
    by_date = read_recent_facts(Export(spark, folder), as_of).groupBy("payment_date")
    return by_date.agg(
        F.count("*").alias("facts"), F.count_if("rejected").alias("rejected_facts")
    )


def filtered_decimal_sum(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Sum total and rejected amounts per date in the trailing week (null if no rows match)."""
    by_date = read_recent_facts(Export(spark, folder), as_of).groupBy("payment_date")
    return by_date.agg(
        F.sum("payment_amount").alias("amount"),
        F.expr("sum(payment_amount) FILTER (WHERE rejected) AS rejected_amount"),
    )


def amount_or_zero_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each merchant's two amount KPIs as the strings served to clients."""
    formatted_amounts = (
        format_amount(kpi).alias(kpi) for kpi in COUNT_KPI_BY_AMOUNT_KPI
    )
    return merchant_kpis_7d(spark, folder).select("merchant_id", *formatted_amounts)


def kpi_payment_count_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's payment count for the trailing week."""
    return merchant_kpis_7d(spark, folder).select("merchant_id", "payments_count")


def kpi_payment_amount_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's total payment amount for the trailing week."""
    return merchant_kpis_7d(spark, folder).select("merchant_id", "payments_amount")


def kpi_rejected_count_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's rejected payment count for the trailing week."""
    return merchant_kpis_7d(spark, folder).select(
        "merchant_id", "rejected_payments_count"
    )


def kpi_rejected_amount_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's total rejected payment amount for the trailing week."""
    return merchant_kpis_7d(spark, folder).select(
        "merchant_id", "rejected_payments_amount"
    )
