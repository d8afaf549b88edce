"""Sketch-based approximate aggregations and statistical models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import day
from tillstar.models import forecast, rejection, segments
from tillstar.operators.latest import get_latest_payments
from tillstar.queries.periods import EXTRACT_AS_OF
from tillstar.reports import estimates
from tillstar.schema import PAYMENTS
from tillstar.sources.export import Export
from tillstar.sources.scratch import stage


def approx_trailing_customers(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_AS_OF
) -> DataFrame:
    """Store daily sketches and estimate distinct customers per merchant over 7, 30 and 90 days."""
    warehouse = Export(spark, folder).working_copy(PAYMENTS)
    with warehouse.transaction() as draft:
        estimates.store_customer_sketches(draft)
    return estimates.trailing_customers(warehouse.release(), as_of)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of each merchant's payment amounts."""
    return estimates.amount_quantiles(Export(spark, folder))


def approx_dominant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: merchants and customers with at least 0.5% of the extract's rows."""
    return estimates.dominant_keys(Export(spark, folder))


def merchant_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each merchant's rejection risk, propagated through shared customers."""
    return rejection.propagated_risk(Export(spark, folder))


def rejection_risk_model(
    spark: SparkSession, folder: str, scored_from: date = date(2024, 3, 11)
) -> DataFrame:
    """Fit and save the rejection model on payments before ``scored_from``, then score the rest."""
    export = Export(spark, folder)
    payments = stage(
        rejection.label_payments(get_latest_payments(export.read(PAYMENTS)))
    )
    is_training = F.col("payment_date") < day(scored_from)
    warehouse = export.working_copy()
    with warehouse.transaction() as draft:
        rejection.fit(draft, payments.filter(is_training))
    scored = rejection.score(warehouse.release(), payments.filter(~is_training))
    return scored.select("payment_id", "rejected", "score")


def merchant_volume_forecast(
    spark: SparkSession, folder: str, start: date = date(2024, 2, 12)
) -> DataFrame:
    """Return one week of daily forecasts and actuals for each merchant."""
    return forecast.backtest_week(Export(spark, folder), start)


def merchant_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each established merchant's activity and assign it to one of five segments."""
    return segments.segment_merchants(Export(spark, folder))
