"""Queries that compute, serve and monitor merchant KPIs."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries.periods import STAR_AS_OF
from tillstar.reports import kpis, serving
from tillstar.schema import KPI_REQUESTS
from tillstar.sources.export import Export
from tillstar.sources.scratch import new_scratch_path


def merchant_kpis_7d(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Return the four trailing-week KPIs for every merchant."""
    return kpis.merchant_kpis(Export(spark, folder), as_of)


def kpi_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and JSON response body for every logged request."""
    export = Export(spark, folder)
    return serving.build_responses(export.read(KPI_REQUESTS), export)


def kpi_json_export(
    spark: SparkSession,
    folder: str,
    as_of: date = STAR_AS_OF,
    output_path: str | None = None,
) -> DataFrame:
    """Write four JSON documents per merchant, overwriting the last export, and read them back."""
    output_path = output_path or _default_export_path(spark, folder)
    serving.export_documents(Export(spark, folder), as_of, output_path)
    return serving.read_documents(spark, output_path)


@cache
def _default_export_path(spark: SparkSession, folder: str) -> str:
    """Return the scratch path shared by all exports from ``folder`` in this session."""
    return new_scratch_path(spark, "documents")


def kpi_first_version_gap(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Return the KPIs for each merchant's first version, and the count and amount they omit."""
    return kpis.first_version_gap(Export(spark, folder), as_of)


def rolling_merchant_kpis(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 1, 1),
    end: date = STAR_AS_OF,
) -> DataFrame:
    """Return rolling merchant KPIs as of each date from ``start`` to ``end``, inclusive."""
    return kpis.compute_rolling_kpis(Export(spark, folder), start, end)


def kpi_late_data_drift(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Compare a week's reported KPIs with their values after late and corrected payments."""
    return kpis.late_data_drift(Export(spark, folder), as_of)


def rejection_spike_alerts(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Return each active merchant's rejection rates, with an alert if the recent rate doubled."""
    return kpis.rejection_spikes(Export(spark, folder), as_of)
