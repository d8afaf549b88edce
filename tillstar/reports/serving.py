"""Batch KPI serving: build responses for request tables and export JSON documents."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import OPEN_END_DATE, TRAILING_DAYS
from tillstar.functions.figures import KPI_NAMES, format_kpi_json, kpi_sums
from tillstar.operators.joins import join_unique
from tillstar.operators.keys import get_merchant_id_mapping
from tillstar.operators.sizes import fits_broadcast
from tillstar.reports.kpis import merchant_kpis
from tillstar.reports.star import read_flagged_facts, aggregate_kpis_by_version
from tillstar.schema import DIM_MERCHANT, KPI_FIELDS
from tillstar.sources.files import Files
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader

# Maps each client endpoint to the KPI it returns.
ENDPOINTS = {
    "get_merchant_payments_7_lastdays": "payments_count",
    "get_merchant_payments_amount_7_lastdays": "payments_amount",
    "get_merchant_rejected_payments_7_lastdays": "rejected_payments_count",
    "get_merchant_rejected_payments_amount_7_lastdays": "rejected_payments_amount",
}

DOCUMENT_SCHEMA = "merchant_id string, kpi string, body string"


def get_known_merchant_ids(tables: TableReader) -> DataFrame:
    return tables.read(DIM_MERCHANT).select("merchant_id").distinct()


def compute_window_kpis(windows: DataFrame, tables: TableReader) -> DataFrame:
    """Compute the KPIs for each (``merchant_id``, ``window_start``) pair with a known merchant.

    If the requested merchant keys fit in a broadcast, facts are prefiltered to those merchants and
    each one's earliest window start. The window starts are unioned with the daily totals, and a
    running sum in descending date order computes any number of windows in a single pass.
    """
    starts = windows.groupBy("merchant_id").agg(
        F.collect_set("window_start").alias("starts")
    )
    requested = stage(get_merchant_id_mapping(tables).join(starts, "merchant_id"))
    merchant_keys = requested.select(
        "merchant_fk", F.array_min("starts").alias("since")
    )
    (earliest_start,) = merchant_keys.select("since").orderBy("since").first() or (
        OPEN_END_DATE,
    )
    facts = read_flagged_facts(tables, earliest_start)
    if fits_broadcast(merchant_keys):
        in_window = F.expr("payment_date >= since")
        facts = join_unique(
            facts, merchant_keys, ["merchant_fk"], "semi", matching=in_window
        )
    version_kpis = aggregate_kpis_by_version(facts, "payment_date").join(
        requested.drop("starts"), "merchant_fk"
    )
    daily_kpis = version_kpis.groupBy("merchant_id", "payment_date").agg(*kpi_sums())
    windows = requested.selectExpr(
        "merchant_id", "explode(starts) AS window_start"
    ).distinct()
    running_window = Window.partitionBy("merchant_id").orderBy(F.desc("window_start"))
    running_sums = (
        F.zeroifnull(F.sum(f.name).over(running_window)).cast(f.data_type).alias(f.name)
        for f in KPI_FIELDS
    )
    return (
        daily_kpis.withColumnRenamed("payment_date", "window_start")
        .unionByName(windows.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .select("merchant_id", "window_start", "asked", *running_sums)
        .filter("asked")
        .drop("asked")
    )


def with_kpis(
    requests: DataFrame, tables: TableReader, days: int = TRAILING_DAYS
) -> DataFrame:
    """Add ``found`` and the KPIs as of each request's date. Unknown merchants get null KPIs."""
    join_keys = ["merchant_id", "window_start"]
    request_windows = requests.withColumn(
        "window_start", F.date_sub(F.to_date("requested_at"), days)
    )
    joined = join_unique(
        request_windows, stage(compute_window_kpis(request_windows, tables)), join_keys
    )
    return joined.withColumn("found", F.isnotnull("payments_count")).drop(
        "window_start"
    )


def build_responses(requests: DataFrame, tables: TableReader) -> DataFrame:
    """Return each request's ``outcome`` (ok, not_found or bad_request) and JSON ``body``."""
    endpoint = F.col("endpoint")
    is_valid = endpoint.isin(*ENDPOINTS) & F.isnotnull("merchant_id")
    outcome = F.when(is_valid, F.expr("if(found, 'ok', 'not_found')")).otherwise(
        "bad_request"
    )
    body = F.coalesce(
        *(
            F.when(endpoint == name, format_kpi_json(kpi))
            for name, kpi in ENDPOINTS.items()
        )
    )
    return with_kpis(requests, tables).select(
        "request_id",
        outcome.alias("outcome"),
        F.when(F.col("found"), body).alias("body"),
    )


def build_kpi_documents(kpis: DataFrame) -> DataFrame:
    """Unpivot to one row per merchant and ``kpi``, with the JSON response in ``body``."""
    bodies = kpis.select(
        "merchant_id", *(format_kpi_json(kpi).alias(kpi) for kpi in KPI_NAMES)
    )
    return bodies.unpivot("merchant_id", list(KPI_NAMES), "kpi", "body")


def export_documents(
    tables: TableReader, as_of: date, folder: str, num_parts: int = 8
) -> None:
    """Write every merchant's documents as JSON Lines, overwriting any previous export.

    Documents are hash-partitioned by merchant into ``num_parts`` files with fixed names. All files
    are written to a staging folder before any is swapped in, so a client always reads a complete
    set of a merchant's documents. Raises ``FileExistsError`` if the folder contains other files.
    """
    files = Files(tables.spark, folder)
    file_names = [f"kpis-{part:05d}.json" for part in range(num_parts)]
    if unexpected := set(files.names(folder)) - set(file_names):
        raise FileExistsError(
            f"{folder}/{min(unexpected)} is no part of an export in {num_parts} files"
        )
    staging_folder = f"{folder}/_incoming-{uuid4().hex}"
    documents = build_kpi_documents(
        merchant_kpis(tables, as_of).repartition(num_parts, "merchant_id")
    )
    try:
        documents.write.option("maxRecordsPerFile", 0).json(
            staging_folder, compression="none"
        )
        part_files = {
            int(name.split("-")[1]): name for name in files.names(staging_folder)
        }
        for part in set(range(num_parts)) - part_files.keys():
            files.create_text(f"{staging_folder}/{file_names[part]}", "")
        for part, name in enumerate(file_names):
            files.overwrite(
                f"{folder}/{name}", f"{staging_folder}/{part_files.get(part, name)}"
            )
    finally:
        files.remove(staging_folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).json(folder, mode="FAILFAST")
