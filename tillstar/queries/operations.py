"""Warehouse operation scenarios that run several jobs in sequence on one working copy."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import day, moment, in_dates
from tillstar.functions.figures import KPI_NAMES, total
from tillstar.operators.keys import get_max_key
from tillstar.plans.nightly import load_facts_guarded, load_facts_only
from tillstar.plans.repair import repair_orphans
from tillstar.plans.retention import archive_before
from tillstar.plans.setup import initialise
from tillstar.plans.summary import FACT_SUMMARY, refresh_fact_summary
from tillstar.plans.upsert import apply_partial_delivery
from tillstar.queries.periods import DELIVERY_RUN, EXTRACT_AS_OF, EXTRACT_RUN
from tillstar.reports.kpis import compute_single_merchant_kpis
from tillstar.reports.star import volume_aggs
from tillstar.schema import (
    CORE_TABLES,
    DIM_MERCHANT,
    FACT_PAYMENTS,
    KPI_REQUESTS,
    MANAGE_SOURCES,
    PAYMENTS,
    PAYMENTS_CSV,
    STAR_TABLES,
    STATUS_LOOKUP,
    TOTAL_TYPE,
    Table,
)
from tillstar.session import map_concurrently
from tillstar.sources.archive import restore_delivery
from tillstar.sources.catalog import Namespaces, trial_namespaces
from tillstar.sources.export import Export
from tillstar.sources.scratch import create_small_df, new_scratch_path, stage
from tillstar.sources.warehouse import Release, Warehouse


def guarded_fact_load(
    spark: SparkSession, folder: str, max_loss_ratio: float = 0.5
) -> DataFrame:
    """Run the guarded fact load, then force it; return at-risk and final row counts per date."""
    warehouse = Export(spark, folder).working_copy(*CORE_TABLES)
    attempts, fact_counts = [], []
    for force in (False, True):
        attempts.append(
            load_facts_guarded(warehouse, EXTRACT_RUN, max_loss_ratio, force)
        )
        reloaded_dates = [loss.payment_date for loss in attempts[0].losses]
        facts_df = warehouse.release().read(FACT_PAYMENTS, reloaded_dates)
        fact_counts.append(dict(facts_df.groupBy("payment_date").count().collect()))
    losses, published = attempts[0]
    return create_small_df(
        spark,
        (
            (
                *loss,
                published,
                *(counts.get(loss.payment_date, 0) for counts in fact_counts),
            )
            for loss in losses
        ),
        "payment_date date, stored_facts bigint, lost_facts bigint, blocking boolean,"
        " published boolean, facts_after bigint, facts_forced bigint",
    )


def mixed_delivery_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract, upsert the CSV files and reload; return daily fact and summary totals."""
    export = Export(spark, folder)
    warehouse = export.working_copy(*STAR_TABLES, MANAGE_SOURCES)

    def load_and_summarise(run_time: datetime) -> None:
        load_facts_only(warehouse, run_time)
        with warehouse.transaction() as txn:
            refresh_fact_summary(txn)

    with warehouse.transaction() as txn:
        refresh_fact_summary(txn)
        txn.replace(PAYMENTS, export.read(PAYMENTS))
    load_and_summarise(EXTRACT_RUN)
    with warehouse.transaction() as txn:
        apply_partial_delivery(
            txn, restore_delivery(export.read(PAYMENTS_CSV)), DELIVERY_RUN
        )
        refresh_fact_summary(txn)
    load_and_summarise(DELIVERY_RUN)

    release = warehouse.release()
    summary_aggs = (
        F.sum("payments_count").alias("summary_facts"),
        total("payments_amount").alias("summary_amount"),
    )
    summary_df = release.read(FACT_SUMMARY).groupBy("payment_date").agg(*summary_aggs)
    fact_totals_df = (
        release.read(FACT_PAYMENTS).groupBy("payment_date").agg(*volume_aggs())
    )
    return fact_totals_df.join(summary_df, "payment_date", "full")


def warehouse_tables_by_name(
    spark: SparkSession, folder: str, namespaces: Namespaces | None = None
) -> DataFrame:
    """Create, seed and load a warehouse; return fact totals read via the catalog per ``stage``.

    Uses temporary namespaces by default, to avoid replacing a real warehouse in the catalog.
    """
    export = Export(spark, folder)
    import_time = EXTRACT_RUN - timedelta(days=1)
    warehouse = export.working_copy()
    with trial_namespaces(spark) as temp_namespaces:
        namespaces = namespaces or temp_namespaces
        initialise(warehouse, import_time, namespaces)
        stage_stats = [
            ("empty", *_query_catalog_fact_stats(spark, namespaces, import_time))
        ]
        with warehouse.transaction() as txn:
            txn.replace(MANAGE_SOURCES, export.read(MANAGE_SOURCES))
            for table in STAR_TABLES:
                audit_columns = (field.name for field in table.fields if field.stamped)
                txn.append(table, export.read(table).drop(*audit_columns), import_time)
        stage_stats.append(
            ("imported", *_query_catalog_fact_stats(spark, namespaces, import_time))
        )
        with warehouse.transaction() as txn:
            txn.replace(PAYMENTS, export.read(PAYMENTS))
        load_facts_only(warehouse, EXTRACT_RUN)
        stage_stats.append(
            ("loaded", *_query_catalog_fact_stats(spark, namespaces, EXTRACT_RUN))
        )
    ddl = f"stage string, facts bigint, amount {TOTAL_TYPE}, stamped_facts bigint"
    return create_small_df(spark, stage_stats, ddl)


def _query_catalog_fact_stats(
    spark: SparkSession, namespaces: Namespaces, run_time: datetime
) -> tuple:
    is_run_date = F.col("ingestion_date") == day(run_time.date())
    run_row_count = F.count_if(
        is_run_date & (F.col("sys_loading_date") == moment(run_time))
    )
    return (
        spark.table(namespaces.name_of(FACT_PAYMENTS))
        .agg(*volume_aggs(), run_row_count)
        .first()
    )


def single_merchant_kpis(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_AS_OF
) -> DataFrame:
    """Load the facts; return KPIs for the most and least requested merchants and an unknown ID."""
    export = Export(spark, folder)
    warehouse = export.working_copy(*CORE_TABLES)
    report = load_facts_only(warehouse, EXTRACT_RUN)
    max_status_key = get_max_key(export.read(STATUS_LOOKUP.table), STATUS_LOOKUP.key)
    masked_release = _OrphanKeyMaskedRelease(
        warehouse.release(),
        report.reloaded_dates,
        report.placeholder_keys,
        max_status_key,
    )
    request_counts_df = stage(
        export.read(KPI_REQUESTS).groupBy("merchant_id").count().dropna()
    )
    extremes = (
        request_counts_df.orderBy(order("count"), "merchant_id").first()
        for order in (F.desc, F.asc)
    )

    def get_merchant_kpis(merchant_id: str) -> DataFrame:
        return compute_single_merchant_kpis(masked_release, merchant_id, as_of).agg(
            F.lit(merchant_id).alias("merchant_id"),
            (F.count("*") > 0).alias("found"),
            *(F.max(name).alias(name) for name in KPI_NAMES),
        )

    merchant_ids = {"nobody", *(row.merchant_id for row in extremes if row)}
    return reduce(
        DataFrame.union,
        map_concurrently(spark, sorted(merchant_ids), get_merchant_kpis),
    )


@dataclass(frozen=True)
class _OrphanKeyMaskedRelease:
    """A release view that stops already orphaned foreign keys from matching keys a load added."""

    release: Release
    reloaded: Collection[date]
    placeholder_keys: range
    last_status: int

    @property
    def spark(self) -> SparkSession:
        return self.release.spark

    def has(self, table: Table) -> bool:
        return self.release.has(table)

    def read(self, table: Table, *, since: date | None = None) -> DataFrame:
        df = self.release.read(table, since=since)
        if table != FACT_PAYMENTS:
            return df
        is_reloaded = in_dates("payment_date", self.reloaded)
        status_fk = F.col(STATUS_LOOKUP.foreign_key)
        new_keys = self.placeholder_keys
        filtered_df = df.filter(
            is_reloaded
            | ~F.col("merchant_fk").between(new_keys.start, new_keys.stop - 1)
        )
        masked_status_fk = F.when(
            is_reloaded | (status_fk <= self.last_status), status_fk
        )
        return filtered_df.withColumn(STATUS_LOOKUP.foreign_key, masked_status_fk)


def orphan_fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair orphaned foreign keys from the extract; return each orphan fact and its outcome."""
    with Export(spark, folder).working_copy(
        PAYMENTS, *STAR_TABLES
    ).transaction() as txn:
        return repair_orphans(txn).selectExpr(
            "payment_id",
            "payment_date",
            "payment_amount",
            "merchant_fk",
            "payment_method_fk",
            "payment_status_fk",
            "if(reason IS NULL, 'repaired', 'quarantined') AS action",
        )


def warehouse_archive(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2024, 2, 1),
    archive_path: str | None = None,
) -> DataFrame:
    """Archive pre-cutoff data; return each merchant version's archive status and fact totals."""
    live_warehouse = Export(spark, folder).working_copy(FACT_PAYMENTS, DIM_MERCHANT)
    archive_warehouse = Warehouse(
        spark, archive_path or new_scratch_path(spark, "archive")
    )
    archive_before(live_warehouse, archive_warehouse, cutoff)
    releases_by_tier = {
        "live": live_warehouse.release(),
        "archived": archive_warehouse.release(),
    }
    version_dfs = (
        release.read(DIM_MERCHANT).select(
            "merchant_pk", "merchant_id", F.lit(tier == "archived").alias("archived")
        )
        for tier, release in releases_by_tier.items()
    )
    result_df = reduce(DataFrame.union, version_dfs)
    for tier, release in releases_by_tier.items():
        volumes_df = (
            release.read(FACT_PAYMENTS).groupBy("merchant_fk").agg(*volume_aggs())
        )
        renamed_df = volumes_df.toDF("merchant_pk", f"{tier}_facts", f"{tier}_amount")
        result_df = result_df.join(renamed_df, "merchant_pk", "left")
    return result_df.fillna(0)
