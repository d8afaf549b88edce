"""Dry runs of the loads: each runs on a working copy and returns the resulting state."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import day, in_dates
from tillstar.functions.figures import kpi_sums, total
from tillstar.operators.joins import join_unique
from tillstar.operators.keys import get_max_key, with_lookup_names, with_merchant_id
from tillstar.plans import dimensions
from tillstar.plans.facts import backfill
from tillstar.plans.ledger import DAILY_SUMMARY, refresh_daily_summary
from tillstar.plans.nightly import (
    LoadReport,
    LoadStopped,
    Step,
    load_extract,
    load_facts_only,
    run_nightly,
    stop_at,
)
from tillstar.plans.quarantine import quarantine_incomplete
from tillstar.plans.rebuild import build_star_schema, run_catch_up_loads
from tillstar.plans.upsert import FACT_CHANGES, upsert_facts
from tillstar.plans.watermark import get_changed_dates, is_new, read_watermark
from tillstar.queries.periods import (
    DELIVERY_RUN,
    EXTRACT_AS_OF,
    EXTRACT_RUN,
    STAR_AS_OF,
)
from tillstar.reports.history import shown_versions
from tillstar.reports.kpis import merchant_kpis, read_recent_facts
from tillstar.reports.loads import compute_fact_changes
from tillstar.reports.star import aggregate_kpis_by_version, volume_aggs
from tillstar.schema import (
    CORE_TABLES,
    DIM_MERCHANT,
    FACT_PAYMENTS,
    LOOKUPS,
    MANAGE_SOURCES,
    MERCHANT_SCD2,
    MERCHANTS,
    MERCHANTS_CSV,
    PAYMENTS,
    PAYMENTS_CSV,
    STAR_TABLES,
    TOTAL_TYPE,
    UNKNOWN,
    UNRESOLVED_KEY,
)
from tillstar.session import map_concurrently
from tillstar.sources.archive import restore_delivery
from tillstar.sources.export import Export
from tillstar.sources.scratch import create_small_df
from tillstar.sources.warehouse import Release, Warehouse

PAYMENT_VALUES = ("payment_method", "status", "payment_date", "payment_amount")
WEEKLY_CUTOFFS = tuple(
    EXTRACT_AS_OF - timedelta(weeks=weeks_ago) for weeks_ago in (4, 3, 2, 1, 0)
)


def apply_delivery(
    export: Export, warehouse: Warehouse, run_time: datetime
) -> LoadReport:
    """Restore the export's archived CSV files and run the nightly load on them."""
    archives = (export.read(MERCHANTS_CSV), export.read(PAYMENTS_CSV))
    merchants_path, payments_path = map_concurrently(
        export.spark, archives, restore_delivery
    )
    return run_nightly(
        export.spark,
        merchants_path,
        payments_path,
        warehouse.location,
        run_time,
        by_name=False,
    )


def _references_new_placeholder(report: LoadReport) -> Column:
    keys = report.placeholder_keys
    return F.col("merchant_fk").between(keys.start, keys.stop - 1)


def warehouse_nightly_run(
    spark: SparkSession, folder: str, run_time: datetime = DELIVERY_RUN
) -> DataFrame:
    """Apply the CSV delivery to the existing warehouse and return the loaded facts, denormalised.

    ``inferred`` flags facts that required a new placeholder merchant.
    """
    export = Export(spark, folder)
    warehouse = export.working_copy(*STAR_TABLES, MANAGE_SOURCES)
    report = apply_delivery(export, warehouse, run_time)
    release = warehouse.release()
    loaded_facts = release.read(FACT_PAYMENTS, report.reloaded_dates)
    is_inferred = _references_new_placeholder(report)
    return with_lookup_names(with_merchant_id(loaded_facts, release), release).select(
        "payment_id", "merchant_id", *PAYMENT_VALUES, is_inferred.alias("inferred")
    )


def warehouse_first_load(
    spark: SparkSession, folder: str, run_time: datetime = DELIVERY_RUN
) -> DataFrame:
    """Apply the CSV delivery to an empty warehouse and return facts with merchant attributes."""
    export = Export(spark, folder)
    warehouse = export.working_copy()
    apply_delivery(export, warehouse, run_time)
    release = warehouse.release()
    merchant_cols = ("merchant_id", *MERCHANT_SCD2.attributes)
    versions = release.read(DIM_MERCHANT).selectExpr(
        "merchant_pk AS merchant_fk", *merchant_cols
    )
    facts = join_unique(release.read(FACT_PAYMENTS), versions, ["merchant_fk"])
    return with_lookup_names(facts, release).select(
        "payment_id", *merchant_cols, *PAYMENT_VALUES
    )


def warehouse_restart_after_stop(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Interrupt the load twice, complete it, then rerun it.

    Returns the fact count and total amount per date, with the watermark.
    """
    location = Export(spark, folder).working_copy(*CORE_TABLES).location
    for step in (Step.DIMENSIONS_WRITTEN, Step.FACTS_WRITTEN):
        with suppress(LoadStopped):
            load_extract(Warehouse(spark, location), run_time, on_step=stop_at(step))
    for _ in ("finish", "rerun"):
        load_extract(Warehouse(spark, location), run_time)
    release = Warehouse(spark, location).release()
    daily_volumes = (
        release.read(FACT_PAYMENTS).groupBy("payment_date").agg(*volume_aggs())
    )
    return daily_volumes.withColumn("watermark", day(read_watermark(release)))


def atomic_warehouse_publish(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Summarise the KPIs visible at each ``moment`` of a load that is rolled back and retried.

    The first attempt is aborted after all writes but before publishing, so ``before``,
    ``written`` and ``rolled_back`` are identical and only ``published`` differs.
    """
    warehouse = Export(spark, folder).working_copy(*CORE_TABLES)
    snapshots = {"before": warehouse.release()}

    def snapshot_and_abort(step: Step) -> None:
        if step is Step.ALL_WRITTEN:
            snapshots["written"] = warehouse.release()
            raise LoadStopped(step.value)

    run_load = partial(load_extract, warehouse, run_time, all_or_nothing=True)
    with suppress(LoadStopped):
        run_load(on_step=snapshot_and_abort)
    snapshots["rolled_back"] = warehouse.release()
    run_load()
    snapshots["published"] = warehouse.release()
    summaries = (
        _summarise_release(release).select(F.lit(phase).alias("moment"), "*")
        for phase, release in snapshots.items()
    )
    return reduce(DataFrame.union, summaries)


def _summarise_release(release: Release) -> DataFrame:
    watermark = read_watermark(release)
    return (
        merchant_kpis(release, as_of=watermark)
        .agg(F.count("*").alias("merchants"), *kpi_sums())
        .select(
            F.lit(release.number).alias("release"),
            day(watermark).alias("watermark"),
            release.read(FACT_PAYMENTS).agg(F.count("*")).scalar().alias("facts"),
            "*",
        )
    )


def dimension_load(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Load the three dimensions from the extract and return the resulting merchant history."""
    warehouse = Export(spark, folder).working_copy(*CORE_TABLES)
    with warehouse.transaction() as txn:
        quarantine_incomplete(txn, MERCHANTS)
        dimensions.load_dimensions(txn, run_time)
    return shown_versions(warehouse.release().read(DIM_MERCHANT))


def lookup_dimensions_load(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Extend both lookups from new payments and return their members with an ``added`` flag."""
    export = Export(spark, folder)
    warehouse = export.working_copy(*CORE_TABLES)
    with warehouse.transaction() as txn:
        dimensions.load_lookups(txn, run_time)
    release = warehouse.release()
    methods, statuses = (
        release.read(lookup.table).selectExpr(
            f"'{lookup.source}' AS dimension",
            f"{lookup.key} AS member_pk",
            f"{lookup.label} AS member_name",
            f"{lookup.key} > {get_max_key(export.read(lookup.table), lookup.key)} AS added",
        )
        for lookup in LOOKUPS
    )
    return methods.union(statuses)


def late_merchant_placeholders(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Add placeholders for all payment rows on changed dates that match no merchant version.

    Returns each placeholder with its payment row count.
    """
    warehouse = Export(spark, folder).working_copy(*CORE_TABLES)
    with warehouse.transaction() as txn:
        payments = txn.read(PAYMENTS)
        date_filter = in_dates(
            "payment_date", get_changed_dates(payments, read_watermark(txn))
        )
        placeholders = dimensions.add_placeholders(
            txn, payments.filter(date_filter), run_time
        ).rows
    non_audit_cols = (field.name for field in DIM_MERCHANT.fields if not field.stamped)
    return shown_versions(
        placeholders.selectExpr(*non_audit_cols, "row_count AS payment_rows")
    )


def fact_incremental_load(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Run the fact load and return all facts, reporting new placeholder keys as -1.

    Retained facts are joined to the pre-load lookups, so a dangling foreign key still resolves to
    null even if the load assigns that key to a new member.
    """
    export = Export(spark, folder)
    warehouse = export.working_copy(*CORE_TABLES)
    report = load_facts_only(warehouse, run_time)
    release = warehouse.release()
    facts = release.read(FACT_PAYMENTS)
    is_reloaded = in_dates("payment_date", report.reloaded_dates)
    output_key = F.when(_references_new_placeholder(report), UNRESOLVED_KEY).otherwise(
        F.col("merchant_fk")
    )
    loaded_facts = with_lookup_names(
        facts.filter(is_reloaded).withColumn("merchant_fk", output_key), release
    )
    retained_facts = with_lookup_names(facts.filter(~is_reloaded), export)
    output_cols = ("payment_id", "merchant_fk", *PAYMENT_VALUES, "ingestion_date")
    return loaded_facts.union(retained_facts).select(*output_cols)


def load_report(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Run the fact load and return its write metrics as a single row."""
    report = load_facts_only(Export(spark, folder).working_copy(*CORE_TABLES), run_time)
    counts = (
        report.rows_quarantined,
        report.methods_added,
        report.statuses_added,
        len(report.reloaded_dates),
        report.facts_deleted,
        report.facts_inserted,
    )
    return create_small_df(
        spark,
        [(*counts, report.watermark_before, report.watermark_after)],
        "rows_quarantined bigint, methods_added bigint, statuses_added bigint,"
        " dates_reloaded bigint, facts_deleted bigint, facts_inserted bigint,"
        " watermark_before date, watermark_after date",
    )


def fact_load_changes(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Run the fact load and return net inserts and deletes, ignoring facts rewritten unchanged."""
    warehouse = Export(spark, folder).working_copy(*CORE_TABLES)
    previous_release = warehouse.release()
    load_facts_only(warehouse, run_time)
    return compute_fact_changes(previous_release, warehouse.release())


def weekly_catch_up_loads(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Load the extract into an empty warehouse one cutoff at a time and return one row per run."""
    export = Export(spark, folder)
    warehouse = export.working_copy()
    runs = [
        (
            cutoff,
            report.watermark_after,
            len(report.reloaded_dates),
            report.facts_deleted,
            report.facts_inserted,
            *warehouse.release().read(FACT_PAYMENTS).agg(*volume_aggs()).first(),
        )
        for cutoff, report in zip(
            cutoffs, run_catch_up_loads(warehouse, export, cutoffs, EXTRACT_RUN)
        )
    ]
    return create_small_df(
        spark,
        runs,
        "cutoff date, watermark date, dates_reloaded bigint, facts_deleted bigint,"
        f" facts_inserted bigint, facts bigint, amount {TOTAL_TYPE}",
    )


def date_range_backfill(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 2, 1),
    end: date = date(2024, 2, 14),
) -> DataFrame:
    """Backfill a payment date range and return change counts and amounts per affected date."""
    export = Export(spark, folder)
    warehouse = export.working_copy(PAYMENTS, *STAR_TABLES)
    with warehouse.transaction() as txn:
        result = backfill(txn, start, end, EXTRACT_RUN)
    affected_dates = {*result.deleted, *result.inserted}
    changes = create_small_df(
        spark,
        (
            (dt, result.deleted.get(dt, 0), result.inserted.get(dt, 0))
            for dt in affected_dates
        ),
        "payment_date date, facts_deleted bigint, facts_inserted bigint",
    )
    for amount_col, tables in (
        ("amount_before", export),
        ("amount_after", warehouse.release()),
    ):
        facts = tables.read(FACT_PAYMENTS).filter(
            in_dates("payment_date", affected_dates)
        )
        amounts = facts.groupBy("payment_date").agg(
            total("payment_amount").alias(amount_col)
        )
        changes = changes.join(amounts, "payment_date", "left").fillna(0, [amount_col])
    return changes


def fact_upsert_by_id(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_RUN
) -> DataFrame:
    """Upsert the extract into the fact table by payment ID and return the change feed."""
    warehouse = Export(spark, folder).working_copy(PAYMENTS, *STAR_TABLES)
    with warehouse.transaction() as txn:
        upsert_facts(txn, run_time)
    return warehouse.release().read(FACT_CHANGES)


def daily_summary_refresh(
    spark: SparkSession, folder: str, as_of: date = STAR_AS_OF
) -> DataFrame:
    """Build the daily summary up to ``as_of``, then refresh it with the remaining payments."""
    export = Export(spark, folder)
    payments = export.read(PAYMENTS)
    warehouse = export.working_copy()
    is_incremental = is_new(as_of) | F.isnull("ingestion_date")
    for batch in (payments.filter(~is_incremental), payments.filter(is_incremental)):
        with warehouse.transaction() as txn:
            refresh_daily_summary(txn, batch)
    return warehouse.release().read(DAILY_SUMMARY)


def extract_to_merchant_kpis(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_AS_OF
) -> DataFrame:
    """Build the star schema from the extract alone.

    Returns each merchant's name, version count and KPIs.
    """
    warehouse = Export(spark, folder).working_copy(MERCHANTS, PAYMENTS)
    with warehouse.transaction() as txn:
        source_version_count = build_star_schema(txn, EXTRACT_RUN)
    release = warehouse.release()
    is_from_source = F.col("merchant_pk") <= source_version_count
    latest_version = F.max(
        F.when(is_from_source, F.struct("from_date", "merchant_name"))
    )
    name = F.when(F.isnull(latest_version), UNKNOWN).otherwise(
        latest_version["merchant_name"]
    )
    version_kpis = aggregate_kpis_by_version(read_recent_facts(release, as_of))
    return (
        release.read(DIM_MERCHANT)
        .join(version_kpis, F.expr("merchant_pk = merchant_fk"), "left")
        .groupBy("merchant_id")
        .agg(
            name.alias("merchant_name"),
            F.count_if(is_from_source).alias("versions"),
            *kpi_sums(),
        )
    )
