"""CLI commands that read the warehouse without modifying it."""

from __future__ import annotations

import json
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillstar.cli.commands import Commands, as_of_option, out_option
from tillstar.functions.dates import TRAILING_DAYS
from tillstar.models import forecast, rejection, segments
from tillstar.reports import (
    audits,
    estimates,
    history,
    identity,
    kpis,
    loads,
    merchants,
    payments,
    serving,
    star,
)
from tillstar.schema import KPI_REQUESTS, STAR_TABLES
from tillstar.sources import catalog
from tillstar.sources.database import open_database
from tillstar.sources.warehouse import Warehouse

REPORTS = {
    "repeated-keys": audits.key_violations,
    "orphaned-facts": audits.orphaned_facts,
    "column-profiles": audits.column_profiles,
    "spelling-variants": audits.spelling_variants,
    "history-findings": history.history_findings,
    "change-log": history.change_log,
    "key-resolution": loads.key_resolution,
    "reload-preview": loads.reload_preview,
    "skipped-payments": loads.skipped_payments,
    "reconciliation": loads.reconciliation,
    "payment-view": star.payment_view,
    "payment-mix": star.payment_mix,
    "weekly-trend": merchants.weekly_trend,
    "cohort-retention": merchants.cohort_retention,
    "concentration": merchants.concentration,
    "top-rejected": merchants.top_rejected,
    "identity-groups": identity.identity_groups,
    "near-duplicates": identity.near_duplicates,
    "ingestion-lags": payments.ingestion_lags,
    "status-transitions": payments.status_transitions,
    "duplicate-charges": payments.duplicate_charges,
    "recoveries": payments.recoveries,
    "amount-outliers": payments.amount_outliers,
    "audit-sample": payments.audit_sample,
    "amount-quantiles": estimates.amount_quantiles,
    "dominant-keys": estimates.dominant_keys,
    "propagated-risk": rejection.propagated_risk,
    "segments": segments.segment_merchants,
}
DATED_REPORTS = {
    "kpis": kpis.merchant_kpis,
    "first-version-gap": kpis.first_version_gap,
    "late-data-drift": kpis.late_data_drift,
    "rejection-spikes": kpis.rejection_spikes,
    "activity-spells": merchants.activity_spells,
    "trailing-customers": estimates.trailing_customers,
    "forecast": forecast.forecast_week,
}


def merchant(warehouse: Warehouse, args: Namespace) -> None:
    """Print one merchant's four KPIs as JSON."""
    kpis_df = kpis.compute_single_merchant_kpis(
        warehouse.release(), args.merchant_id, args.as_of, args.days
    )
    documents = serving.build_kpi_documents(kpis_df).collect()
    if not documents:
        raise SystemExit(f"no merchant has the id {args.merchant_id}")
    for document in documents:
        print(document.body)


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Write every merchant's KPIs as JSON Lines, overwriting the previous export."""
    serving.export_documents(warehouse.release(), args.as_of, args.folder, args.parts)


def answer(warehouse: Warehouse, args: Namespace) -> None:
    """Build responses for a Parquet table of KPI requests."""
    requests_df = warehouse.spark.read.schema(KPI_REQUESTS.ddl).parquet(args.requests)
    _write_or_show(serving.build_responses(requests_df, warehouse.release()), args.out)


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report."""
    release = warehouse.release(args.release)
    if args.name in DATED_REPORTS:
        _write_or_show(DATED_REPORTS[args.name](release, args.as_of), args.out)
    else:
        _write_or_show(REPORTS[args.name](release), args.out)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query over tables such as merchants.fact_payments."""
    catalog.register_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.query), args.out)


def changes(warehouse: Warehouse, args: Namespace) -> None:
    """List the fact rows added or removed since a release."""
    _write_or_show(
        loads.compute_fact_changes(warehouse.release(args.since), warehouse.release()),
        args.out,
    )


def transfer(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the star schema to an SQL database."""
    release = warehouse.release()
    jdbc_options = json.loads(args.options.read_text()) if args.options else {}
    with open_database(warehouse.spark, args.url, jdbc_options) as database:
        for table in STAR_TABLES:
            database.write(table, release.read(table))


def releases(warehouse: Warehouse, args: Namespace) -> None:
    """List the latest releases and the tables each one changed."""
    release = warehouse.release()
    for _ in range(min(args.last, release.number)):
        previous_release = warehouse.release(release.number - 1)
        print(release.number, *sorted(release.changed_since(previous_release)))
        release = previous_release


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders referenced only by old releases."""
    for folder in warehouse.unused_folders(args.keep):
        print(folder)


def add_commands(registry: Commands) -> None:
    command = registry.add(merchant, as_of_option)
    command.add_argument("merchant_id")
    command.add_argument("--days", type=int, default=TRAILING_DAYS)

    command = registry.add(export, as_of_option)
    command.add_argument("folder")
    command.add_argument("--parts", type=int, default=8, help="the number of files")

    registry.add(answer, out_option).add_argument("requests")

    command = registry.add(report, as_of_option, out_option)
    reports = {**DATED_REPORTS, **REPORTS}
    command.add_argument(
        "name", choices=reports, metavar="name", help="one of those below"
    )
    command.epilog = "\n".join(
        f"{name:20}{_get_doc_summary(report_fn)}" for name, report_fn in reports.items()
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.add_argument(
        "--release", type=int, help="read this release instead of the latest"
    )

    registry.add(sql, out_option).add_argument("query")
    registry.add(changes, out_option).add_argument("since", type=int)

    command = registry.add(transfer)
    command.add_argument("url", help="a JDBC URL")
    command.add_argument(
        "--options", type=Path, help="a JSON file of JDBC options, such as user"
    )

    registry.add(releases).add_argument("--last", type=int, default=20)

    command = registry.add(unused)
    command.add_argument(
        "--keep", type=int, required=True, help="how many releases stay readable"
    )


def _get_doc_summary(report_fn: Callable[..., DataFrame]) -> str:
    return (report_fn.__doc__ or "").partition("\n")[0]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
