"""CLI commands that modify the warehouse."""

from __future__ import annotations

import json
from argparse import Namespace
from datetime import date

from tillstar.cli.commands import Commands, payments_option, run_time_option
from tillstar.plans import facts
from tillstar.plans.ledger import refresh_daily_summary
from tillstar.plans.nightly import (
    LoadReport,
    load_extract,
    load_facts_guarded,
    run_nightly,
)
from tillstar.plans.repair import (
    deduplicate_facts,
    fill_placeholders,
    recluster_facts,
    rekey_facts,
    repair_orphans,
    write_timeline,
)
from tillstar.plans.retention import archive_before
from tillstar.plans.setup import initialise
from tillstar.plans.summary import refresh_fact_summary
from tillstar.plans.upsert import apply_partial_delivery
from tillstar.reports.estimates import store_customer_sketches
from tillstar.schema import CORE_TABLES, KPI_REQUESTS, MERCHANTS, PAYMENTS
from tillstar.sources.catalog import Namespaces
from tillstar.sources.export import Export
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import merchants, payments, requests
from tillstar.streaming.batches import read_inbox

REPAIRS = {
    "deduplicate": lambda draft, _: deduplicate_facts(draft),
    "rekey": lambda draft, _: rekey_facts(draft),
    "orphans": lambda draft, _: repair_orphans(draft),
    "recluster": lambda draft, _: recluster_facts(draft),
    "timeline": lambda draft, _: write_timeline(draft),
    "fill-placeholders": fill_placeholders,
}

# Streaming job name -> (start function, table for each input folder). None means CSV input.
STREAMS = {
    "landing": (payments.start_landing, [None]),
    "facts": (payments.start_fact_upsert, [PAYMENTS]),
    "kpis": (payments.start_live_kpis, [PAYMENTS]),
    "history": (merchants.start_history, [MERCHANTS]),
    "matching": (merchants.start_matching, [PAYMENTS, MERCHANTS]),
    "answers": (requests.start_answering, [KPI_REQUESTS]),
}


def init(warehouse: Warehouse, args: Namespace) -> None:
    """Create any missing namespaces and tables."""
    if args.from_export:
        export = Export(warehouse.spark, args.from_export)
        export.working_copy(*CORE_TABLES, location=warehouse.location)
    initialise(
        warehouse, args.run_time, args.namespaces and Namespaces(*args.namespaces)
    )


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Load a delivery of CSV files."""
    report = run_nightly(
        warehouse.spark,
        args.merchants,
        args.payments,
        warehouse.location,
        args.run_time,
        multiline=args.multiline,
        strict=args.strict,
        max_shrink=args.max_shrink,
        all_or_nothing=args.all_or_nothing,
    )
    _print_report(report)


def resume(warehouse: Warehouse, args: Namespace) -> None:
    """Resume a load that stopped after the landing step."""
    report = load_extract(
        warehouse,
        args.run_time,
        max_shrink=args.max_shrink,
        all_or_nothing=args.all_or_nothing,
    )
    _print_report(report)


def reload(warehouse: Warehouse, args: Namespace) -> None:
    """Load new payments from the mirror, unless a date partition would lose too many fact rows."""
    losses, published = load_facts_guarded(
        warehouse, args.run_time, args.max_lost, args.force
    )
    for loss in losses:
        print(json.dumps(loss._asdict(), default=str))
    if not published:
        raise SystemExit(
            "nothing was loaded; --force accepts the loss on the blocking dates"
        )


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Reload a range of payment dates from the mirror."""
    with warehouse.transaction() as draft:
        facts.backfill(draft, args.first, args.last, args.run_time)


def upsert(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert payments from CSV files that contain partial data for a date."""
    with warehouse.transaction() as draft:
        apply_partial_delivery(draft, args.payments, args.run_time)


def summarise(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the daily fact summary and the customer sketches."""
    with warehouse.transaction() as draft:
        if args.of_mirror:
            refresh_daily_summary(draft, draft.read(PAYMENTS))
        else:
            refresh_fact_summary(draft)
        store_customer_sketches(draft)


def archive(warehouse: Warehouse, args: Namespace) -> None:
    """Move old facts and unreferenced merchant versions to an archive warehouse."""
    archive_before(warehouse, Warehouse(warehouse.spark, args.location), args.cutoff)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Start or resume a streaming job."""
    start_job, tables = STREAMS[args.job]
    if len(args.inbox) != len(tables):
        raise SystemExit(f"the {args.job} job reads {len(tables)} folder(s)")
    sources = (
        read_inbox(warehouse.spark, input_path, table) if table else input_path
        for input_path, table in zip(args.inbox, tables)
    )
    start_job(*sources, warehouse, every=args.every).awaitTermination()


def repair(warehouse: Warehouse, args: Namespace) -> None:
    """Repair the stored facts or merchant history."""
    with warehouse.transaction() as draft:
        REPAIRS[args.name](draft, args.run_time)


def restore(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back by republishing an earlier release."""
    warehouse.restore(args.release)


def add_commands(registry: Commands) -> None:
    command = registry.add(init, run_time_option, creates=True)
    command.add_argument(
        "--from-export", help="start from these tables; their files stay in use"
    )
    command.add_argument(
        "--namespaces", nargs=2, metavar=("MIRROR", "STAR"), help="catalog names"
    )

    load_command = registry.add(load, run_time_option, payments_option, creates=True)
    load_command.add_argument(
        "--merchants", required=True, help="a CSV file, folder or pattern"
    )
    load_command.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )
    load_command.add_argument(
        "--strict", action="store_true", help="refuse a delivery with any fault"
    )
    for command in (load_command, registry.add(resume, run_time_option)):
        command.add_argument(
            "--all-or-nothing", action="store_true", help="publish the star once"
        )
        command.add_argument(
            "--max-shrink",
            type=float,
            default=1.0,
            help="the share of facts a date may lose",
        )

    command = registry.add(reload, run_time_option)
    command.add_argument(
        "--max-lost", type=float, default=0.5, help="as a share of a date's facts"
    )
    command.add_argument("--force", action="store_true", help="load whatever is lost")

    command = registry.add(backfill, run_time_option)
    command.add_argument("first", type=date.fromisoformat)
    command.add_argument("last", type=date.fromisoformat)

    registry.add(upsert, run_time_option, payments_option)
    registry.add(summarise).add_argument(
        "--of-mirror",
        action="store_true",
        help="sum all that was ever landed, not the facts",
    )

    command = registry.add(archive)
    command.add_argument(
        "cutoff", type=date.fromisoformat, help="the first date that stays"
    )
    command.add_argument("location", help="the archive's folder")

    command = registry.add(stream, creates=True)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "inbox", nargs="+", help="for matching: the payments', then the records'"
    )
    command.add_argument(
        "--every", help="such as '1 minute'; else it stops once it has caught up"
    )

    registry.add(repair, run_time_option).add_argument("name", choices=REPAIRS)
    registry.add(restore).add_argument("release", type=int)


def _print_report(report: LoadReport) -> None:
    print(json.dumps(report.summary(), default=str))
