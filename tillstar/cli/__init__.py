"""Load, repair and query a merchant-payments warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tillstar.cli import reading, writing
from tillstar.cli.commands import Commands
from tillstar.plans.guards import DeliveryValidationError
from tillstar.session import build_session
from tillstar.sources.warehouse import PublishConflictError, Warehouse


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstar", description=__doc__)
    parser.add_argument("warehouse", help="the warehouse's folder")
    registry = Commands(parser)
    writing.add_commands(registry)
    reading.add_commands(registry)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse)
    if not args.creates and not warehouse.release().number:
        raise SystemExit(f"there is no warehouse at {warehouse.location}")
    try:
        args.run(warehouse, args)
    except DeliveryValidationError as error:
        raise SystemExit(f"the delivery was refused: {error}") from error
    except PublishConflictError as error:
        raise SystemExit(f"run the command again, because {error}") from error
