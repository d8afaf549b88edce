"""Subcommand registration and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime

from tillstar.functions.dates import utc_now, utc_today
from tillstar.sources.warehouse import Warehouse


class Commands:
    """Registry of subcommands. Each handler's name and docstring become its CLI name and help."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._choices = parser.add_subparsers(required=True, metavar="command")

    def add(
        self,
        handler: Callable[[Warehouse, Namespace], None],
        *options: Callable[[ArgumentParser], None],
        creates: bool = False,
    ) -> ArgumentParser:
        """Register a subcommand. It requires an existing warehouse unless ``creates`` is true."""
        command = self._choices.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, creates=creates)
        for add_option in options:
            add_option(command)
        return command


def run_time_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, default=utc_now(), help="UTC"
    )


def as_of_option(command: ArgumentParser) -> None:
    command.add_argument("--as-of", type=date.fromisoformat, default=utc_today())


def payments_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--payments", required=True, help="a CSV file, folder or pattern"
    )


def out_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--out", help="a new folder for the result; else its first rows are shown"
    )
