"""Create the warehouse tables and namespaces."""

from __future__ import annotations

from datetime import datetime

from tillstar.plans.watermark import seed_watermark
from tillstar.schema import MIRROR_TABLES, STAR_TABLES
from tillstar.sources import catalog
from tillstar.sources.catalog import Namespaces
from tillstar.sources.warehouse import Draft, Warehouse


def create_mirror(draft: Draft, run_time: datetime) -> None:
    for table in MIRROR_TABLES:
        draft.create(table)
    seed_watermark(draft, run_time)


def create_star_schema(draft: Draft) -> None:
    for table in STAR_TABLES:
        draft.create(table)


def create_tables(warehouse: Warehouse, run_time: datetime) -> None:
    """Create the seven tables and the control row if missing, leaving existing ones unchanged."""
    with warehouse.transaction() as draft:
        create_mirror(draft, run_time)
        create_star_schema(draft)


def create_namespaces(
    warehouse: Warehouse, namespaces: Namespaces | None = None
) -> None:
    """Register the tables in the catalog and save the namespaces so later jobs keep them current.

    Defaults to the warehouse's previously saved namespaces, falling back to the standard ones.
    """
    with warehouse.transaction() as draft:
        resolved = namespaces or catalog.get_saved_namespaces(draft) or Namespaces()
        draft.marks[catalog.NAMESPACES] = " ".join(resolved)
    catalog.register_views(warehouse)


def initialise(
    warehouse: Warehouse, run_time: datetime, namespaces: Namespaces | None = None
) -> None:
    """Create the two namespaces, the seven tables and the control row if they do not exist."""
    create_tables(warehouse, run_time)
    create_namespaces(warehouse, namespaces)
