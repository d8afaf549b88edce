"""Register warehouse tables in the Spark catalog so they can be queried with SQL.

Each table is exposed as a view over its data folders. The warehouse saves its namespace names, and
every job that publishes a release refreshes the views of the tables it changed.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import to_sql_date_list
from tillstar.schema import CORE_TABLES, MIRROR, STAR, Table
from tillstar.session import map_concurrently

if TYPE_CHECKING:
    from tillstar.sources.warehouse import TableManifest, Release, Warehouse

log = logging.getLogger(__name__)

# Release metadata key for the namespace names, and database property for the owning warehouse.
NAMESPACES = "namespaces"
OWNER = "tillstar.warehouse"


class Namespaces(NamedTuple):
    """Catalog database names for the mirror and the star schema."""

    mirror: str = MIRROR.name
    star: str = STAR.name

    def name_of(self, table: Table) -> str:
        return f"{_quote_identifier(self.star if table.namespace == STAR else self.mirror)}.{table.name}"


def register_views(warehouse: Warehouse, namespaces: Namespaces | None = None) -> None:
    """Create any missing namespaces with their comments, and a view for each existing table.

    ``namespaces`` falls back to the names saved in the warehouse, then to the defaults. Call this
    to access the tables from a session that does not share a catalog with the load jobs.
    """
    spark = warehouse.spark
    release = warehouse.release()
    namespaces = namespaces or get_saved_namespaces(release) or Namespaces()
    for name, namespace in zip(namespaces, (MIRROR, STAR)):
        if spark.catalog.databaseExists(_quote_identifier(name)) and not _is_owned(
            name, warehouse
        ):
            log.warning(
                "%s shows the warehouse at %s from now on", name, warehouse.location
            )
        # Dropping a namespace deletes its location, so keep that separate from the table data.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} COMMENT {_quote_literal(namespace.comment)}"
            f" LOCATION {_quote_literal(f'{warehouse.location}/catalog/{namespace.name}')}"
        )
        owner_property = (
            f"{_quote_literal(OWNER)} = {_quote_literal(warehouse.location)}"
        )
        spark.sql(
            f"ALTER DATABASE {_quote_identifier(name)} SET DBPROPERTIES ({owner_property})"
        )
    _create_views(release, namespaces, release.contents)


def get_saved_namespaces(release: Release) -> Namespaces | None:
    return (
        Namespaces(*release.marks[NAMESPACES].split())
        if NAMESPACES in release.marks
        else None
    )


def refresh_views(
    warehouse: Warehouse, release: Release, changed_tables: Collection[str]
) -> None:
    """Point the changed tables' views at a new release, if this warehouse owns the namespaces."""
    namespaces = get_saved_namespaces(release)
    has_core_changes = any(table.name in changed_tables for table in CORE_TABLES)
    if (
        namespaces
        and has_core_changes
        and all(_is_owned(name, warehouse) for name in namespaces)
    ):
        _create_views(release, namespaces, changed_tables)


@contextmanager
def trial_namespaces(spark: SparkSession) -> Iterator[Namespaces]:
    """Yield unique namespace names for a dry run and drop the namespaces on exit."""
    namespaces = Namespaces(*(f"trial_{uuid4().hex}_{name}" for name in Namespaces()))
    try:
        yield namespaces
    finally:
        for name in namespaces:
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def describe_table(
    spark: SparkSession, table: Table, namespaces: Namespaces
) -> DataFrame:
    """Return one row per column of a catalog table, with its type and the table's row count."""
    df = spark.table(namespaces.name_of(table))
    column_types = ", ".join(
        f"{_quote_literal(name)}, {_quote_literal(data_type)}"
        for name, data_type in df.dtypes
    )
    return df.agg(F.count("*").alias("table_rows")).selectExpr(
        f"{_quote_literal(table.name)} AS table_name",
        f"explode(map({column_types})) AS (column_name, data_type)",
        "table_rows",
    )


def _is_owned(database: str, warehouse: Warehouse) -> bool:
    if not warehouse.spark.catalog.databaseExists(_quote_identifier(database)):
        return False
    database_info = warehouse.spark.sql(
        f"DESCRIBE DATABASE EXTENDED {_quote_identifier(database)}"
    )
    return (
        f"({OWNER},{warehouse.location})" in dict(database_info.collect())["Properties"]
    )


def _create_views(
    release: Release, namespaces: Namespaces, table_names: Collection[str]
) -> None:
    statements = [
        f"CREATE OR REPLACE VIEW {namespaces.name_of(table)}"
        f" AS {_build_view_query(table, release.contents_of(table))}"
        for table in CORE_TABLES
        if table.name in table_names
    ]
    map_concurrently(release.spark, statements, release.spark.sql)


def _build_view_query(table: Table, manifest: TableManifest) -> str:
    base_filter = (
        f"{table.day_column} NOT IN ({to_sql_date_list(manifest.days)})"
        if manifest.days
        else "true"
    )
    folder_filters = dict.fromkeys(manifest.folders, base_filter)
    for folder, days in manifest.days_by_folder(manifest.days).items():
        folder_filters[folder] = f"{table.day_column} IN ({to_sql_date_list(days)})"
    typed_nulls = ", ".join(
        f"CAST(NULL AS {f.data_type}) AS {f.name}" for f in table.fields
    )
    scans = (
        f"SELECT {', '.join(table.columns)} FROM parquet.{_quote_identifier(folder)} WHERE {condition}"
        for folder, condition in folder_filters.items()
    )
    return " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
