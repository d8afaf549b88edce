"""Quarantine invalid rows so that they neither fail a load nor get silently dropped.

Like the mirror tables, a batch load's quarantine tables hold only the current delivery, so reruns
create no duplicates. Rows from earlier deliveries remain readable in earlier releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions.records import any_null, missing_reason
from tillstar.schema import QUARANTINE, Field, Table
from tillstar.session import map_concurrently
from tillstar.sources.warehouse import Draft

REASON = Field("reason", "string")


def malformed_table(mirror: Table) -> Table:
    """Return the quarantine table for lines that cannot be parsed with the mirror's schema."""
    fields = (Field("file_name", "string"), Field("raw_line", "string"), REASON)
    return Table(f"malformed_{mirror.name}", QUARANTINE, fields)


def incomplete_table(mirror: Table) -> Table:
    """Return the quarantine table for mirror rows that are missing a required value."""
    return Table(f"incomplete_{mirror.name}", QUARANTINE, (*mirror.fields, REASON))


def find_incomplete_rows(df: DataFrame, mirror: Table) -> DataFrame:
    required = mirror.required_columns
    return df.filter(any_null(required)).withColumn(
        REASON.name, missing_reason(required)
    )


def quarantine_incomplete(draft: Draft, *mirrors: Table) -> None:
    """Write each mirror table's incomplete rows to quarantine, with the reason for each row."""

    def write_quarantine(mirror: Table) -> None:
        draft.replace(
            incomplete_table(mirror), find_incomplete_rows(draft.read(mirror), mirror)
        )

    map_concurrently(draft.spark, mirrors, write_quarantine)
