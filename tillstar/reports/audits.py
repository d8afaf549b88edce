"""Data quality audits for declared table constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.figures import total
from tillstar.functions.records import lower_ascii
from tillstar.operators.constraints import find_key_conflicts, profile_columns
from tillstar.operators.joins import join_unique
from tillstar.operators.keys import flag_orphaned_facts
from tillstar.schema import (
    CORE_TABLES,
    FACT_PAYMENTS,
    FOREIGN_KEYS,
    MERCHANTS,
    PAYMENTS,
    Table,
)
from tillstar.session import map_concurrently
from tillstar.sources.delivery import is_invalid, parse_lines
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader


def count_column_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Count null and invalid values per column in a delivery's data lines.

    Lines that do not split into the table's fields cannot be validated by column and are excluded.
    """
    counts = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.required).alias("required"),
            F.expr("count(text) AS checked"),
            F.expr(f"count(text) - count(text.{field.name}) AS nulls"),
            F.count_if(is_invalid(field.name)).alias("invalid"),
        )
        for field in table.fields
    )
    return (
        parse_lines(lines, table)
        .agg(F.array(*counts).alias("counts"))
        .select(F.lit(table.name).alias("source"), F.inline("counts"))
        .withColumn("violations", F.expr("invalid + if(required, nulls, 0)"))
    )


def key_violations(
    tables: TableReader, audited: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Find duplicate values of declared unique keys. ``distinct_rows`` is 1 for exact duplicates."""

    def find_violations(table_and_key: tuple[Table, str]) -> DataFrame:
        table, key = table_and_key
        return find_key_conflicts(tables.read(table), [key]).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key}' AS column_name",
            f"string({key}) AS key_value",
            "row_count",
            "distinct_rows",
        )

    unique_keys = [(table, key) for table in audited for key in table.unique]
    return reduce(
        DataFrame.union, map_concurrently(tables.spark, unique_keys, find_violations)
    )


def orphaned_facts(tables: TableReader) -> DataFrame:
    """Return one row per fact and foreign key that has no matching dimension row."""
    output_cols = ("payment_id", "payment_date", "payment_amount")
    stack_args = ", ".join(f"'{key}', {key}, dangling.{key}" for key in FOREIGN_KEYS)
    return (
        flag_orphaned_facts(
            tables.read(FACT_PAYMENTS).select(*output_cols, *FOREIGN_KEYS), tables
        )
        .filter("is_orphan")
        .selectExpr(
            *output_cols,
            f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (fk_column, fk_value, dangles)",
        )
        .filter("dangles")
        .drop("dangles")
    )


def column_profiles(
    tables: TableReader, profiled: Sequence[Table] = (PAYMENTS, MERCHANTS)
) -> DataFrame:
    """Profile every column of the given tables (both mirror tables by default)."""
    profiles = (
        profile_columns(tables.read(table)).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in profiled
    )
    return reduce(DataFrame.union, profiles)


def spelling_variants(
    tables: TableReader,
    columns: Sequence[str] = ("merchant_id", "payment_method", "status"),
) -> DataFrame:
    """Find mirrored values that differ from a more frequent one only in case or surrounding spaces.

    Loads match strings exactly, so each ``variant`` creates its own placeholder merchant or lookup
    entry, and its rows are missing from the KPIs of the ``usual`` spelling.
    """
    counts = stage(
        tables.read(PAYMENTS)
        .unpivot("payment_amount", list(columns), "column_name", "variant")
        .filter("variant IS NOT NULL")
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("row_count"), total("payment_amount").alias("amount"))
        .withColumn("plain", lower_ascii(F.trim("variant")))
    )
    group_keys = ["column_name", "plain"]
    most_frequent = F.expr(
        "min(struct(-row_count AS rarity, variant)).variant AS usual"
    )
    return (
        join_unique(counts, counts.groupBy(*group_keys).agg(most_frequent), group_keys)
        .filter("variant != usual")
        .select("column_name", "variant", "usual", "row_count", "amount")
    )
