"""Surrogate key assignment, and lookups between surrogate and natural keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import OPEN_END_DATE, day
from tillstar.operators.joins import broadcast_if_tiny, join_unique
from tillstar.operators.ordering import NumberedRows, number_rows
from tillstar.operators.sizes import coalesce_if_tiny, is_tiny
from tillstar.operators.validity import join_as_of
from tillstar.schema import (
    DIM_MERCHANT,
    FOREIGN_KEYS,
    LOOKUPS,
    MERCHANT_SCD2,
    LookupDimension,
)
from tillstar.sources.warehouse import TableReader


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the highest key assigned so far, or 0 for an empty table."""
    max_row = df.select(key).orderBy(F.desc(key)).first()
    return max_row[0] if max_row else 0


def assign_surrogate_keys(
    new_rows: DataFrame, existing: DataFrame, key: str, order: Sequence[str]
) -> NumberedRows:
    """Assign deterministic keys to new rows in ``order``, after the highest existing key."""
    return number_rows(new_rows, order, key, after=get_max_key(existing, key))


def get_distinct_names(payments: DataFrame, lookup: LookupDimension) -> DataFrame:
    """Return the distinct non-null names in the payments, aliased to the lookup's label column."""
    return payments.select(F.col(lookup.source).alias(lookup.label)).dropna().distinct()


def get_all_lookup_names(
    payments: DataFrame, tables: TableReader, lookups: Sequence[LookupDimension]
) -> DataFrame:
    """Return stored and incoming names per ``lookup``, with any ``key``. Names match exactly."""
    incoming = payments.select(*(lookup.source for lookup in lookups))
    if not is_tiny(incoming):
        incoming = incoming.distinct()
    names = (
        incoming.unpivot([], incoming.columns, "lookup", "name")
        .dropna()
        .withColumn("key", F.lit(None))
    )
    for lookup in lookups:
        existing = tables.read(lookup.table).select(
            F.lit(lookup.source), lookup.label, lookup.key
        )
        names = names.union(existing)
    return names.groupBy("lookup", "name").agg(F.max("key").alias("key"))


def with_lookup_keys(payments: DataFrame, tables: TableReader) -> DataFrame:
    """Add the method and status foreign keys, which are null for names missing from the lookup.

    Name uniqueness is not enforced, so a duplicated name resolves to its lowest key.
    """
    for lookup in LOOKUPS:
        keys = (
            coalesce_if_tiny(tables.read(lookup.table))
            .groupBy(F.col(lookup.label).alias(lookup.source))
            .agg(F.min(lookup.key).alias(lookup.foreign_key))
        )
        payments = payments.join(broadcast_if_tiny(keys), lookup.source, "left")
    return payments


def with_lookup_names(
    facts: DataFrame,
    tables: TableReader,
    lookups: Sequence[LookupDimension] = LOOKUPS,
    how: str = "left",
) -> DataFrame:
    """Add lookup names to the facts. Orphaned rows get null, or are dropped by an inner join."""
    for lookup in lookups:
        names = tables.read(lookup.table).selectExpr(
            f"{lookup.key} AS {lookup.foreign_key}",
            f"{lookup.label} AS {lookup.source}",
        )
        facts = facts.join(broadcast_if_tiny(names), lookup.foreign_key, how)
    return facts


def with_merchant_key(
    payments: DataFrame,
    tables: TableReader,
    how: str = "left",
    *,
    days: Collection[date] | None = None,
    keys_like: DataFrame | None = None,
    open_ended: bool = False,
) -> DataFrame:
    """Add ``merchant_fk`` for the version valid on the payment date, using ``join_as_of``.

    If ``open_ended`` is set, current versions also match dates after their stored end date.
    """
    versions = tables.read(DIM_MERCHANT)
    if open_ended:
        end_date = F.coalesce(
            F.nullif(F.col("to_date"), day(OPEN_END_DATE)), day(date.max)
        )
        versions = versions.withColumn("to_date", end_date)
    joined = join_as_of(
        payments,
        versions,
        MERCHANT_SCD2,
        "payment_date",
        how,
        days=days,
        keys_like=keys_like,
    )
    return joined.withColumnRenamed("version", "merchant_fk").drop("matches")


def get_merchant_id_mapping(tables: TableReader) -> DataFrame:
    """Return the mapping from ``merchant_fk`` to ``merchant_id``."""
    return tables.read(DIM_MERCHANT).selectExpr(
        "merchant_pk AS merchant_fk", "merchant_id"
    )


def with_merchant_id(
    facts: DataFrame, tables: TableReader, how: str = "inner"
) -> DataFrame:
    """Add ``merchant_id`` to the facts. Orphaned rows are dropped, or get null in a left join."""
    return join_unique(facts, get_merchant_id_mapping(tables), ["merchant_fk"], how)


def flag_orphaned_facts(facts: DataFrame, tables: TableReader) -> DataFrame:
    """Flag each unmatched foreign key in a ``dangling`` struct, and set ``is_orphan`` if any is."""
    joined = facts
    for key, parent in FOREIGN_KEYS.items():
        parent_keys = tables.read(parent).selectExpr(
            f"{parent.unique[0]} AS {key}", f"true AS has_{key}"
        )
        joined = join_unique(joined, parent_keys, [key], keys_like=facts)
    flags = (F.isnull(f"has_{key}").alias(key) for key in FOREIGN_KEYS)
    is_orphan = F.expr(" OR ".join(f"has_{key} IS NULL" for key in FOREIGN_KEYS)).alias(
        "is_orphan"
    )
    return joined.select(*facts.columns, F.struct(*flags).alias("dangling"), is_orphan)
