"""Star schema queries: the denormalized payment view and the base aggregates for most reports.

A fact is attributed to the merchant version its foreign key references, regardless of that
version's validity dates. Facts are pre-aggregated by key to avoid skew, so the dimension join
processes one row per version rather than every payment of the largest merchant.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.figures import kpi_contributions, kpi_sums, total
from tillstar.operators.joins import broadcast_if_tiny, join_unique
from tillstar.operators.keys import get_merchant_id_mapping, with_lookup_names
from tillstar.operators.latest import get_max_row_per_key
from tillstar.schema import (
    DIM_MERCHANT,
    FACT_PAYMENTS,
    MERCHANT_SCD2,
    REJECTED,
    STATUS_LOOKUP,
    LookupDimension,
)
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader


def with_lookup_flag(
    facts: DataFrame,
    tables: TableReader,
    lookup: LookupDimension,
    label: str,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, true if the foreign key maps to exactly ``label`` (false for orphans)."""
    matching_keys = (
        tables.read(lookup.table)
        .filter(F.col(lookup.label) == label)
        .select(lookup.key)
    )
    join_condition = F.col(lookup.foreign_key) == F.col(lookup.key)
    joined = facts.join(broadcast_if_tiny(matching_keys), join_condition, "left")
    return joined.withColumn(flag_col, F.isnotnull(lookup.key)).drop(lookup.key)


def read_flagged_facts(tables: TableReader, since: date | None = None) -> DataFrame:
    """Read the facts, optionally from ``since`` onwards, and add a ``rejected`` flag."""
    return with_lookup_flag(
        tables.read(FACT_PAYMENTS, since=since),
        tables,
        STATUS_LOOKUP,
        REJECTED,
        "rejected",
    )


def aggregate_kpis_by_version(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate flagged facts into the four KPIs by ``merchant_fk`` and ``group_cols``."""
    contributions = facts.select(
        "merchant_fk", *group_cols, *kpi_contributions(F.col("rejected"))
    )
    return contributions.groupBy("merchant_fk", *group_cols).agg(*kpi_sums())


def aggregate_kpis_by_merchant(
    facts: DataFrame, tables: TableReader, *group_cols: str
) -> DataFrame:
    """Aggregate flagged facts into the four KPIs by ``merchant_id`` and ``group_cols``."""
    version_kpis = aggregate_kpis_by_version(facts, *group_cols).join(
        get_merchant_id_mapping(tables), "merchant_fk"
    )
    return version_kpis.groupBy("merchant_id", *group_cols).agg(*kpi_sums())


def volume_aggs() -> list[Column]:
    """Return aggregate expressions for the row count (``facts``) and total ``amount``."""
    return [F.count("*").alias("facts"), total("payment_amount").alias("amount")]


def volume_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the results of ``volume_aggs``."""
    return [F.sum("facts").alias("facts"), total("amount").alias("amount")]


def aggregate_volume_by_merchant(
    facts: DataFrame, tables: TableReader, **group_exprs: Column
) -> DataFrame:
    """Aggregate the fact count and amount by ``merchant_id`` and the named ``group_exprs``."""
    group_cols = (expr.alias(name) for name, expr in group_exprs.items())
    version_volumes = facts.groupBy("merchant_fk", *group_cols).agg(*volume_aggs())
    joined = version_volumes.join(get_merchant_id_mapping(tables), "merchant_fk")
    return joined.groupBy("merchant_id", *group_exprs).agg(*volume_rollup_aggs())


def get_latest_names(versions: DataFrame) -> DataFrame:
    """Return each merchant's name from the version with the latest ``to_date``."""
    order_cols = ("to_date", "from_date", "merchant_pk")
    name_history = versions.select("merchant_id", "merchant_name", *order_cols)
    return get_max_row_per_key(name_history, ["merchant_id"], order_cols).drop(
        *order_cols
    )


def payment_view(tables: TableReader) -> DataFrame:
    """Join facts to their point-in-time merchant details, latest merchant name, method and status.

    Facts with an orphaned foreign key are dropped.
    """
    versions = tables.read(DIM_MERCHANT)
    latest_names = get_latest_names(versions).withColumnRenamed(
        "merchant_name", "latest_merchant_name"
    )
    details = versions.selectExpr(
        "merchant_pk AS merchant_fk", "merchant_id", *MERCHANT_SCD2.attributes
    )
    merchants = stage(join_unique(details, latest_names, ["merchant_id"]))
    facts = tables.read(FACT_PAYMENTS).drop("ingestion_date", "sys_loading_date")
    joined = join_unique(facts, merchants, ["merchant_fk"], "inner")
    return with_lookup_names(joined, tables, how="inner").select(
        "payment_id",
        "payment_date",
        "payment_amount",
        "merchant_id",
        *MERCHANT_SCD2.attributes,
        "payment_method",
        "status",
        "latest_merchant_name",
    )


def payment_mix(tables: TableReader) -> DataFrame:
    """Aggregate volume and active merchants by month, method and status, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotal nulls from nulls caused
    by orphaned keys. The cube runs on pre-aggregated totals per key rather than on the raw facts.
    """
    foreign_keys = ("merchant_fk", "payment_method_fk", "payment_status_fk")
    month = F.trunc("payment_date", "month").alias("month_start")
    monthly_volumes = (
        tables.read(FACT_PAYMENTS).groupBy(month, *foreign_keys).agg(*volume_aggs())
    )
    cube_cols = ("month_start", "payment_method", "status")
    return (
        with_lookup_names(
            monthly_volumes.join(
                get_merchant_id_mapping(tables), "merchant_fk", "left"
            ),
            tables,
        )
        .cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *volume_rollup_aggs(),
            F.count_distinct("merchant_id").alias("merchants"),
        )
        .select("rolled_up", *cube_cols, "facts", "amount", "merchants")
    )
