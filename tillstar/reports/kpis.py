"""Merchant KPIs: count and amount of all payments and of rejected payments over a trailing week.

The window starts seven days before ``as_of`` and has no upper bound, so it covers eight days plus
any future-dated payments.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import TRAILING_DAYS, day, in_trailing_window, within
from tillstar.functions.figures import KPI_NAMES, amount_or_zero, kpi_sums, total
from tillstar.operators.keys import get_merchant_id_mapping
from tillstar.operators.latest import filter_complete_rows, payment_precedence
from tillstar.reports.star import (
    read_flagged_facts,
    aggregate_kpis_by_merchant,
    aggregate_kpis_by_version,
)
from tillstar.schema import KPI_FIELDS, PAYMENTS, REJECTED
from tillstar.sources.warehouse import TableReader

# Merchants with more versions than this use a join instead of an IN filter on their keys.
MAX_LISTED_KEYS = 1000


def read_recent_facts(
    tables: TableReader, as_of: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Read the facts in the trailing window, with a ``rejected`` flag."""
    return read_flagged_facts(tables, since=as_of - timedelta(days))


def compute_version_kpis(
    tables: TableReader, as_of: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute KPIs per merchant version. Versions with no facts in the window get nulls."""
    version_kpis = aggregate_kpis_by_version(read_recent_facts(tables, as_of, days))
    return get_merchant_id_mapping(tables).join(version_kpis, "merchant_fk", "left")


def merchant_kpis(
    tables: TableReader, as_of: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute KPIs per merchant across all its versions. Inactive merchants get zeros."""
    return (
        compute_version_kpis(tables, as_of, days)
        .groupBy("merchant_id")
        .agg(*kpi_sums())
    )


def compute_single_merchant_kpis(
    tables: TableReader, merchant_id: str, as_of: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute one merchant's KPIs without aggregating the others. An unknown ID returns no rows.

    A filter on its surrogate keys is pushed down to the scan to skip files in other key ranges.
    """
    versions = get_merchant_id_mapping(tables).filter(
        F.col("merchant_id") == merchant_id
    )
    keys = [version.merchant_fk for version in versions.take(MAX_LISTED_KEYS + 1)]
    facts = read_recent_facts(tables, as_of, days)
    candidate_facts = (
        facts.filter(F.col("merchant_fk").isin(keys))
        if len(keys) <= MAX_LISTED_KEYS
        else facts
    )
    version_kpis = versions.join(
        aggregate_kpis_by_version(candidate_facts), "merchant_fk", "left"
    )
    return version_kpis.groupBy("merchant_id").agg(*kpi_sums())


def first_version_gap(
    tables: TableReader, as_of: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute KPIs for each merchant's first version only, plus the count and amount this misses.

    This measures the error a client makes by looking up a merchant as a single dimension row.
    """
    first_version = F.min(F.struct("merchant_fk", *KPI_NAMES)).alias("first")
    first_version_kpis = (
        F.zeroifnull(f"first.{f.name}").cast(f.data_type).alias(f.name)
        for f in KPI_FIELDS
    )
    missed_count = F.col("payments_count") - F.zeroifnull("first.payments_count")
    missed_amount = F.col("payments_amount") - F.zeroifnull("first.payments_amount")
    return (
        compute_version_kpis(tables, as_of, days)
        .groupBy("merchant_id")
        .agg(first_version, *kpi_sums())
        .select(
            "merchant_id",
            F.col("first.merchant_fk").alias("first_pk"),
            *first_version_kpis,
            missed_count.alias("missed_count"),
            amount_or_zero(missed_amount).alias("missed_amount"),
        )
    )


def compute_rolling_kpis(
    tables: TableReader, start_date: date, end_date: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute merchant KPIs for each day from ``start_date`` to ``end_date``, omitting empty windows.

    Unlike the live KPIs, each window ends on its ``as_of`` date.
    """
    facts = read_recent_facts(tables, start_date, days).filter(
        F.col("payment_date") <= day(end_date)
    )
    as_of_dates = F.sequence(
        F.greatest("payment_date", day(start_date)),
        F.least(F.date_add("payment_date", days), day(end_date)),
    )
    # Partition by merchant first so that aggregating the exploded rows needs no further shuffle.
    return (
        aggregate_kpis_by_merchant(facts, tables, "payment_date")
        .repartition("merchant_id")
        .withColumn("as_of", F.explode(as_of_dates))
        .groupBy("merchant_id", "as_of")
        .agg(*kpi_sums())
    )


def late_data_drift(
    tables: TableReader, as_of: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compare each merchant's week ending ``as_of`` as known on that date and as known now.

    Both versions of a payment come from a single aggregation, so the extract is shuffled once.
    """
    payments = filter_complete_rows(tables.read(PAYMENTS).drop("customer_id"), PAYMENTS)
    payment_struct = F.struct(*payment_precedence(payments.columns))
    snapshots = (
        payments.groupBy("payment_id")
        .agg(
            F.max(F.when(F.col("ingestion_date") <= day(as_of), payment_struct)).alias(
                "then"
            ),
            F.max(payment_struct).alias("now"),
        )
        .unpivot([], ["then", "now"], "view", "payment")
        .select("view", "payment.*")
        .filter(within("payment_date", as_of - timedelta(days), as_of))
    )
    snapshot_filters = {name: F.col("view") == name for name in ("then", "now")}
    amount = F.col("payment_amount")
    is_rejected = F.col("status") == REJECTED
    return snapshots.groupBy("merchant_id").agg(
        *(
            F.count_if(cond).alias(f"count_{name}")
            for name, cond in snapshot_filters.items()
        ),
        *(
            total(F.when(cond, amount)).alias(f"amount_{name}")
            for name, cond in snapshot_filters.items()
        ),
        *(
            F.count_if(cond & is_rejected).alias(f"rejected_{name}")
            for name, cond in snapshot_filters.items()
        ),
    )


def rejection_spikes(
    tables: TableReader,
    as_of: date,
    base_days: int = 28,
    factor: int = 2,
    min_rejected: int = 5,
) -> DataFrame:
    """Compare each active merchant's trailing-week rejection rate with the preceding ``base_days``.

    ``alert`` is true when the recent rate is at least ``factor`` times the baseline rate and there
    are at least ``min_rejected`` recent rejections.
    """
    is_recent = in_trailing_window("payment_date", as_of)
    is_rejected = F.col("rejected")
    count_conditions = {
        "recent_count": is_recent,
        "recent_rejected": is_recent & is_rejected,
        "base_count": ~is_recent,
        "base_rejected": ~is_recent & is_rejected,
    }
    # Cross-multiply as decimals to compare the rates exactly and avoid overflow.
    spike_condition = (
        "CAST(recent_rejected AS decimal(18)) * base_count"
        f" >= CAST(base_rejected AS decimal(18)) * recent_count * {factor}"
    )
    return (
        read_recent_facts(tables, as_of, TRAILING_DAYS + base_days)
        .groupBy("merchant_fk")
        .agg(*(F.count_if(cond).alias(name) for name, cond in count_conditions.items()))
        .join(get_merchant_id_mapping(tables), "merchant_fk")
        .groupBy("merchant_id")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .filter("recent_count > 0")
        .selectExpr(
            "merchant_id",
            "recent_count",
            "recent_rejected",
            "recent_rejected / recent_count AS recent_rate",
            "base_count",
            "base_rejected",
            "try_divide(base_rejected, base_count) AS base_rate",
            f"base_count > 0 AND recent_rejected >= {min_rejected} AND {spike_condition} AS alert",
        )
    )
