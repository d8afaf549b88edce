"""Column expressions for exact monetary totals, the four merchant KPIs and their JSON format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import AMOUNT_TYPE, KPI_FIELDS, TOTAL_TYPE

KPI_NAMES = tuple(field.name for field in KPI_FIELDS)

# Maps each amount KPI to the count KPI that shows whether any payments contributed to it.
COUNT_KPI_BY_AMOUNT_KPI = {
    "payments_amount": "payments_count",
    "rejected_payments_amount": "rejected_payments_count",
}


def total(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or zero if there are none."""
    return amount_or_zero(F.sum(amount))


def amount_or_zero(amount: Column | str) -> Column:
    return F.zeroifnull(amount).cast(TOTAL_TYPE)


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents for exact arithmetic several times faster than decimal."""
    return (F.col(amount) * 100).cast("bigint")


def from_cents(cents: Column, data_type: str = AMOUNT_TYPE) -> Column:
    return (cents.cast("decimal(15)") * F.expr("0.01")).cast(data_type)


def sum_counts(count: Column | str) -> Column:
    """Return the sum of partial counts, or zero if there are none."""
    return F.zeroifnull(F.sum(count))


def kpi_contributions(is_rejected: Column, sign: int = 1) -> list[Column]:
    """Return a payment's contribution to each KPI. Pass ``sign=-1`` to retract the payment."""
    count = F.lit(sign).cast("bigint")
    amount = F.col("payment_amount") if sign > 0 else -F.col("payment_amount")
    contributions = (
        count,
        amount,
        F.when(is_rejected, count),
        F.when(is_rejected, amount),
    )
    return [
        contribution.alias(name) for contribution, name in zip(contributions, KPI_NAMES)
    ]


def kpi_sums() -> list[Column]:
    """Return aggregates that sum KPI contributions or partial KPIs, coalescing null to zero."""
    return [
        F.zeroifnull(F.sum(field.name)).cast(field.data_type).alias(field.name)
        for field in KPI_FIELDS
    ]


def format_amount(kpi_name: str) -> Column:
    """Format an amount KPI with two decimal places, or as ``0`` if no payments contributed."""
    return F.when(
        F.col(COUNT_KPI_BY_AMOUNT_KPI[kpi_name]) > 0, F.col(kpi_name).cast("string")
    ).otherwise("0")


def format_kpi_json(kpi_name: str) -> Column:
    """Format a KPI as a single-field JSON object. Amounts are strings to prevent float parsing."""
    value = (
        format_amount(kpi_name)
        if kpi_name in COUNT_KPI_BY_AMOUNT_KPI
        else F.col(kpi_name)
    )
    return F.to_json(F.struct(value.alias(kpi_name)))
