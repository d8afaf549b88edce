"""Approximate aggregations using bounded-size sketches that can be merged across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import distinct_days, in_trailing_window
from tillstar.functions.figures import from_cents, to_cents
from tillstar.operators.keys import with_merchant_id
from tillstar.schema import (
    DERIVED,
    FACT_PAYMENTS,
    MERCHANT_DAY_KEY,
    MERCHANT_ID,
    PAYMENTS,
    Field,
    Table,
)
from tillstar.sources.warehouse import Draft, TableReader

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    DERIVED,
    (MERCHANT_ID, Field("payment_date", "date"), Field("customers", "binary")),
    day_column="payment_date",
)

# 2^14 buckets: a standard error of 0.8% in at most 16 KB. Small sets take a few bytes each.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_customer_sketches(draft: Draft) -> None:
    """Store a HyperLogLog sketch of customer IDs per merchant and day in the payments mirror.

    New sketches are merged with existing ones, so late data adds to a day and reprocessing a
    delivery changes no estimate. Days absent from the mirror are left unchanged.
    """
    payments = draft.read(PAYMENTS)
    payment_dates = distinct_days(payments, "payment_date")
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LG_CONFIG_K).alias(
        "customers"
    )
    customer_payments = payments.select(*MERCHANT_DAY_KEY, "customer_id").dropna()
    sketches = customer_payments.groupBy(*MERCHANT_DAY_KEY).agg(sketch)
    if draft.has(CUSTOMER_SKETCHES):
        combined = sketches.union(draft.read(CUSTOMER_SKETCHES, payment_dates))
        sketches = combined.groupBy(*MERCHANT_DAY_KEY).agg(
            F.hll_union_agg("customers").alias("customers")
        )
    draft.replace_days(CUSTOMER_SKETCHES, sketches, payment_dates)


def trailing_customers(
    tables: TableReader, as_of: date, windows: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count active days and estimate distinct customers per merchant and window from stored sketches."""
    matching_windows = (
        F.when(in_trailing_window("payment_date", as_of, days), days)
        for days in windows
    )
    return (
        tables.read(CUSTOMER_SKETCHES)
        .filter(in_trailing_window("payment_date", as_of, max(windows)))
        .withColumn("days", F.explode(F.array(*matching_windows)))
        .filter("days IS NOT NULL")
        .groupBy("merchant_id", "days")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )


def amount_quantiles(tables: TableReader, rank_error: float = 0.0005) -> DataFrame:
    """Return each merchant's exact min and max amount, and quantiles accurate to ``rank_error``."""
    facts = tables.read(FACT_PAYMENTS).select("merchant_fk", "payment_amount")
    # The sketch stores doubles, which represent integer cents exactly.
    cents = to_cents("payment_amount")
    sketch = F.percentile_approx(cents, list(QUANTILES.values()), int(1 / rank_error))
    quantiles = (
        from_cents(F.get("cents", i)).alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        with_merchant_id(facts, tables)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("facts"),
            F.min("payment_amount").alias("min_amount"),
            sketch.alias("cents"),
            F.max("payment_amount").alias("max_amount"),
        )
        .select("merchant_id", "facts", "min_amount", *quantiles, "max_amount")
    )


def dominant_keys(
    tables: TableReader,
    columns: Sequence[str] = ("merchant_id", "customer_id"),
    share: float = 0.005,
) -> DataFrame:
    """Find heavy hitters: string values that occur in at least ``share`` of mirrored payment rows.

    A frequent-items sketch yields at most 2 / ``share`` candidates per column, with no false
    negatives. Only the candidates are counted, so the long tail of values is never shuffled.
    """
    payments = tables.read(PAYMENTS).select(*columns)
    total_rows = payments.count()
    candidates = payments.stat.freqItems(list(columns), share / 2).first()
    candidate_cols = (
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        )
        for name, values in zip(columns, candidates)
    )
    return (
        payments.select(
            *(column.alias(name) for column, name in zip(candidate_cols, columns))
        )
        .unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
        .filter(F.try_divide("estimated_rows", "total_rows") >= share)
    )
