"""Payment-level reports on ingestion lag, status changes, recoveries, anomalies and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import TRAILING_DAYS
from tillstar.functions.figures import from_cents, to_cents, sum_counts
from tillstar.operators.joins import join_unique
from tillstar.operators.keys import get_merchant_id_mapping, with_merchant_id
from tillstar.operators.latest import get_latest_payments
from tillstar.operators.ordering import running_min, with_running_aggregates
from tillstar.operators.quantiles import (
    median_cents,
    percentile,
    with_cumulative_counts,
)
from tillstar.reports.star import read_flagged_facts
from tillstar.schema import APPROVED, FACT_PAYMENTS, PAYMENTS, REJECTED, TOTAL_TYPE
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader

# Payments that match on these columns are treated as attempts at the same purchase.
PURCHASE_KEY = ("merchant_id", "customer_id", "payment_amount")


def ingestion_lags(tables: TableReader) -> DataFrame:
    """Summarize the lag in days from payment to first ingestion, per payment date.

    Shows when a day's metrics become reliable. ``after_window`` counts payments that arrived too
    late to be included in any KPI.
    """
    lag, count = F.col("lag"), F.col("count")
    lag_counts = (
        tables.read(PAYMENTS)
        .dropna(subset=["payment_date", "ingestion_date"])
        .groupBy("payment_id", "payment_date")
        .agg(F.datediff(F.min("ingestion_date"), "payment_date").alias("lag"))
        .groupBy("payment_date", "lag")
        .count()
    )
    return (
        with_cumulative_counts(lag_counts, ["payment_date"], "lag")
        .groupBy("payment_date")
        .agg(
            F.sum(count).alias("arrivals"),
            F.min(lag).alias("min_lag"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
            (sum_counts(F.when(lag <= 1, count)) / F.sum(count)).alias(
                "next_day_share"
            ),
            sum_counts(F.when(lag > TRAILING_DAYS, count)).alias("after_window"),
        )
    )


def status_transitions(tables: TableReader) -> DataFrame:
    """Count the status transitions caused by corrections, with their mean and max delay in days.

    Most payments have a single ingestion date and are filtered out before the window sort.
    """
    status_history = (
        tables.read(PAYMENTS).select("payment_id", "ingestion_date", "status").dropna()
    )
    is_resent = (F.min("ingestion_date") < F.max("ingestion_date")).alias("is_resent")
    resent_ids = stage(
        status_history.groupBy("payment_id").agg(is_resent).filter("is_resent")
    )
    history_window = Window.partitionBy("payment_id").orderBy("ingestion_date")
    days_elapsed = F.datediff(
        "ingestion_date", F.lag("ingestion_date").over(history_window)
    )
    return (
        join_unique(status_history, resent_ids, ["payment_id"], "semi")
        .groupBy("payment_id", "ingestion_date")
        .agg(F.max("status").alias("to_status"))
        .withColumn("from_status", F.lag("to_status").over(history_window))
        .filter("NOT from_status <=> to_status")
        .withColumn("days", days_elapsed)
        .filter("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("payment_id").alias("payments"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


def duplicate_charges(tables: TableReader) -> DataFrame:
    """Find approved payments with the same purchase key, date and method as one with a lower ID."""
    charge_key = [*PURCHASE_KEY, "payment_date", "payment_method"]
    approved_charges = stage(
        get_latest_payments(tables.read(PAYMENTS))
        .filter(F.col("status") == APPROVED)
        .filter("payment_amount > 0 AND customer_id IS NOT NULL")
        .select("payment_id", *charge_key)
    )
    duplicate_groups = stage(
        approved_charges.groupBy(*charge_key)
        .agg(
            F.min("payment_id").alias("original_payment_id"),
            F.count("*").alias("charges"),
        )
        .filter("charges > 1")
    )
    return (
        join_unique(approved_charges, duplicate_groups, charge_key, "inner")
        .filter("payment_id != original_payment_id")
        .select(
            "payment_id",
            "original_payment_id",
            "merchant_id",
            "customer_id",
            "payment_date",
            "payment_amount",
            "charges",
        )
    )


def recoveries(tables: TableReader, days: int = 7) -> DataFrame:
    """Return each rejected payment with its purchase's next approval within ``days``, if any.

    Uses one running aggregate over each purchase's attempts, newest first, to avoid a self-join.
    """
    attempts = stage(
        get_latest_payments(tables.read(PAYMENTS))
        .filter(F.col("status").isin(APPROVED, REJECTED))
        .withColumn("paid", F.col("status") == APPROVED)
        .select("payment_id", *PURCHASE_KEY, "payment_date", "paid")
    )
    with_next_paid = with_running_aggregates(
        attempts.filter("customer_id IS NOT NULL OR NOT paid"),
        PURCHASE_KEY,
        [F.desc("payment_date"), F.desc("payment_id")],
        next_paid=running_min(
            F.when(F.col("paid"), F.struct("payment_date", "payment_id"))
        ),
    )
    gap_days = F.datediff("next_paid.payment_date", "payment_date")
    return with_next_paid.filter("NOT paid").select(
        "payment_id",
        "merchant_id",
        "payment_date",
        "payment_amount",
        F.when(gap_days <= days, F.col("next_paid.payment_id")).alias(
            "recovery_payment_id"
        ),
        F.when(gap_days <= days, gap_days).alias("days_to_recover"),
    )


def amount_outliers(
    tables: TableReader, factor: int = 10, min_facts: int = 20
) -> DataFrame:
    """Find amounts over ``factor`` median absolute deviations (MAD) from their merchant's median.

    Medians are used because outliers would skew a mean. Both the median and the MAD are exact.
    """
    facts = tables.read(FACT_PAYMENTS).select(
        "payment_id", "merchant_fk", "payment_date", "payment_amount"
    )
    merchant_key = ["merchant_id"]
    cents = to_cents("payment_amount")
    amounts = with_merchant_id(
        facts.select("merchant_fk", cents.alias("cents")), tables
    )
    amount_counts = stage(amounts.groupBy(*merchant_key, "cents").count())
    medians = median_cents(amount_counts, merchant_key, "cents", "centre")
    eligible_medians = stage(medians.filter(F.col("size") >= min_facts).drop("size"))
    counts_with_median = join_unique(
        amount_counts, eligible_medians, merchant_key, "inner"
    )
    deviations = counts_with_median.withColumn(
        "distance", F.expr("abs(cents - centre)")
    )
    mads = median_cents(deviations, [*merchant_key, "centre"], "distance", "spread")
    baselines = stage(
        join_unique(
            get_merchant_id_mapping(tables),
            mads.filter("spread > 0"),
            merchant_key,
            "inner",
        )
    )
    return (
        join_unique(facts, baselines, ["merchant_fk"], "inner")
        .filter(F.abs(cents - F.col("centre")) > factor * F.col("spread"))
        .select(
            "payment_id",
            "merchant_id",
            "payment_date",
            "payment_amount",
            from_cents(F.col("centre")).alias("median_amount"),
            from_cents(F.col("spread"), TOTAL_TYPE).alias("deviation"),
        )
    )


def audit_sample(tables: TableReader, draws: int = 5) -> DataFrame:
    """Return a stratified sample by merchant and ``rejected`` flag, with sampling weights.

    Takes up to ``draws`` payments per stratum, ordered by ID hash so the sample is deterministic.
    """
    stratum_key = ["merchant_id", "rejected"]
    facts = read_flagged_facts(tables).select("merchant_fk", "rejected", "payment_id")
    population = (
        with_merchant_id(facts, tables).select(*stratum_key, "payment_id").distinct()
    )
    stratum_sizes = population.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    # Spark applies the rank limit before the shuffle, so no task receives a whole stratum.
    hash_window = Window.partitionBy(*stratum_key).orderBy(
        F.expr("md5(string(payment_id))"), "payment_id"
    )
    sample = population.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= draws
    )
    return sample.join(stratum_sizes, stratum_key).selectExpr(
        *stratum_key,
        "draw",
        "payment_id",
        "stratum_size",
        f"stratum_size / least(stratum_size, {draws}) AS weight",
    )
