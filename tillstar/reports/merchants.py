"""Merchant activity trends and rankings.

All window functions here run on pre-aggregated daily or weekly merchant rows rather than raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import day, week_start, within
from tillstar.functions.figures import amount_or_zero, total
from tillstar.operators.latest import get_max_row_per_key
from tillstar.operators.ordering import running_sum, with_running_aggregates
from tillstar.reports.star import (
    read_flagged_facts,
    get_latest_names,
    volume_rollup_aggs,
    aggregate_volume_by_merchant,
)
from tillstar.schema import DIM_MERCHANT, FACT_PAYMENTS, MERCHANT_SCD2
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader

# A merchant gets the first tier whose percentage exceeds the total share of higher-ranked merchants.
TIER_THRESHOLDS = {"A": 80, "B": 95}
LAST_TIER = "C"


def compute_weekly_volume(tables: TableReader) -> DataFrame:
    facts = tables.read(FACT_PAYMENTS)
    return aggregate_volume_by_merchant(
        facts, tables, week_start=week_start("payment_date")
    )


def weekly_trend(tables: TableReader) -> DataFrame:
    """Return each merchant's weekly volume, growth and running total, filling gaps with zeros."""
    by_week = Window.partitionBy("merchant_id").orderBy("week_start")
    gap_filled = (
        compute_weekly_volume(tables)
        .withColumn(
            "span", F.datediff(F.lead("week_start").over(by_week), "week_start")
        )
        .withColumn("offset", F.expr("explode(sequence(0, coalesce(span, 7) - 7, 7))"))
        .select(
            "merchant_id",
            F.date_add("week_start", "offset").alias("week_start"),
            F.expr("if(offset = 0, facts, 0) AS facts"),
            amount_or_zero(F.expr("if(offset = 0, amount, NULL)")).alias("amount"),
        )
    )
    growth_rate = F.expr("double(amount - previous_amount) / double(previous_amount)")
    return (
        gap_filled.withColumn("previous_amount", F.lag("amount").over(by_week))
        .withColumn("growth", F.when(F.col("previous_amount") > 0, growth_rate))
        .withColumn("running_amount", amount_or_zero(F.sum("amount").over(by_week)))
    )


def cohort_retention(tables: TableReader) -> DataFrame:
    """Compute weekly retention for merchant cohorts grouped by first active week."""
    first_week = F.min("week_start").over(Window.partitionBy("merchant_id"))
    weeks_since = F.expr("int(datediff(week_start, cohort_week) DIV 7) AS weeks_since")
    # Every merchant is active in its cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_merchants").over(Window.partitionBy("cohort_week"))
    return (
        compute_weekly_volume(tables)
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_merchants"), total("amount").alias("amount"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_merchants",
            "amount",
            "active_merchants / cohort_size AS retention",
        )
    )


def activity_spells(tables: TableReader, as_of: date, max_pause: int = 7) -> DataFrame:
    """Sessionize each merchant's active days, splitting where they are over ``max_pause`` days apart.

    The last session is flagged ``dormant`` if it ended over ``max_pause`` days before ``as_of``.
    """
    facts = tables.read(FACT_PAYMENTS)
    by_day = Window.partitionBy("merchant_id").orderBy("trading_day")
    by_session = Window.partitionBy("merchant_id").orderBy("spell")
    is_last = F.isnull(F.lead("spell").over(by_session))
    idle_days = F.datediff("first_date", F.lag("last_date").over(by_session)) - 1
    return (
        aggregate_volume_by_merchant(facts, tables, trading_day=F.col("payment_date"))
        .withColumn(
            "pause", F.datediff("trading_day", F.lag("trading_day").over(by_day))
        )
        .withColumn("spell", F.count_if(F.col("pause") > max_pause).over(by_day))
        .groupBy("merchant_id", "spell")
        .agg(
            F.min("trading_day").alias("first_date"),
            F.max("trading_day").alias("last_date"),
            F.count("*").alias("active_days"),
            *volume_rollup_aggs(),
        )
        .withColumn("idle_days_before", idle_days)
        .withColumn(
            "dormant", is_last & (F.datediff(day(as_of), "last_date") > max_pause)
        )
        .drop("spell")
    )


def concentration(tables: TableReader) -> DataFrame:
    """Rank merchants with a positive total by amount, with cumulative shares and ABC tiers."""
    totals = aggregate_volume_by_merchant(tables.read(FACT_PAYMENTS), tables)
    positive_totals = stage(totals.filter("amount > 0").select("merchant_id", "amount"))
    ranked = with_running_aggregates(
        positive_totals,
        keys=[],
        order=[F.desc("amount"), "merchant_id"],
        ahead=running_sum(F.lit(1)),
        held_ahead=running_sum(F.col("amount")),
    ).withColumn("whole", positive_totals.agg(total("amount")).scalar())
    preceding_total = amount_or_zero("held_ahead")
    grand_total = F.col("whole")
    cumulative = amount_or_zero(preceding_total + F.col("amount"))
    tiers = (
        F.when(preceding_total * 100 < grand_total * pct, tier)
        for tier, pct in TIER_THRESHOLDS.items()
    )
    return ranked.select(
        "merchant_id",
        (F.zeroifnull("ahead") + 1).alias("place"),
        "amount",
        cumulative.alias("cumulative_amount"),
        (cumulative.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        F.coalesce(*tiers, F.lit(LAST_TIER)).alias("tier"),
    )


def top_rejected(tables: TableReader, places: int = 10) -> DataFrame:
    """Return each week's top ``places`` merchants by rejected amount, with the weekly total."""
    rejected = read_flagged_facts(tables).filter("rejected")
    weekly = stage(
        aggregate_volume_by_merchant(
            rejected, tables, week_start=week_start("payment_date")
        )
    )
    # Spark applies the rank limit before the shuffle, so no task receives a whole week's rows.
    by_amount_desc = Window.partitionBy("week_start").orderBy(
        F.desc("amount"), "merchant_id"
    )
    top_merchants = weekly.withColumn(
        "place", F.row_number().over(by_amount_desc)
    ).filter(F.col("place") <= places)
    week_totals = weekly.groupBy("week_start").agg(
        total("amount").alias("week_rejected_amount")
    )
    return (
        top_merchants.join(week_totals, "week_start")
        .join(get_latest_names(tables.read(DIM_MERCHANT)), "merchant_id")
        .selectExpr(
            "week_start",
            "place",
            "merchant_id",
            "merchant_name",
            "facts AS rejected_count",
            "amount AS rejected_amount",
            "week_rejected_amount",
        )
    )


def build_month_end_snapshots(
    tables: TableReader, month_ends: Sequence[date]
) -> DataFrame:
    """Return each merchant's version valid at each month end, with that month's volume."""
    valid_versions = (
        tables.read(DIM_MERCHANT)
        .withColumn("month_end", F.explode(F.array(*map(day, month_ends))))
        .filter("month_end BETWEEN from_date AND to_date")
        .select("merchant_id", "month_end", "merchant_pk", *MERCHANT_SCD2.attributes)
    )
    in_date_range = within(
        "payment_date", min(month_ends).replace(day=1), max(month_ends)
    )
    facts = tables.read(FACT_PAYMENTS).filter(in_date_range)
    monthly = aggregate_volume_by_merchant(
        facts, tables, month_end=F.last_day("payment_date")
    )
    join_keys = ["merchant_id", "month_end"]
    return (
        get_max_row_per_key(valid_versions, join_keys, ["merchant_pk"])
        .join(monthly, join_keys, "left")
        .withColumns(
            {"facts": F.zeroifnull("facts"), "amount": amount_or_zero("amount")}
        )
    )
