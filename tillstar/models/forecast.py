"""Forecast each merchant's daily payment count for the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import day, within
from tillstar.reports.star import aggregate_volume_by_merchant
from tillstar.schema import FACT_PAYMENTS
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader

DAYS_OF_WEEK = range(7)

# Exponential decay factor: the weight of a week relative to the following week.
WEEKLY_DECAY = 0.7
# Weighted payment count at which merchant and global weekly seasonality have equal weight.
SEASONALITY_PRIOR_STRENGTH = 30


def get_daily_counts(
    tables: TableReader, first_date: date, last_date: date
) -> DataFrame:
    facts = tables.read(FACT_PAYMENTS).filter(
        within("payment_date", first_date, last_date)
    )
    return aggregate_volume_by_merchant(
        facts, tables, payment_date=F.col("payment_date")
    ).drop("amount")


def forecast_week(tables: TableReader, start: date, weeks: int = 6) -> DataFrame:
    """Forecast the seven days from ``start`` for merchants active in the preceding ``weeks``.

    A merchant's weekly level is an exponentially weighted mean. It is split across the days by the
    merchant's weekly seasonality, shrunk towards the global seasonality when volume is low.
    ``last_week`` is the count seven days earlier, the seasonal naive baseline.
    """
    day_offset = F.datediff("payment_date", day(start))
    weekday = F.pmod(day_offset, 7)
    age_weeks = F.floor((-day_offset - 1) / 7)
    weighted_count = F.col("facts") * F.pow(F.lit(WEEKLY_DECAY), age_weeks)
    history = stage(
        get_daily_counts(tables, start - timedelta(weeks=weeks), start - timedelta(1))
        .withColumns({"weekday": weekday, "age": age_weeks, "weighted": weighted_count})
        .groupBy("merchant_id")
        .agg(
            F.sum("weighted").alias("volume"),
            F.expr(_weekday_array_sql("sum(if(weekday = {0}, weighted, 0))")).alias(
                "by_day"
            ),
            F.expr(
                _weekday_array_sql("sum(if(weekday = {0} AND age = 0, facts, 0))")
            ).alias("latest"),
        )
    )
    # Cap each merchant's weight so that the largest do not dominate the global seasonality.
    weight = f"1 / (volume + {SEASONALITY_PRIOR_STRENGTH})"
    global_seasonality = history.agg(
        F.expr(
            _weekday_array_sql(
                f"sum(by_day[{{0}}] * {weight}) / sum(volume * {weight})"
            )
        )
    )
    level = F.col("volume") / sum(WEEKLY_DECAY**week for week in range(weeks))
    weekday_share = F.expr(
        f"(by_day[weekday] + {SEASONALITY_PRIOR_STRENGTH} * common[weekday]) / (volume + {SEASONALITY_PRIOR_STRENGTH})"
    )
    return (
        history.withColumn("common", global_seasonality.scalar())
        .select("*", F.posexplode("latest").alias("weekday", "last_week"))
        .select(
            "merchant_id",
            F.date_add(day(start), "weekday").alias("forecast_date"),
            "last_week",
            (level * weekday_share).alias("forecast"),
        )
    )


def backtest_week(tables: TableReader, start: date, weeks: int = 6) -> DataFrame:
    """Return the forecast for a past week, joined with the held-out ``actual`` counts."""
    actuals = get_daily_counts(
        tables, start, start + timedelta(DAYS_OF_WEEK[-1])
    ).withColumnRenamed("payment_date", "forecast_date")
    join_keys = ["merchant_id", "forecast_date"]
    return (
        forecast_week(tables, start, weeks)
        .join(actuals, join_keys, "left")
        .select(
            *join_keys, F.zeroifnull("facts").alias("actual"), "last_week", "forecast"
        )
    )


def _weekday_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(weekday) for weekday in DAYS_OF_WEEK)})"
