"""Exact quantiles computed from value counts, without holding a whole group's rows in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Amounts in cents span 35 bits. Splitting in the middle limits each half to 2^18 distinct values.
BUCKET_BITS = 17


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count (``reached``) and group ``size`` to a ``count`` per group and value.

    A group's distinct values share one window partition, so their cardinality must be bounded.
    """
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy(value_col)),
            "size": F.sum("count").over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over cumulative counts."""
    return F.expr(f"min({value_col}) FILTER (WHERE reached * 100 >= size * {percent})")


def median_cents(
    counts: DataFrame, keys: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Return each group's ``size`` and lower median from a ``count`` per group and amount in cents.

    Finds the bucket (``band``) containing the median first, then the median within that bucket.
    This bounds the size of both windows regardless of how many distinct amounts a group has.
    """
    bucket_keys = [*keys, "band"]
    bucketed = counts.withColumn("band", F.shiftright(amount_col, BUCKET_BITS))
    bucket_counts = bucketed.groupBy(*bucket_keys).agg(F.sum("count").alias("count"))
    median_bucket = (
        with_cumulative_counts(bucket_counts, keys, "band")
        .withColumn("place", F.expr("(size + 1) DIV 2 - (reached - count)"))
        .filter("place BETWEEN 1 AND count")
        .select(*bucket_keys, "size", "place")
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(amount_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A sort-merge join produces the partitioning that the window needs.
    return (
        bucketed.join(median_bucket.hint("merge"), bucket_keys)
        .withColumn("reached", F.sum("count").over(window))
        .filter("reached >= place")
        .groupBy(*bucket_keys, "size")
        .agg(F.min(amount_col).alias(output_col))
        .drop("band")
    )
