"""Key constraint checks and column profiling for any table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.figures import sum_counts
from tillstar.operators.joins import join_unique
from tillstar.operators.sizes import is_tiny
from tillstar.sources.scratch import stage


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row."""
    return df.groupBy(*key_cols).count().filter("count > 1").drop("count")


def find_key_conflicts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and number of ``distinct_rows``.

    Unless the table is tiny, it is filtered to duplicate keys before full rows are compared.
    """
    df = df.dropna(subset=list(key_cols))
    if not is_tiny(df):
        df = join_unique(df, stage(find_duplicate_keys(df, key_cols)), key_cols, "semi")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count, distinct count, maximum length and mode (as a string).

    Ties for the mode go to the smallest string. Each column is scanned and aggregated separately in
    its native type, and only its distinct values are cast to string.
    """
    return reduce(DataFrame.union, (_profile_column(df, name) for name in df.columns))


def _profile_column(df: DataFrame, col_name: str) -> DataFrame:
    value_counts = df.groupBy(F.col(col_name).alias("value")).count()
    mode = F.expr(
        "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return value_counts.withColumn("value", F.col("value").cast("string")).agg(
        F.lit(col_name).alias("column_name"),
        sum_counts("count").alias("row_count"),
        sum_counts(F.when(F.isnull("value"), F.col("count"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        mode["value"].alias("top_value"),
        (-F.zeroifnull(mode["rarity"])).alias("top_count"),
    )
