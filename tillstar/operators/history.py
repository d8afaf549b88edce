"""SCD Type 2 history: build versions from dated records and merge them into the stored dimension.

Records are first deduplicated to one per business key and day with an aggregation. Each window
partition then holds at most one row per calendar day, however often a key appears in the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.dates import OPEN_END_DATE, day, day_before
from tillstar.functions.records import any_null
from tillstar.operators.joins import join_unique
from tillstar.operators.latest import get_max_row_per_key
from tillstar.schema import Scd2Dimension


def version_window(dimension: Scd2Dimension) -> WindowSpec:
    return Window.partitionBy(dimension.key).orderBy("from_date")


def get_dated_records(
    records: DataFrame,
    dimension: Scd2Dimension,
    effective_date_col: str = "ingestion_date",
) -> DataFrame:
    """Return records with a non-null key and effective date, renaming the date to ``from_date``."""
    return records.filter(~any_null([dimension.key, effective_date_col])).select(
        dimension.key,
        F.col(effective_date_col).alias("from_date"),
        *dimension.attributes,
    )


def deduplicate_daily_records(
    records: DataFrame,
    dimension: Scd2Dimension,
    effective_date_col: str = "ingestion_date",
) -> DataFrame:
    """Keep one record per business key and ``from_date``: the one whose attributes sort highest."""
    dated_df = get_dated_records(records, dimension, effective_date_col)
    return get_max_row_per_key(
        dated_df, [dimension.key, "from_date"], dimension.attributes
    )


def get_current_versions(existing_df: DataFrame, dimension: Scd2Dimension) -> DataFrame:
    """Return each key's open version, breaking ties by latest start, then highest surrogate key."""
    open_versions = existing_df.filter(F.col("to_date") == day(OPEN_END_DATE))
    return get_max_row_per_key(
        open_versions, [dimension.key], ["from_date", dimension.surrogate]
    )


def build_versions(
    daily_df: DataFrame,
    dimension: Scd2Dimension,
    initial_attributes: Column | None = None,
) -> DataFrame:
    """Build a version for each daily record that changes an attribute, valid until the next change.

    The comparison is null-safe, so a change to or from null counts. A key's first record is compared
    with ``initial_attributes``, if given: a struct of the attributes in effect before that record.
    """
    attributes = F.struct(*dimension.attributes)
    previous_attributes = F.lag(attributes).over(version_window(dimension))
    if initial_attributes is not None:
        previous_attributes = F.coalesce(previous_attributes, initial_attributes)
    next_start = F.lead("from_date").over(version_window(dimension))
    return (
        daily_df.withColumn("changed", ~attributes.eqNullSafe(previous_attributes))
        .filter("changed")
        .select(
            dimension.key,
            *dimension.attributes,
            "from_date",
            F.coalesce(day_before(next_start), day(OPEN_END_DATE)).alias("to_date"),
        )
    )


def build_new_versions(
    existing_df: DataFrame, daily_df: DataFrame, dimension: Scd2Dimension
) -> DataFrame:
    """Return the versions that the daily records add to the history, without surrogate keys.

    Records that predate a key's current version are ignored, so that merging a cumulative extract
    is idempotent.
    """
    columns = (
        dimension.key,
        dimension.surrogate,
        *dimension.attributes,
        "from_date",
        "to_date",
    )
    current_df = get_current_versions(existing_df.select(*columns), dimension).select(
        dimension.key,
        F.col("from_date").alias("since"),
        F.struct(*dimension.attributes).alias("held"),
    )
    recent_df = daily_df.join(current_df, dimension.key, "left").filter(
        "since IS NULL OR from_date >= since"
    )
    return build_versions(recent_df, dimension, F.col("held"))


def expire_versions(
    existing_df: DataFrame, new_versions: DataFrame, dimension: Scd2Dimension
) -> DataFrame:
    """End-date every existing version that overlaps a new one, and flag it as ``expired``.

    A version superseded on its first day gets an empty date range but is kept, as facts may reference it.
    """
    first_starts = new_versions.groupBy(dimension.key).agg(
        F.min("from_date").alias("successor")
    )
    is_expired = F.coalesce(F.col("to_date") >= F.col("successor"), F.lit(False))
    to_date = F.when(is_expired, day_before("successor")).otherwise(F.col("to_date"))
    return (
        join_unique(existing_df, first_starts, [dimension.key])
        .withColumns({"expired": is_expired, "to_date": to_date})
        .drop("successor")
    )
