"""Point-in-time lookups in an SCD Type 2 dimension, and placeholders for dates it does not cover.

Stored versions may overlap. They are split into disjoint periods before the join, so each row has
at most one match and each dimension member has at most one period per calendar day.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.dates import day_before, distinct_days, clip_validity_dates
from tillstar.functions.records import is_placeholder
from tillstar.operators.joins import join_unique
from tillstar.operators.sizes import fits_broadcast, fits_hash_join, is_tiny
from tillstar.schema import UNKNOWN, UNRESOLVED_KEY, Scd2Dimension
from tillstar.sources.scratch import stage

# Days since the Unix epoch, offset to be positive for any year.
DAY_NUMBER = "(unix_date({}) + 8388608)"


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    dimension: Scd2Dimension,
    date_col: str,
    how: str = "left",
    *,
    days: Collection[date] | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate key (``version``) valid on ``date_col`` and the number of ``matches``.

    If several versions match, the highest key is used. Unmatched rows get nulls, or are dropped by
    an inner join. Pass the distinct dates of ``df`` as ``days``, if known, to save a scan. Only
    versions valid on those dates are shuffled and, for a small batch, only those of its members.
    ``df`` is sorted only if the versions are too large for a shuffled hash join.
    """
    all_versions = versions.select(
        dimension.key, dimension.surrogate, "from_date", "to_date"
    )
    lookup_days = distinct_days(df, date_col) if days is None else days
    member_keys = (df if keys_like is None else keys_like).select(dimension.key)
    candidates = all_versions
    if fits_broadcast(member_keys) and not fits_broadcast(all_versions):
        candidates = all_versions.join(
            F.broadcast(member_keys.distinct()), dimension.key, "semi"
        )
    # There are fewer than two periods per version, and fewer than two per member and lookup day.
    periods = (_sweep_all if is_tiny(all_versions) else _sweep_overlapping)(
        candidates, dimension, lookup_days
    )
    if fits_hash_join(all_versions) and not fits_broadcast(all_versions):
        periods = periods.hint("shuffle_hash")
    return join_periods(
        df,
        periods,
        dimension,
        date_col,
        how,
        keys_like=keys_like,
        sized_like=all_versions,
    )


def join_periods(
    df: DataFrame,
    periods: DataFrame,
    dimension: Scd2Dimension,
    date_col: str,
    how: str = "left",
    **join_kwargs: DataFrame | None,
) -> DataFrame:
    """Join each row to its member's period containing ``date_col``. Periods must be disjoint.

    ``join_kwargs`` forwards ``keys_like`` and ``sized_like`` to ``join_unique``.
    """
    in_period = F.expr(f"{date_col} BETWEEN from_date AND to_date")
    joined = join_unique(
        df, periods, [dimension.key], how, matching=in_period, **join_kwargs
    )
    return joined.drop("from_date", "to_date")


def key_or_unresolved(key: str) -> Column:
    return F.coalesce(key, F.lit(UNRESOLVED_KEY))


def build_placeholders(
    df: DataFrame, versions: DataFrame, dimension: Scd2Dimension, date_col: str
) -> DataFrame:
    """Build one placeholder, without a surrogate key, per member and validity gap that has rows.

    Each placeholder spans the first to the last date of those rows, so it overlaps no other
    version, and includes their ``row_count``. A date is in a gap if it is after ``reach``, the
    latest end date of the versions started by then. All dates in a gap share the same ``reach``.
    For a small batch, versions are first filtered to the batch's members.
    """
    starts = versions.filter("from_date <= to_date").selectExpr(
        dimension.key, f"from_date AS {date_col}", "to_date AS reach"
    )
    member_keys = df.select(dimension.key)
    if not is_tiny(starts) and fits_broadcast(member_keys):
        starts = starts.join(F.broadcast(member_keys.distinct()), dimension.key, "semi")
    return (
        df.select(dimension.key, date_col)
        .dropna()
        .unionByName(starts, allowMissingColumns=True)
        .groupBy(dimension.key, date_col)
        .agg(
            F.count_if(F.isnull("reach")).alias("row_count"),
            F.max("reach").alias("reach"),
        )
        .withColumn(
            "reach",
            F.max("reach").over(Window.partitionBy(dimension.key).orderBy(date_col)),
        )
        .filter(f"reach IS NULL OR reach < {date_col}")
        .groupBy(dimension.key, "reach")
        .agg(
            F.min(date_col).alias("from_date"),
            F.max(date_col).alias("to_date"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("reach")
        .withColumns(dict.fromkeys(dimension.attributes, F.lit(UNKNOWN)))
    )


def flatten_timeline(versions: DataFrame, dimension: Scd2Dimension) -> DataFrame:
    """Split overlapping versions into disjoint periods that cover the same dates.

    Real versions take precedence over placeholders, then the highest surrogate key wins. Adjacent
    periods with equal attributes are merged; ``source_pk`` is the version in effect on the first day.
    """
    precedence = F.struct(
        (~is_placeholder(dimension)).alias("is_real"),
        F.col(dimension.surrogate).alias("source_pk"),
        F.struct(*dimension.attributes).alias("details"),
    )
    attributes = F.col("version.details")
    changes = (
        _get_boundaries(versions, dimension, precedence)
        .withColumn(
            "changed",
            ~attributes.eqNullSafe(F.lag(attributes).over(_boundary_window(dimension))),
        )
        .filter("changed")
    )
    return _boundaries_to_periods(changes, dimension).select(
        dimension.key, "from_date", "to_date", "version.details.*", "version.source_pk"
    )


def _sweep_all(
    versions: DataFrame, dimension: Scd2Dimension, days: Collection[date]
) -> DataFrame:
    """Return disjoint periods containing any of ``days``, with ``matches`` and max ``version``."""
    clipped = versions.withColumns(clip_validity_dates(days))
    return _boundaries_to_periods(
        _get_boundaries(clipped, dimension, F.col(dimension.surrogate)), dimension
    )


def _sweep_overlapping(
    versions: DataFrame, dimension: Scd2Dimension, days: Collection[date]
) -> DataFrame:
    """Return the same periods as ``_sweep_all``, sweeping only the members that have overlaps."""
    join_keys = [dimension.key]
    periods = (
        versions.withColumns(clip_validity_dates(days))
        .filter("from_date <= to_date")
        .selectExpr(
            *join_keys,
            "from_date",
            "to_date",
            "1L AS matches",
            f"{dimension.surrogate} AS version",
        )
    )
    overlapping = stage(_find_overlapping_members(versions, dimension))
    if overlapping.isEmpty():
        return periods
    resolved = _sweep_all(
        join_unique(versions, overlapping, join_keys, "semi"), dimension, days
    )
    return join_unique(periods, overlapping, join_keys, "anti").unionByName(resolved)


def _find_overlapping_members(
    versions: DataFrame, dimension: Scd2Dimension
) -> DataFrame:
    """Return the keys of members whose versions share a start date or otherwise overlap."""
    next_start = F.lead("from_date").over(
        Window.partitionBy(dimension.key).orderBy("from_date")
    )
    return (
        versions.filter("from_date <= to_date")
        .groupBy(dimension.key, "from_date")
        .agg(F.count("*").alias("begun"), F.max("to_date").alias("reach"))
        .withColumn("next_start", next_start)
        .filter("begun > 1 OR next_start <= reach")
        .select(dimension.key)
        .distinct()
    )


def _get_boundaries(
    versions: DataFrame, dimension: Scd2Dimension, precedence: Column
) -> DataFrame:
    """Return each member's boundary dates (``turn``): a version's start or the day after its end.

    ``matches`` counts the versions valid on that date, and ``version`` is their highest
    ``precedence``. In a gap they are 0 and null respectively.

    Uses a sweep line instead of joining boundaries to versions. Each version is split, at the
    highest bit where its start and end differ, into the suffix of one aligned block of days and the
    prefix of the next. A forward or backward running maximum within each block then finds the
    version covering a date. A member has at most one row per date and block size, regardless of
    how many versions it has.
    """
    start_day, end_day, boundary_day = map(
        DAY_NUMBER.format, ("from_date", "to_date", "turn")
    )
    endpoints = (
        versions.filter("from_date <= to_date")
        .select(
            dimension.key,
            precedence.alias("choice"),
            F.expr(f"length(bin({start_day} ^ {end_day})) - 1 AS own_bits"),
            F.expr(
                "stack(3, from_date, 1, to_date, 0, to_date + 1, -1) AS (turn, change)"
            ),
        )
        .groupBy(dimension.key, "turn", "own_bits")
        .agg(
            F.expr("max(if(change >= 0, choice, NULL)) AS choice"),
            F.sum("change").alias("change"),
            F.expr("bool_or(change != 0) AS is_turn"),
        )
    )
    block = F.expr(f"shiftright({boundary_day}, bits)")
    is_own_block_size = F.expr("bits = own_bits")
    sweep_order = F.unix_date("turn") * (1 - block % 2 * 2)
    sweep_window = Window.partitionBy(dimension.key, "bits", block).orderBy(sweep_order)
    return (
        endpoints.withColumn(
            "bits", F.collect_set("own_bits").over(Window.partitionBy(dimension.key))
        )
        .withColumn("bits", F.expr("explode(if(is_turn, bits, array(own_bits)))"))
        .withColumn(
            "version",
            F.max(F.when(is_own_block_size, F.col("choice"))).over(sweep_window),
        )
        .filter("is_turn")
        .groupBy(dimension.key, "turn")
        .agg(
            F.sum(F.when(is_own_block_size, F.col("change"))).alias("matches"),
            F.max("version").alias("version"),
        )
        .withColumn("matches", F.sum("matches").over(_boundary_window(dimension)))
    )


def _boundaries_to_periods(
    boundaries: DataFrame, dimension: Scd2Dimension
) -> DataFrame:
    """Build a period from each boundary to the day before the next, dropping gaps."""
    to_date = day_before(F.lead("turn").over(_boundary_window(dimension)))
    periods = boundaries.withColumn("to_date", to_date).filter("matches > 0")
    return periods.withColumnRenamed("turn", "from_date")


def _boundary_window(dimension: Scd2Dimension) -> WindowSpec:
    return Window.partitionBy(dimension.key).orderBy("turn")
