"""Helpers for dates, weeks and trailing windows, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel end date for current SCD2 versions, and the KPI lookback period.
OPEN_END_DATE = date(2999, 12, 31)
TRAILING_DAYS = 7

# Range predicates skip more Parquet data than an IN list, but evaluating many of them is slow.
MAX_RANGES = 16


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how timestamps are stored."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_today() -> date:
    return utc_now().date()


def day(value: date) -> Column:
    """Return a date literal."""
    return F.expr(_sql_date_literal(value))


def moment(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def to_sql_date_list(dates: Iterable[date]) -> str:
    """Format the dates as sorted, comma-separated literals for an SQL ``IN`` list."""
    return ", ".join(map(_sql_date_literal, sorted(dates)))


def get_contiguous_ranges(dates: Iterable[date]) -> list[tuple[date, date]]:
    """Group consecutive dates into inclusive ``(start, end)`` ranges."""
    ordinals = {value.toordinal() for value in dates}
    starts = sorted(ordinal for ordinal in ordinals if ordinal - 1 not in ordinals)
    ends = sorted(ordinal for ordinal in ordinals if ordinal + 1 not in ordinals)
    return list(zip(map(date.fromordinal, starts), map(date.fromordinal, ends)))


def in_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether ``column`` is in ``dates``, using literals to enable partition pruning."""
    ranges = get_contiguous_ranges(dates)
    if len(ranges) > MAX_RANGES:
        return F.expr(f"{column} IN ({to_sql_date_list(dates)})")
    predicates = (
        f"{column} BETWEEN {_sql_date_literal(start)} AND {_sql_date_literal(end)}"
        for start, end in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


def distinct_days(rows: DataFrame, column: str) -> list[date]:
    """Collect distinct non-null dates for ``in_dates``. Low cardinality keeps the result small."""
    return [row[0] for row in rows.select(column).dropna().distinct().collect()]


def clip_validity_dates(dates: Iterable[date]) -> dict[str, Column]:
    """Clip each validity interval to the earliest and latest of ``dates`` that it contains.

    An interval that contains none of the dates becomes empty or null.
    """
    range_literals = ", ".join(
        f"array({to_sql_date_list(date_range)})"
        for date_range in get_contiguous_ranges(dates)
    )
    ranges_sql = f"CAST(array({range_literals}) AS array<array<date>>)"
    starts_sql = f"transform({ranges_sql}, run -> if(run[1] >= from_date, greatest(run[0], from_date), NULL))"
    ends_sql = f"transform({ranges_sql}, run -> if(run[0] <= to_date, least(run[1], to_date), NULL))"
    return {
        "from_date": F.array_min(F.expr(starts_sql)),
        "to_date": F.array_max(F.expr(ends_sql)),
    }


def within(column: str, start: date, end: date) -> Column:
    """Check whether ``column`` is between ``start`` and ``end``, inclusive."""
    return F.col(column).between(day(start), day(end))


def on_or_after(column: str, start: date) -> Column:
    return F.col(column) >= day(start)


def in_trailing_window(
    column: str, as_of: date, lookback_days: int = TRAILING_DAYS
) -> Column:
    """Check whether ``column`` is at most ``lookback_days`` before ``as_of`` (no upper bound)."""
    return on_or_after(column, as_of - timedelta(lookback_days))


def days_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def month_ends(as_of: date, num_months: int) -> list[date]:
    """Return the last ``num_months`` month-end dates on or before ``as_of``, latest first."""
    ends, boundary = [], as_of + timedelta(1)
    for _ in range(num_months):
        boundary = boundary.replace(day=1) - timedelta(1)
        ends.append(boundary)
    return ends


def day_before(column: Column | str) -> Column:
    return F.date_sub(column, 1)


def week_start(column: str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(column, "week")


def format_validity_dates() -> dict[str, Column]:
    """Cast validity dates to ISO strings, as ``OPEN_END_DATE`` overflows clients such as pandas."""
    return {name: F.col(name).cast("string") for name in ("from_date", "to_date")}


def _sql_date_literal(value: date) -> str:
    return f"DATE'{value.isoformat()}'"
