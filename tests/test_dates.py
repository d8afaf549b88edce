"""Tests for date filtering and validity period clipping against a plain Python reference."""

from itertools import product

import pytest

from tests.rows import jan, collect_sorted
from tillstar.functions.dates import in_dates, clip_validity_dates
from tillstar.sources.scratch import create_small_df

DAY_SETS = {
    "none": [],
    "one": [3],
    "runs": [2, 3, 4, 7, 9, 10],
    "scattered": range(1, 60, 2),
}


@pytest.fixture(params=DAY_SETS)
def days(request):
    return [jan(day_number) for day_number in DAY_SETS[request.param]]


def test_in_dates_matches_exactly_the_given_dates(spark, days):
    calendar_df = create_small_df(
        spark, ([jan(day_number)] for day_number in range(70)), "day date"
    )
    assert collect_sorted(calendar_df.filter(in_dates("day", days)), "day") == [
        (day,) for day in days
    ]
    assert calendar_df.filter(~in_dates("day", days)).count() == 70 - len(days)


def test_clips_periods_to_first_and_last_matching_dates(spark, days):
    periods = list(product(map(jan, range(12)), repeat=2))
    dates_per_period = (
        [day for day in days if from_date <= day <= to_date]
        for from_date, to_date in periods
    )
    expected = [
        (i, dates[0], dates[-1]) for i, dates in enumerate(dates_per_period) if dates
    ]
    rows = ((i, *period) for i, period in enumerate(periods))
    periods_df = create_small_df(
        spark, rows, "number int, from_date date, to_date date"
    )
    clipped_df = periods_df.withColumns(clip_validity_dates(days)).filter(
        "from_date <= to_date"
    )
    assert collect_sorted(clipped_df, *periods_df.columns) == expected
