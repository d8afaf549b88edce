"""Tests for merging merchant records into the SCD2 dimension and repairing stored versions."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.rows import (
    RUN_TIME,
    STORED_AT,
    collect_row_counts,
    jan,
    collect_sorted,
    make_merchant_record,
    make_merchant_version,
)
from tillstar.functions.dates import OPEN_END_DATE, days_between
from tillstar.operators.validity import flatten_timeline
from tillstar.plans.dimensions import merge_merchants
from tillstar.plans.repair import fill_placeholders
from tillstar.plans.upsert import (
    CURRENT_MERCHANTS,
    initialise_current_merchants,
    upsert_current_merchants,
)
from tillstar.schema import DIM_MERCHANT, MERCHANT_SCD2, MERCHANTS

VERSION_COLUMNS = ("merchant_id", "from_date", "to_date", "merchant_name")


def merge(warehouse, export):
    with warehouse.transaction() as draft:
        draft.adopt(MERCHANTS, export.path_of(MERCHANTS))
        merge_merchants(draft, RUN_TIME)
    return draft.read(DIM_MERCHANT)


def test_reverts_and_nulls_create_versions_but_unchanged_records_do_not(export_of):
    names = ["A", "A", "B", "A", None, None, "A"]
    export = export_of(
        merchants=[
            make_merchant_record("m1", day, name) for day, name in enumerate(names, 1)
        ]
    )
    assert collect_sorted(merge(export.working_copy(), export), *VERSION_COLUMNS) == [
        ("m1", jan(1), jan(2), "A"),
        ("m1", jan(3), jan(3), "B"),
        ("m1", jan(4), jan(4), "A"),
        ("m1", jan(5), jan(6), None),
        ("m1", jan(7), OPEN_END_DATE, "A"),
    ]


def test_same_day_change_empties_validity_range_and_older_records_are_ignored(
    export_of,
):
    export = export_of(
        dim_merchant=[
            make_merchant_version(1, "m1", 5),
            make_merchant_version(2, "m2", 5),
            make_merchant_version(7, "absent", 5),
        ],
        merchants=[
            make_merchant_record("m1", 5, "A"),
            make_merchant_record("m1", 5, "B"),
            make_merchant_record("m2", 4, "Old"),
        ],
    )
    assert collect_sorted(
        merge(export.working_copy(DIM_MERCHANT), export),
        "merchant_pk",
        *VERSION_COLUMNS,
    ) == [
        (1, "m1", jan(5), jan(4), "Shop"),
        (2, "m2", jan(5), OPEN_END_DATE, "Shop"),
        (7, "absent", jan(5), OPEN_END_DATE, "Shop"),
        (8, "m1", jan(5), OPEN_END_DATE, "B"),
    ]


def test_flatten_timeline_matches_day_by_day_reference(export_of):
    rng, versions = Random(5), []
    for key in range(200):
        start = rng.randrange(1, 40)
        name = rng.choice(["A", "B", None, "unknown"])
        versions.append(
            make_merchant_version(
                key, f"m{key // 8}", start, start + rng.randrange(-1, 9), name
            )
        )
    versions_by_day = defaultdict(list)
    for key, merchant, name, *_, start, end, _, _ in versions:
        for day in days_between(start, end):
            versions_by_day[merchant, day].append((name != "unknown", key, name))
    expected = []
    for (merchant, day), candidates in sorted(versions_by_day.items()):
        _, key, name = max(candidates)
        interval = expected[-1] if expected else None
        if interval and (interval[0], interval[2], interval[3]) == (
            merchant,
            day - timedelta(1),
            name,
        ):
            interval[2] = day
        else:
            expected.append([merchant, day, day, name, key])
    timeline_df = flatten_timeline(
        export_of(dim_merchant=versions).read(DIM_MERCHANT), MERCHANT_SCD2
    )
    assert collect_sorted(timeline_df, *VERSION_COLUMNS, "source_pk") == list(
        map(tuple, expected)
    )


def test_fill_placeholders_updates_timestamp_only_on_filled_rows(export_of):
    warehouse = export_of(
        dim_merchant=[
            *(
                make_merchant_version(key, f"m{key}", 5, 6, "unknown")
                for key in (1, 2, 3)
            ),
            make_merchant_version(4, "m1", 9),
        ],
        merchants=[
            make_merchant_record("m1", 4, "Near"),
            make_merchant_record("m1", 9, "After"),
            make_merchant_record("m2", 1, "Before"),
        ],
    ).working_copy(DIM_MERCHANT, MERCHANTS)
    with warehouse.transaction() as draft:
        fill_placeholders(draft, RUN_TIME)
    columns = ("merchant_pk", "merchant_name", "to_date", "data_modified")
    assert collect_sorted(draft.read(DIM_MERCHANT), *columns) == [
        (1, "After", jan(6), RUN_TIME),
        (2, "Before", jan(6), RUN_TIME),
        (3, "unknown", jan(6), STORED_AT),
        (4, "Shop", OPEN_END_DATE, STORED_AT),
    ]


def test_upsert_current_merchants_is_idempotent(export_of):
    warehouse = export_of(
        dim_merchant=[make_merchant_version(1, "m1", 5)],
        merchants=[
            make_merchant_record("m1", 6, None),
            make_merchant_record("m2", 1, "B"),
        ],
    ).working_copy(DIM_MERCHANT, MERCHANTS)
    with warehouse.transaction() as draft:
        initialise_current_merchants(draft)
        assert collect_sorted(upsert_current_merchants(draft), "action") == [
            ("insert",),
            ("update",),
        ]
        after_first_upsert = collect_row_counts(draft.read(CURRENT_MERCHANTS))
        assert collect_sorted(upsert_current_merchants(draft), "action") == [
            ("keep",),
            ("keep",),
        ]
        assert collect_row_counts(draft.read(CURRENT_MERCHANTS)) == after_first_upsert
