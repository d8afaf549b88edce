"""Edge case tests for the fact table load."""

import pytest

from tests.rows import (
    METHODS,
    RUN_TIME,
    STATUSES,
    STORED_AT,
    make_control_row,
    collect_row_counts,
    make_fact,
    jan,
    collect_sorted,
    make_payment,
    make_merchant_version,
)
from tillstar.plans.facts import backfill
from tillstar.plans.ledger import DAILY_SUMMARY, refresh_daily_summary
from tillstar.plans.nightly import load_facts_only
from tillstar.plans.upsert import FACT_CHANGES, upsert_facts
from tillstar.plans.watermark import read_watermark
from tillstar.reports.audits import orphaned_facts
from tillstar.schema import CORE_TABLES, FACT_PAYMENTS, MANAGE_SOURCES, PAYMENTS


@pytest.fixture
def warehouse_of(export_of):
    default_tables = {
        "dim_merchant": [make_merchant_version(1, "m1", 1)],
        "dim_payment_method": METHODS,
        "dim_payment_status": STATUSES,
        "manage_sources": [make_control_row(10), make_control_row(3, "other", 2)],
    }
    return lambda **tables: export_of(**{**default_tables, **tables}).working_copy(
        *CORE_TABLES
    )


def collect_facts(warehouse, *columns):
    return collect_sorted(
        warehouse.release().read(FACT_PAYMENTS), "payment_id", *columns
    )


def test_rows_with_old_or_null_ingestion_date_load_only_for_changed_dates(warehouse_of):
    warehouse = warehouse_of(
        payments=[
            make_payment(1, on=5, sent=11),
            make_payment(2, on=5, sent=10, method="Old"),
            make_payment(3, on=5, sent=None),
            make_payment(4, on=6, sent=10),
            make_payment(5, on=7, sent=None),
        ],
        fact_payments=[make_fact(8, on=5), make_fact(9, on=6), make_fact(9, on=6)],
    )
    load_facts_only(warehouse, RUN_TIME)
    assert collect_facts(warehouse) == [(1,), (2,), (3,), (9,), (9,)]
    assert orphaned_facts(warehouse.release()).isEmpty()
    assert make_control_row(3, "other", 2) in collect_row_counts(
        warehouse.release().read(MANAGE_SOURCES)
    )


@pytest.mark.usefixtures("as_if_large")
def test_payment_date_change_deletes_fact_from_old_partition(warehouse_of):
    warehouse = warehouse_of(
        payments=[
            make_payment(1, on=2, sent=2),
            make_payment(1, on=9, sent=11),
            make_payment(2, on=9, sent=11),
        ],
        fact_payments=[
            make_fact(1, on=2),
            make_fact(2, on=3),
            make_fact(2, on=3),
            make_fact(3, on=3),
        ],
    )
    report = load_facts_only(warehouse, RUN_TIME)
    assert (report.facts_deleted, report.facts_inserted) == (3, 2)
    assert collect_facts(warehouse, "payment_date", "sys_loading_date") == [
        (1, jan(9), RUN_TIME),
        (2, jan(9), RUN_TIME),
        (3, jan(3), STORED_AT),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_newer_row_on_unchanged_date_supersedes_row_on_changed_date(warehouse_of):
    history = [
        make_payment(payment_id, on=1, sent=1) for payment_id in range(0, 50_000, 5000)
    ]
    redated_versions = [make_payment(7, on=5, sent=5), make_payment(7, on=1, sent=6)]
    warehouse = warehouse_of(
        payments=[*history, *redated_versions, make_payment(8, on=5, sent=11)]
    )
    load_facts_only(warehouse, RUN_TIME)
    assert collect_facts(warehouse, "payment_date") == [(8, jan(5))]


def test_incomplete_new_rows_leave_core_tables_and_watermark_unchanged(warehouse_of):
    warehouse = warehouse_of(
        payments=[make_payment(1, on=5, sent=11, status=None)],
        fact_payments=[make_fact(8, on=5)],
    )
    report = load_facts_only(warehouse, RUN_TIME)
    assert (report.rows_quarantined, report.watermark_after) == (1, jan(10))
    for table in CORE_TABLES:
        assert warehouse.release().contents_of(table) == warehouse.release(
            1
        ).contents_of(table)


def test_backfill_clears_dates_without_source_rows_and_preserves_watermark(
    warehouse_of,
):
    warehouse = warehouse_of(
        payments=[make_payment(1, on=3, sent=3), make_payment(2, on=20, sent=20)],
        fact_payments=[make_fact(1, on=1), make_fact(7, on=4), make_fact(8, on=6)],
    )
    for _ in range(2):
        with warehouse.transaction() as txn:
            backfill(txn, jan(3), jan(5), RUN_TIME)
        assert collect_facts(warehouse, "payment_date") == [(1, jan(3)), (8, jan(6))]
    assert read_watermark(warehouse.release()) == jan(10)
    with pytest.raises(ValueError), warehouse.transaction() as txn:
        backfill(txn, jan(5), jan(3), RUN_TIME)


def test_upsert_affects_only_new_and_changed_rows(warehouse_of):
    warehouse = warehouse_of(
        payments=[
            make_payment(payment_id, on=5, sent=5) for payment_id in (1, 2, 3, 4)
        ],
        fact_payments=[
            make_fact(1, 5),
            make_fact(2, 5, amount="9"),
            make_fact(3, 5),
            make_fact(3, 6),
            make_fact(9, 5),
        ],
    )
    change_feeds = []
    for _ in range(2):
        with warehouse.transaction() as txn:
            upsert_facts(txn, RUN_TIME)
        change_feeds.append(
            dict(collect_sorted(txn.read(FACT_CHANGES), "payment_id", "action"))
        )
    assert change_feeds[0] == {1: "unchanged", 2: "update", 3: "update", 4: "insert"}
    assert set(change_feeds[1].values()) == {"unchanged"}
    load_times = [
        load_time for _, load_time in collect_facts(warehouse, "sys_loading_date")
    ]
    assert load_times == [STORED_AT, RUN_TIME, RUN_TIME, RUN_TIME, STORED_AT]


def test_summary_refresh_rewrites_only_changed_partitions(export_of):
    first_batch = export_of(
        payments=[make_payment(1, 1, 1), make_payment(2, 2, 2), make_payment(3, 3, 9)]
    )
    second_batch = export_of(
        payments=[make_payment(1, 4, 5), make_payment(2, 2, 6), make_payment(3, 8, 8)]
    )
    warehouse = first_batch.working_copy()
    partitions = []
    for batch in (first_batch, second_batch, second_batch):
        with warehouse.transaction() as txn:
            refresh_daily_summary(txn, batch.read(PAYMENTS))
        partitions.append(txn.contents_of(DAILY_SUMMARY).days)
    assert {
        day for day in partitions[1] if partitions[1][day] != partitions[0].get(day)
    } == {jan(1), jan(4)}
    assert warehouse.release().number == 2
    summary_df = warehouse.release().read(DAILY_SUMMARY)
    assert collect_sorted(summary_df, "payment_date") == [
        (jan(2),),
        (jan(3),),
        (jan(4),),
    ]
