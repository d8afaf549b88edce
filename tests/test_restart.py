"""Tests for atomic publishing and for restarting a load interrupted at each step."""

import pytest

from tests.rows import (
    METHODS,
    RUN_TIME,
    STATUSES,
    make_control_row,
    collect_row_counts,
    make_fact,
    collect_sorted,
    make_payment,
    make_merchant_record,
    make_merchant_version,
    write_export,
)
from tillstar.plans.nightly import LoadStopped, Step, load_extract, stop_at
from tillstar.plans.quarantine import incomplete_table
from tillstar.queries.loads import atomic_warehouse_publish
from tillstar.schema import (
    CORE_TABLES,
    DIM_MERCHANT,
    FACT_PAYMENTS,
    MANAGE_SOURCES,
    PAYMENTS,
)
from tillstar.sources.export import Export

OUTPUT_TABLES = (*CORE_TABLES, incomplete_table(PAYMENTS))


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    tables = {
        "payments": [
            make_payment(1, on=5, sent=5),
            make_payment(2, on=5, sent=11, merchant="late", method="Wallet"),
            make_payment(3, on=12, sent=12, amount=None),
            make_payment(4, on=12, sent=12, status="Rejected"),
        ],
        "merchants": [make_merchant_record("m1", 11, "Renamed")],
        "dim_merchant": [make_merchant_version(1, "m1", 1)],
        "dim_payment_method": METHODS,
        "dim_payment_status": STATUSES,
        "fact_payments": [make_fact(1, on=5), make_fact(9, on=4)],
        "manage_sources": [make_control_row(10)],
    }
    return Export(spark, write_export(tmp_path_factory.mktemp("restart"), tables))


def snapshot_tables(warehouse):
    release = warehouse.release()
    return {
        table.name: collect_row_counts(release.read(table)) for table in OUTPUT_TABLES
    }


@pytest.fixture(scope="module")
def uninterrupted(export):
    warehouse = export.working_copy(*CORE_TABLES)
    load_extract(warehouse, RUN_TIME)
    return warehouse


@pytest.mark.parametrize("step", Step)
def test_restarted_load_matches_uninterrupted_run(export, uninterrupted, step):
    warehouse = export.working_copy(*CORE_TABLES)
    initial_release = warehouse.release()
    with pytest.raises(LoadStopped):
        load_extract(warehouse, RUN_TIME, on_step=stop_at(step))
    release_after_stop = warehouse.release()
    for table in (FACT_PAYMENTS, MANAGE_SOURCES):
        assert release_after_stop.contents_of(table) == initial_release.contents_of(
            table
        )
    assert collect_sorted(release_after_stop.read(DIM_MERCHANT), "merchant_name") == [
        ("Renamed",),
        ("Shop",),
    ]
    load_extract(warehouse, RUN_TIME)
    assert snapshot_tables(warehouse) == snapshot_tables(uninterrupted)


def test_rerun_does_not_publish_new_release(uninterrupted):
    release_number = uninterrupted.release().number
    assert load_extract(uninterrupted, RUN_TIME).facts_inserted == 0
    assert uninterrupted.release().number == release_number


def test_publish_is_atomic_for_readers(spark, export):
    states_df = atomic_warehouse_publish(spark, export.folder)
    states = {row.moment: row[1:] for row in states_df.collect()}
    assert (
        states["before"]
        == states["written"]
        == states["rolled_back"]
        != states["published"]
    )
    published_df = states_df.filter("moment = 'published'")
    columns = (
        "release",
        "facts",
        "merchants",
        "payments_count",
        "rejected_payments_count",
    )
    assert collect_sorted(published_df, *columns) == [(2, 4, 2, 3, 1)]
