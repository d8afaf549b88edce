"""Tests for jobs run in sequence against one warehouse, using synthetic input files."""

from decimal import Decimal

import pytest

from tests.rows import (
    METHODS,
    RUN_TIME,
    STATUSES,
    make_control_row,
    make_fact,
    jan,
    collect_sorted,
    make_payment,
    make_merchant_version,
)
from tillstar.plans.facts import backfill
from tillstar.plans.nightly import load_extract, load_facts_guarded, run_nightly
from tillstar.plans.repair import ORPHANED_FACTS, repair_orphans
from tillstar.plans.retention import archive_before
from tillstar.plans.summary import FACT_SUMMARY, refresh_fact_summary
from tillstar.plans.upsert import apply_partial_delivery
from tillstar.queries.operations import single_merchant_kpis
from tillstar.schema import CORE_TABLES, DIM_MERCHANT, FACT_PAYMENTS
from tillstar.sources.warehouse import Draft, Warehouse


def test_partial_delivery_survives_reruns_until_full_delivery_overwrites_its_date(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    merchants_path = tmp_path / "m.csv"
    payments_path = tmp_path / "p.csv"
    merchants_path.write_text("header\nm1,Acme,,,,2024-01-01\n")

    def write_payments_csv(ingestion_day, *rows):
        lines = (
            f"{key},m1,{amount},Card,Approved,{payment_date},c1,{jan(ingestion_day)}"
            for key, amount, payment_date in rows
        )
        payments_path.write_text("\n".join(["header", *lines]))
        return str(payments_path)

    def verify_summary_and_get_amounts():
        with warehouse.transaction() as draft:
            refresh_fact_summary(draft)
        amounts_by_id = dict(
            collect_sorted(draft.read(FACT_PAYMENTS), "payment_id", "payment_amount")
        )
        summary = collect_sorted(
            draft.read(FACT_SUMMARY), "payments_count", "payments_amount"
        )
        assert [*map(sum, zip(*summary))] == [
            len(amounts_by_id),
            sum(amounts_by_id.values()),
        ]
        return amounts_by_id

    full_delivery = write_payments_csv(
        6, (1, 1, jan(5)), (2, 2, jan(5)), (9, 9, "3024-01-01")
    )
    run_nightly(spark, str(merchants_path), full_delivery, warehouse.location, RUN_TIME)
    assert verify_summary_and_get_amounts() == {1: 1, 2: 2, 9: 9}
    assert collect_sorted(spark.table("merchants.dim_merchant"), "merchant_name") == [
        ("Acme",)
    ]
    with warehouse.transaction() as draft:
        partial_delivery = write_payments_csv(
            7, (2, 20, jan(5)), (3, 3, jan(5)), (4, 4, jan(4))
        )
        apply_partial_delivery(draft, partial_delivery, RUN_TIME)
    assert load_extract(warehouse, RUN_TIME).facts_deleted == 0
    with warehouse.transaction() as draft:
        backfill(draft, jan(1), jan(9), RUN_TIME)
    assert verify_summary_and_get_amounts() == {1: 1, 2: 20, 3: 3, 4: 4, 9: 9}
    run_nightly(
        spark,
        str(merchants_path),
        write_payments_csv(8, (2, 5, jan(5))),
        warehouse.location,
        RUN_TIME,
    )
    assert verify_summary_and_get_amounts() == {2: 5, 4: 4, 9: 9}


def test_guarded_load_counts_lost_ids_and_leaves_tables_unchanged_when_blocked(
    export_of,
):
    warehouse = export_of(
        payments=[
            make_payment(1, on=6, sent=11),
            *(make_payment(key, 5, 11, "late") for key in (7, 8, 9)),
        ],
        fact_payments=[
            make_fact(1, 5),
            make_fact(2, 5),
            make_fact(2, 5),
            make_fact(7, 6),
            make_fact(3, 6),
        ],
        manage_sources=[make_control_row(10)],
    ).working_copy(*CORE_TABLES)
    blocked_result = load_facts_guarded(warehouse, RUN_TIME)
    assert blocked_result == ([(jan(5), 3, 2, True), (jan(6), 2, 1, False)], False)
    for table in CORE_TABLES:
        assert warehouse.release().contents_of(table) == warehouse.release(
            1
        ).contents_of(table)
    assert load_facts_guarded(warehouse, RUN_TIME, force=True).published
    assert warehouse.release().read(FACT_PAYMENTS).count() == 4


def test_orphaned_fact_is_not_attributed_to_new_placeholder(spark, export_of):
    export = export_of(
        payments=[make_payment(1, on=5, sent=11, merchant="late", status="Rejected")],
        fact_payments=[
            make_fact(2, on=6, merchant_fk=2),
            make_fact(3, on=6, merchant_fk=1),
        ],
        dim_merchant=[make_merchant_version(1, "m1", 1)],
        kpi_requests=[
            (i, None, merchant_id, RUN_TIME)
            for i, merchant_id in enumerate(["late", "m1", "m1"])
        ],
    )
    kpis_df = single_merchant_kpis(spark, export.folder, jan(10))
    assert collect_sorted(
        kpis_df, "merchant_id", "found", "payments_count", "rejected_payments_count"
    ) == [
        ("late", True, 1, 1),
        ("m1", True, 1, 0),
        ("nobody", False, None, None),
    ]


def test_orphaned_facts_are_fully_repaired_or_quarantined(export_of):
    warehouse = export_of(
        payments=[
            make_payment(1, 9, 9, status="Rejected"),
            make_payment(2, 2, 2, status="Unheard of"),
        ],
        fact_payments=[
            make_fact(1, 2, 77),
            make_fact(2, 2, 77, status_fk=77),
            make_fact(3, 3, 77),
            make_fact(4, 4),
        ],
        dim_merchant=[
            make_merchant_version(1, "m1", 1, 5),
            make_merchant_version(2, "m1", 6),
        ],
        dim_payment_method=METHODS,
        dim_payment_status=STATUSES,
    ).working_copy(*CORE_TABLES)
    for expected_count in (3, 0):
        with warehouse.transaction() as draft:
            assert repair_orphans(draft).count() == expected_count
    key_columns = ("payment_id", "merchant_fk", "payment_status_fk")
    assert collect_sorted(draft.read(FACT_PAYMENTS), *key_columns) == [
        (1, 1, 1),
        (4, 1, 1),
    ]
    assert collect_sorted(draft.read(ORPHANED_FACTS), *key_columns, "reason") == [
        (2, 77, 77, "no match for payment_status_fk"),
        (3, 77, 1, "not in the extract"),
    ]
    assert set(draft.contents_of(FACT_PAYMENTS).days) == {jan(2), jan(3)}


@pytest.mark.parametrize(
    "stop", [3, 4], ids=["before the archive has it", "afterwards"]
)
def test_archiving_recovers_from_failed_publish(
    spark, export_of, tmp_path, monkeypatch, stop
):
    live = export_of(
        fact_payments=[
            make_fact(1, 1),
            make_fact(1, 1),
            make_fact(2, 9, 77),
            make_fact(3, 10, 2, amount="0.50"),
        ],
        dim_merchant=[make_merchant_version(key, "m1", key, key) for key in (1, 2, 3)],
    ).working_copy(FACT_PAYMENTS, DIM_MERCHANT)
    archive = Warehouse(spark, str(tmp_path))
    original_publish = Draft.publish
    calls = []

    def publish_or_fail(draft):
        calls.append(draft)
        if len(calls) == stop:
            raise RuntimeError("stopped")
        original_publish(draft)

    monkeypatch.setattr(Draft, "publish", publish_or_fail)
    with pytest.raises(RuntimeError, match="stopped"):
        archive_before(live, archive, jan(10))
    for _ in range(2):
        archive_before(live, archive, jan(10))
    live_release = live.release()
    archive_release = archive.release()
    assert collect_sorted(live_release.read(FACT_PAYMENTS), "payment_amount") == [
        (Decimal("0.50"),)
    ]
    assert collect_sorted(archive_release.read(FACT_PAYMENTS), "payment_id") == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted(live_release.read(DIM_MERCHANT), "merchant_pk") == [
        (2,),
        (3,),
    ]
    assert collect_sorted(archive_release.read(DIM_MERCHANT), "merchant_pk") == [(1,)]
