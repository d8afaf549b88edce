"""Tests for validation checks that reject a load. The input files are synthetic and deliberately invalid."""

import pytest

from tests.rows import (
    RUN_TIME,
    make_control_row,
    make_fact,
    jan,
    collect_sorted,
    make_payment,
)
from tillstar.plans.guards import DeliveryValidationError
from tillstar.plans.nightly import load_extract, run_nightly
from tillstar.plans.watermark import read_watermark
from tillstar.schema import CORE_TABLES, FACT_PAYMENTS, PAYMENTS
from tillstar.sources.warehouse import Warehouse


def test_strict_load_reports_all_errors_and_loads_no_rows(spark, tmp_path):
    merchants_path = tmp_path / "m.csv"
    payments_path = tmp_path / "p.csv"
    warehouse_path = str(tmp_path / "w")
    merchants_path.write_text("header\nm1,Acme,,,,\n")
    payments_path.write_text(
        "header\nbroken\n" + "1,m1,5,Card,Approved,20240105,c1,20240106\n" * 2
    )
    expected_message = (
        "repeated payment ids: 1, incomplete merchants: 1, malformed payments: 1"
    )
    with pytest.raises(DeliveryValidationError, match=f"^{expected_message}$"):
        run_nightly(
            spark,
            str(merchants_path),
            str(payments_path),
            warehouse_path,
            RUN_TIME,
            strict=True,
        )
    assert Warehouse(spark, warehouse_path).release().read(PAYMENTS).isEmpty()


def test_max_shrink_prevents_late_rows_from_overwriting_partition(export_of):
    warehouse = export_of(
        payments=[make_payment(9, on=5, sent=11), make_payment(10, on=11, sent=11)],
        fact_payments=[make_fact(payment_id, on=5) for payment_id in range(4)],
        manage_sources=[make_control_row(10)],
    ).working_copy(*CORE_TABLES)
    with pytest.raises(
        DeliveryValidationError, match="^2024-01-05 would go from 4 facts to 1$"
    ):
        load_extract(warehouse, RUN_TIME, max_shrink=0.5)
    release = warehouse.release()
    assert (release.read(FACT_PAYMENTS).count(), read_watermark(release)) == (
        4,
        jan(10),
    )
    load_extract(warehouse, RUN_TIME, max_shrink=0.75)
    assert collect_sorted(warehouse.release().read(FACT_PAYMENTS), "payment_id") == [
        (9,),
        (10,),
    ]
