"""Tests for KPI window boundaries, partition and column pruning, and document exports."""

import re

import pytest

from tests.rows import (
    RUN_TIME,
    STATUSES,
    STORED_AT,
    make_fact,
    jan,
    collect_sorted,
    make_payment,
    make_merchant_version,
)
from tillstar.functions.figures import KPI_NAMES
from tillstar.plans.nightly import load_facts_only
from tillstar.plans.repair import recluster_facts
from tillstar.reports.kpis import compute_single_merchant_kpis, merchant_kpis
from tillstar.reports.serving import export_documents, read_documents
from tillstar.schema import DIM_MERCHANT, PAYMENTS, STAR_TABLES


def test_kpi_window_covers_last_eight_days_with_no_upper_bound(export_of):
    amounts = {2: "1", 3: "20", 10: "300", 900: "4000"}
    export = export_of(
        dim_merchant=[make_merchant_version(1, "m1", 1)],
        dim_payment_status=[(1, "rejected", STORED_AT)],
        fact_payments=[
            make_fact(day, on=day, amount=amount) for day, amount in amounts.items()
        ],
    )
    assert collect_sorted(merchant_kpis(export, jan(10)), *KPI_NAMES) == [
        (3, 4320, 0, 0)
    ]


def test_kpi_query_prunes_partitions_and_columns(export_of):
    warehouse = export_of(
        fact_payments=[make_fact(1, 1), make_fact(2, 20)]
    ).working_copy(*STAR_TABLES)
    with warehouse.transaction() as draft:
        recluster_facts(draft)
    plan = merchant_kpis(draft, jan(20))._jdf.queryExecution().executedPlan().toString()
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "amount" in line
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-01-13", scan)
    assert "payment_id" not in scan and "sys_loading_date" not in scan


@pytest.mark.parametrize("listed_keys", [2, 1], ids=["by filter", "by join"])
def test_single_merchant_kpis_include_facts_from_all_versions(
    export_of, monkeypatch, listed_keys
):
    monkeypatch.setattr("tillstar.reports.kpis.MAX_LISTED_KEYS", listed_keys)
    export = export_of(
        dim_merchant=[
            make_merchant_version(1, "m1", 1, 2),
            make_merchant_version(2, "m2", 1),
            make_merchant_version(3, "m1", 3),
        ],
        fact_payments=[make_fact(key, on=key, merchant_fk=key) for key in (1, 2, 3)],
    )
    assert collect_sorted(
        compute_single_merchant_kpis(export, "m1", jan(5)),
        "merchant_id",
        "payments_count",
    ) == [("m1", 2)]


def test_export_overwrites_output_and_distinguishes_no_payments_from_zero_sum(
    spark, export_of, tmp_path
):
    export = export_of(
        dim_merchant=[make_merchant_version(1, ' "m\n1', 1)],
        dim_payment_status=STATUSES,
        fact_payments=[
            make_fact(1, on=5, amount="3.5"),
            make_fact(2, on=5, amount="-3.5"),
        ],
    )
    for as_of, expected_amount in ((jan(30), "0"), (jan(5), "0.00")):
        export_documents(export, as_of, str(tmp_path / "out"))
        amounts_df = read_documents(spark, str(tmp_path / "out")).filter(
            "kpi = 'payments_amount'"
        )
        expected_body = f'{{"payments_amount":"{expected_amount}"}}'
        assert collect_sorted(amounts_df, "merchant_id", "body") == [
            (' "m\n1', expected_body)
        ]


def test_export_leaves_no_stale_output_and_refuses_to_overwrite_unrelated_files(
    spark, export_of, tmp_path
):
    for merchant_count in (40, 1):
        export = export_of(
            dim_merchant=[
                make_merchant_version(key, f"m{key}", 1)
                for key in range(merchant_count)
            ]
        )
        export_documents(export, jan(5), str(tmp_path))
        assert spark.read.json(str(tmp_path)).count() == merchant_count * len(KPI_NAMES)
    (tmp_path / "notes.txt").write_text("kept")
    files_before = {path: path.read_bytes() for path in tmp_path.iterdir()}
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_documents(export_of(), jan(5), str(tmp_path))
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == files_before


def test_single_merchant_lookup_reads_only_window_partitions_and_filters_by_key(
    export_of,
):
    warehouse = export_of(
        payments=[make_payment(day, on=day, sent=day) for day in range(1, 366)],
        dim_merchant=[make_merchant_version(7, "m1", 1)],
    ).working_copy(PAYMENTS, DIM_MERCHANT)
    load_facts_only(warehouse, RUN_TIME)
    kpis_df = compute_single_merchant_kpis(warehouse.release(), "m1", jan(365))
    assert len([path for path in kpis_df.inputFiles() if "fact_payments" in path]) == 8
    assert collect_sorted(kpis_df, "payments_count") == [(8,)]
    plan = kpis_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"merchant_fk#\d+L = 7", plan)
