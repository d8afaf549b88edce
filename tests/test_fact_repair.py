"""Tests that fact table repairs write the expected rows and leave other data unchanged."""

from dataclasses import replace
from tests.rows import (
    RUN_TIME,
    collect_row_counts,
    make_fact,
    jan,
    collect_sorted,
    make_merchant_version,
)
from tillstar.plans.repair import (
    REMOVED_FACTS,
    deduplicate_facts,
    recluster_facts,
    rekey_facts,
)
from tillstar.schema import DIM_MERCHANT, FACT_PAYMENTS
from tillstar.sources.layout import check_file_sort_order


def test_deduplication_moves_duplicates_to_removed_facts_table(export_of):
    facts = [
        *[make_fact(1, 1), make_fact(2, 3)] * 2,
        make_fact(1, 2, loaded=RUN_TIME),
        make_fact(3, 3),
    ]
    export = export_of(fact_payments=facts)
    warehouse = export.working_copy(FACT_PAYMENTS)
    for _ in range(2):
        with warehouse.transaction() as txn:
            deduplicate_facts(txn)
    deduped_df = txn.read(FACT_PAYMENTS)
    removed_df = txn.read(REMOVED_FACTS)
    assert collect_sorted(deduped_df, "payment_id", "payment_date") == [
        (1, jan(2)),
        (2, jan(3)),
        (3, jan(3)),
    ]
    assert collect_row_counts(deduped_df) + collect_row_counts(
        removed_df
    ) == collect_row_counts(export.read(FACT_PAYMENTS))
    assert (txn.number, set(txn.contents_of(FACT_PAYMENTS).days)) == (
        2,
        {jan(1), jan(3)},
    )


def test_rekeying_rewrites_only_partitions_with_changed_keys(export_of):
    warehouse = export_of(
        dim_merchant=[
            make_merchant_version(1, "m1", 2, 4),
            make_merchant_version(2, "m1", 5),
        ],
        fact_payments=[
            make_fact(1, on=1),
            make_fact(2, on=3),
            make_fact(3, on=6),
            make_fact(4, 6, merchant_fk=99),
        ],
    ).working_copy(DIM_MERCHANT, FACT_PAYMENTS)
    key_changes = []
    for _ in range(2):
        with warehouse.transaction() as txn:
            key_changes.append(
                collect_sorted(rekey_facts(txn), "payment_id", "new_merchant_fk")
            )
    assert key_changes == [[(1, None), (3, 2)], [(1, None)]]
    keys = collect_sorted(txn.read(FACT_PAYMENTS), "payment_id", "merchant_fk")
    assert keys == [(1, 1), (2, 1), (3, 2), (4, 99)]
    assert set(txn.contents_of(FACT_PAYMENTS).days) == {jan(6)}


def test_reclustering_sorts_files_and_splits_skewed_merchant(export_of, as_if_large):
    export = export_of(
        fact_payments=[make_fact(n // 2, 1, status_fk=-n) for n in range(200)]
    )
    original_df = export.read(FACT_PAYMENTS)
    assert collect_sorted(
        check_file_sort_order(original_df, FACT_PAYMENTS), "unsorted_files", "files"
    ) == [(1, 1)]
    with export.working_copy(FACT_PAYMENTS).transaction() as txn:
        for sort_by in (("payment_id",), FACT_PAYMENTS.sort_by):
            recluster_facts(txn, sort_by=sort_by)
            sort_check_df = check_file_sort_order(
                txn.read(FACT_PAYMENTS), replace(FACT_PAYMENTS, sort_by=sort_by)
            )
            assert collect_sorted(sort_check_df, "unsorted_files", "files") == [(0, 8)]
    assert collect_row_counts(txn.read(FACT_PAYMENTS)) == collect_row_counts(
        original_df
    )
