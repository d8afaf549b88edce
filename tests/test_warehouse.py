"""Tests for publishing, rolling back and reading releases, and for staging data."""

from pathlib import Path

import pytest

from tests.rows import (
    METHODS,
    RUN_TIME,
    STORED_AT,
    collect_row_counts,
    make_fact,
    jan,
    collect_sorted,
)
from tillstar.plans.repair import REMOVED_FACTS
from tillstar.plans.setup import initialise
from tillstar.schema import (
    CORE_TABLES,
    DERIVED,
    DIM_PAYMENT_METHOD,
    FACT_PAYMENTS,
    MANAGE_SOURCES,
    STAR,
    Field,
    Table,
)
from tillstar.session import run_concurrently
from tillstar.sources import catalog
from tillstar.sources.files import Files
from tillstar.sources.scratch import get_shared_folder, stage, staging_scope
from tillstar.sources.warehouse import PublishConflictError, Warehouse


@pytest.fixture
def export(export_of):
    return export_of(
        fact_payments=[make_fact(1, 1), make_fact(2, 2), make_fact(3, 3)],
        dim_payment_method=METHODS,
    )


@pytest.fixture
def warehouse(export, tmp_path):
    return export.working_copy(
        FACT_PAYMENTS, DIM_PAYMENT_METHOD, location=str(tmp_path)
    )


def move_second_day_to_third(draft):
    moved_df = draft.read(FACT_PAYMENTS, [jan(2)])
    moved_df = moved_df.withColumn("payment_date", moved_df.payment_date + 1)
    draft.replace_days(FACT_PAYMENTS, moved_df, [jan(2), jan(3)])


def collect_ids_by_day(tables):
    return collect_sorted(tables.read(FACT_PAYMENTS), "payment_date", "payment_id")


def test_replace_days_preserves_other_partitions_and_export(export, warehouse):
    snapshot = warehouse.release()
    with warehouse.transaction() as draft:
        move_second_day_to_third(draft)
        assert collect_ids_by_day(warehouse.release()) == collect_ids_by_day(export)
    assert collect_ids_by_day(warehouse.release()) == [(jan(1), 1), (jan(3), 2)]
    assert (
        collect_ids_by_day(snapshot)
        == collect_ids_by_day(export)
        == [(jan(1), 1), (jan(2), 2), (jan(3), 3)]
    )


def test_failed_transaction_rolls_back_and_deletes_its_files(warehouse, tmp_path):
    with pytest.raises(ValueError, match="outside"), warehouse.transaction() as draft:
        draft.append(DIM_PAYMENT_METHOD, draft.read(DIM_PAYMENT_METHOD))
        draft.replace_days(FACT_PAYMENTS, draft.read(FACT_PAYMENTS), [jan(1)])
    assert warehouse.release().number == 1
    assert not list(tmp_path.rglob("*.parquet"))


def test_star_schema_rejects_nulls(warehouse):
    with pytest.raises(Exception, match="merchant_fk must not be null"):
        with warehouse.transaction() as draft:
            draft.replace(
                FACT_PAYMENTS, draft.read(FACT_PAYMENTS).replace(1, None, "merchant_fk")
            )


def test_second_conflicting_commit_fails(warehouse):
    with pytest.raises(PublishConflictError), warehouse.transaction() as outer_draft:
        outer_draft.append(DIM_PAYMENT_METHOD, outer_draft.read(DIM_PAYMENT_METHOD))
        with warehouse.transaction() as inner_draft:
            move_second_day_to_third(inner_draft)
    assert collect_ids_by_day(warehouse.release()) == [(jan(1), 1), (jan(3), 2)]
    assert warehouse.release().read(DIM_PAYMENT_METHOD).count() == len(METHODS)


def test_concurrent_writes_to_unrelated_tables_succeed(warehouse):
    with warehouse.transaction() as outer_draft:
        move_second_day_to_third(outer_draft)
        for batch_id in range(2):
            with warehouse.transaction() as inner_draft:
                inner_draft.append(REMOVED_FACTS, inner_draft.read(FACT_PAYMENTS))
                inner_draft.batches["job"] = batch_id
    latest = warehouse.release()
    assert collect_ids_by_day(latest) == [(jan(1), 1), (jan(3), 2)]
    assert (latest.number, latest.batches, latest.read(REMOVED_FACTS).count()) == (
        4,
        {"job": 1},
        6,
    )


def test_concurrent_writes_to_same_auxiliary_table_conflict(warehouse):
    with pytest.raises(
        PublishConflictError, match="removed_facts"
    ), warehouse.transaction() as outer_draft:
        outer_draft.append(REMOVED_FACTS, outer_draft.read(FACT_PAYMENTS))
        with warehouse.transaction() as inner_draft:
            inner_draft.append(REMOVED_FACTS, inner_draft.read(FACT_PAYMENTS))
    assert warehouse.release().read(REMOVED_FACTS).count() == 3


def test_finds_latest_release_after_each_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for release_number in range(20):
        assert warehouse.release().number == release_number
        with warehouse.transaction() as draft:
            draft.batches["job"] = release_number


def test_repeated_appends_compact_only_small_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tillstar.sources.warehouse.MAX_FOLDERS", 3)
    table = Table("numbers", DERIVED, (Field("id", "bigint"),))
    with warehouse.transaction() as draft:
        draft.append(table, spark.range(-20_000, 0))
        (large_folder,) = draft.contents_of(table).folders
        for i in range(6):
            assert collect_sorted(draft.append(table, spark.range(i, i + 1)), "id") == [
                (i,)
            ]
    folders = draft.contents_of(table).folders
    assert len(folders) <= 3 and folders[0] == large_folder
    assert collect_row_counts(draft.read(table)) == collect_row_counts(
        spark.range(-20_000, 6)
    )


def test_restore_rolls_back_load_and_leaves_its_folders_unused(export, warehouse):
    with warehouse.transaction() as draft:
        move_second_day_to_third(draft)
    warehouse.restore(1)
    assert collect_ids_by_day(warehouse.release()) == collect_ids_by_day(export)
    assert warehouse.unused_folders(keep=2) == []
    assert warehouse.unused_folders(keep=1) == [
        *draft.contents_of(FACT_PAYMENTS).days[jan(3)]
    ]


def test_working_copy_does_not_overwrite_existing_warehouse(export, warehouse):
    with pytest.raises(FileExistsError):
        export.working_copy(FACT_PAYMENTS, location=warehouse.location)


def test_initialise_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    initialise(warehouse, RUN_TIME)
    release = warehouse.release()
    initialise(warehouse, RUN_TIME)
    assert warehouse.release() == release and release.read(MANAGE_SOURCES).count() == 1
    assert all(map(release.has, CORE_TABLES))
    assert spark.table("merchants.fact_payments").columns == FACT_PAYMENTS.columns


def test_catalog_views_track_latest_release_of_their_own_warehouse(
    spark, export, warehouse
):
    other_warehouse = export.working_copy()
    for target in (other_warehouse, warehouse):
        initialise(target, RUN_TIME)
    with Warehouse(spark, warehouse.location).transaction() as draft:
        move_second_day_to_third(draft)
    with other_warehouse.transaction() as other_draft:
        other_draft.append(FACT_PAYMENTS, export.read(FACT_PAYMENTS))
    assert spark.catalog.getDatabase("merchants").description == STAR.comment
    for table in CORE_TABLES:
        view_df = spark.table(catalog.Namespaces().name_of(table))
        assert collect_row_counts(view_df) == collect_row_counts(draft.read(table))


def test_missing_audit_columns_default_to_run_time(export, warehouse):
    fact_df = export.read(FACT_PAYMENTS).filter("payment_id = 1")
    with warehouse.transaction() as draft:
        draft.append(FACT_PAYMENTS, fact_df.drop("sys_loading_date"), RUN_TIME)
        draft.append(
            FACT_PAYMENTS, fact_df.drop("ingestion_date", "sys_loading_date"), RUN_TIME
        )
    assert collect_sorted(
        draft.read(FACT_PAYMENTS, [jan(1)]), "ingestion_date", "sys_loading_date"
    ) == [
        (STORED_AT.date(), STORED_AT),
        (STORED_AT.date(), RUN_TIME),
        (RUN_TIME.date(), RUN_TIME),
    ]


def test_staged_files_stay_in_shared_folder_until_scope_exits(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
    files = Files(spark, get_shared_folder(spark))
    assert Path(get_shared_folder(spark)).name in unscoped_df.inputFiles()[0]
    assert all(map(files.exists, unscoped_df.inputFiles()))
    assert not any(map(files.exists, scoped_df.inputFiles()))
