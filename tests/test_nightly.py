"""End-to-end tests from CSV files to KPIs, using two deliveries with hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.rows import collect_row_counts, jan, collect_sorted
from tillstar.functions.dates import OPEN_END_DATE
from tillstar.functions.figures import KPI_NAMES
from tillstar.plans.nightly import run_nightly
from tillstar.plans.quarantine import incomplete_table, malformed_table
from tillstar.queries.periods import DELIVERY_RUN
from tillstar.reports import audits, kpis, serving
from tillstar.schema import (
    DIM_MERCHANT,
    FACT_PAYMENTS,
    MANAGE_SOURCES,
    MERCHANTS,
    MERCHANTS_CSV,
    METHOD_LOOKUP,
    PAYMENTS,
    PAYMENTS_CSV,
    STAR_TABLES,
)
from tillstar.sources.archive import restore_delivery
from tillstar.sources.export import Export
from tillstar.sources.warehouse import Warehouse

# Synthetic deliveries. The first delivery's files end with intentionally invalid rows.
FIRST_MERCHANTS_CSV = """merchant_id,merchant_name,address,phone_number,email,ingestion_date
m1,Acme,"1 Main St, Unit 2",555-0001,acme@example.com,2024-01-01
m2,Bolt,2 Oak Ave,555-0002,NULL,20240101
m3,Cove,3 Elm Rd,,cove@example.com,1/1/2024
m4,Dune,4 Ash Way,,,
"""
SECOND_MERCHANTS_CSV = """merchant_id,merchant_name,address,phone_number,email,ingestion_date
m1,Acme,9 New St,555-0001,acme@example.com,2024-01-08
m2,Bolt,7 Pine Ave,555-0002,NULL,2024-01-08
m3,Cove,3 Elm Rd,,cove@example.com,2024-01-08
m9,Nova,4 Bay Rd,555-0009,nova@example.com,2024-01-08
"""
FIRST_PAYMENTS_CSV = """id,merchant,amount,method,status,date,customer,ingested
1,m1,10.00,Card,Approved,2024-01-02,c1,2024-01-03
2,m1,20.50,Card,Rejected,2024-01-03,c2,2024-01-03
3,m2,5.25,Cash,Approved,2024-01-03,c1,2024-01-04
4,m9,7.00,Card,Approved,2024-01-04,c3,2024-01-04
5,m8,9.00,Card,Rejected,2024-01-03,NULL,2024-01-04
98,NULL,,Card,Approved,2024-01-03,c1,2024-01-04
99,m1,1.00,Card,Approved,2024-02-30,c1,2024-01-04
"""
SECOND_PAYMENTS_CSV = f"""{FIRST_PAYMENTS_CSV}6,m1,30.00,Wallet,Rejected,2024-01-08,c2,2024-01-09
7,m1,4.50,Card,Refunded,2024-01-07,c1,2024-01-09
8,m2,1.75,Cash,Approved,2024-01-03,c4,2024-01-09
9,m9,12.00,Card,Approved,2024-01-09,c3,2024-01-10
"""
FIRST_RUN, SECOND_RUN, THIRD_RUN = (datetime(2024, 1, day, 2) for day in (5, 11, 12))


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Load both deliveries, rerun the second, and return a (report, release) pair per run."""
    base_dir = tmp_path_factory.mktemp("nightly")
    merchants_path = base_dir / "m.csv"
    payments_path = base_dir / "p.csv"
    location = str(base_dir / "ware house")
    results = []
    for merchants_csv, payments_csv, run_time in (
        (FIRST_MERCHANTS_CSV, FIRST_PAYMENTS_CSV, FIRST_RUN),
        (SECOND_MERCHANTS_CSV, SECOND_PAYMENTS_CSV, SECOND_RUN),
        (SECOND_MERCHANTS_CSV, SECOND_PAYMENTS_CSV, THIRD_RUN),
    ):
        merchants_path.write_text(merchants_csv)
        payments_path.write_text(payments_csv)
        report = run_nightly(
            spark, str(merchants_path), str(payments_path), location, run_time
        )
        results.append((report, Warehouse(spark, location).release()))
    return results


@pytest.fixture
def loaded(runs):
    return runs[1][1]


def test_load_reports_count_written_rows(runs):
    first, second, rerun = (report for report, _ in runs)
    assert (first.facts_deleted, first.facts_inserted, first.watermark_after) == (
        0,
        5,
        jan(4),
    )
    assert (first.versions_added, first.placeholder_keys) == (3, range(4, 6))
    assert (second.facts_deleted, second.facts_inserted, second.watermark_after) == (
        3,
        7,
        jan(10),
    )
    assert second.reloaded_dates == [jan(3), jan(7), jan(8), jan(9)]
    assert (second.methods_added, second.statuses_added, second.rows_quarantined) == (
        1,
        1,
        1,
    )
    assert (rerun.facts_inserted, rerun.versions_added, rerun.watermark_after) == (
        0,
        0,
        jan(10),
    )


def test_changes_close_versions_and_supersede_placeholders(loaded):
    columns = (
        "merchant_pk",
        "merchant_id",
        "address",
        "from_date",
        "to_date",
        "data_modified",
    )
    assert collect_sorted(loaded.read(DIM_MERCHANT), *columns) == [
        (1, "m1", "1 Main St, Unit 2", jan(1), jan(7), SECOND_RUN),
        (2, "m2", "2 Oak Ave", jan(1), jan(7), SECOND_RUN),
        (3, "m3", "3 Elm Rd", jan(1), OPEN_END_DATE, FIRST_RUN),
        (4, "m8", "unknown", jan(3), jan(3), FIRST_RUN),
        (5, "m9", "unknown", jan(4), jan(4), FIRST_RUN),
        (6, "m1", "9 New St", jan(8), OPEN_END_DATE, SECOND_RUN),
        (7, "m2", "7 Pine Ave", jan(8), OPEN_END_DATE, SECOND_RUN),
        (8, "m9", "4 Bay Rd", jan(8), OPEN_END_DATE, SECOND_RUN),
    ]


def test_facts_reference_version_valid_on_payment_date(loaded):
    merchant_fks = dict(
        collect_sorted(loaded.read(FACT_PAYMENTS), "payment_id", "merchant_fk")
    )
    assert merchant_fks == {1: 1, 2: 1, 3: 2, 4: 5, 5: 4, 6: 6, 7: 1, 8: 2, 9: 8}
    assert audits.orphaned_facts(loaded).isEmpty()
    assert audits.key_violations(loaded).isEmpty()


def test_unaffected_partitions_keep_their_files_and_load_timestamps(runs, loaded):
    before, after = (release.contents_of(FACT_PAYMENTS).days for _, release in runs[:2])
    assert {day for day in after if before.get(day) == after[day]} == {jan(2), jan(4)}
    facts_df = loaded.read(FACT_PAYMENTS, [jan(2), jan(7)])
    assert collect_sorted(
        facts_df, "payment_id", "ingestion_date", "sys_loading_date"
    ) == [
        (1, FIRST_RUN.date(), FIRST_RUN),
        (7, SECOND_RUN.date(), SECOND_RUN),
    ]


def test_lookup_tables_are_append_only(loaded):
    assert collect_sorted(
        loaded.read(METHOD_LOOKUP.table), *METHOD_LOOKUP.table.columns
    ) == [
        (1, "Card", FIRST_RUN),
        (2, "Cash", FIRST_RUN),
        (3, "Wallet", SECOND_RUN),
    ]


def test_control_row_holds_both_watermarks(loaded):
    assert collect_sorted(loaded.read(MANAGE_SOURCES), *MANAGE_SOURCES.columns) == [
        (
            1,
            "merchants.payments",
            datetime(2024, 1, 4),
            datetime(2024, 1, 10),
            FIRST_RUN,
        )
    ]


def test_invalid_rows_are_quarantined_once_with_a_reason(runs):
    # Every delivery has the two invalid payments; only the first has the undated merchant.
    undated_merchants = ([("m4", "missing ingestion_date")], [], [])
    for (_, release), expected in zip(runs, undated_merchants, strict=True):
        assert collect_sorted(
            release.read(malformed_table(PAYMENTS)), "file_name", "reason"
        ) == [("p.csv", "invalid payment_date")]
        assert collect_sorted(
            release.read(incomplete_table(PAYMENTS)), "payment_id", "reason"
        ) == [(98, "missing merchant_id, payment_amount")]
        assert (
            collect_sorted(
                release.read(incomplete_table(MERCHANTS)), "merchant_id", "reason"
            )
            == expected
        )


def test_reloading_same_delivery_is_idempotent(runs, loaded):
    _, rerun_release = runs[2]
    for table in (*STAR_TABLES, MANAGE_SOURCES):
        assert rerun_release.contents_of(table) == loaded.contents_of(table)
    assert collect_row_counts(rerun_release.read(PAYMENTS)) == collect_row_counts(
        loaded.read(PAYMENTS)
    )


def test_kpis_span_all_versions(loaded):
    assert collect_sorted(
        kpis.merchant_kpis(loaded, jan(10)), "merchant_id", *KPI_NAMES
    ) == [
        ("m1", 3, Decimal("55.00"), 2, Decimal("50.50")),
        ("m2", 2, 7, 0, 0),
        ("m3", 0, 0, 0, 0),
        ("m8", 1, 9, 1, 9),
        ("m9", 2, 19, 0, 0),
    ]
    gap_df = kpis.first_version_gap(loaded, jan(10)).filter("merchant_id = 'm1'")
    assert collect_sorted(
        gap_df, "payments_count", "missed_count", "missed_amount"
    ) == [(2, 1, 30)]


def test_single_merchant_lookup_returns_kpis_only_for_exact_id_match(loaded):
    assert collect_sorted(
        serving.build_kpi_documents(
            kpis.compute_single_merchant_kpis(loaded, "m2", jan(10))
        ),
        "body",
    ) == [
        ('{"payments_amount":"7.00"}',),
        ('{"payments_count":2}',),
        ('{"rejected_payments_amount":"0"}',),
        ('{"rejected_payments_count":0}',),
    ]
    assert kpis.compute_single_merchant_kpis(loaded, "M2", jan(10)).isEmpty()


def test_small_delivery_triggers_at_most_sixty_spark_jobs(spark, data_dir):
    export = Export(spark, f"{data_dir}/sf0.01")
    sc = spark.sparkContext
    paths = [
        restore_delivery(export.read(table)) for table in (MERCHANTS_CSV, PAYMENTS_CSV)
    ]
    location = export.working_copy(*STAR_TABLES, MANAGE_SOURCES).location
    sc.setLocalProperty("spark.jobGroup.id", location)
    try:
        report = run_nightly(spark, *paths, location, DELIVERY_RUN, by_name=False)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert report.versions_added and report.placeholder_keys and report.facts_deleted
    assert 20 < len(sc.statusTracker().getJobIdsForGroup(location)) <= 60
