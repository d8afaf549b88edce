"""Tests for the reports, using small datasets with hand-computed expected values."""

from decimal import Decimal
from hashlib import md5

import pytest

from tests.rows import (
    METHODS,
    STATUSES,
    make_control_row,
    collect_row_counts,
    make_fact,
    jan,
    make_payment,
    make_merchant_version,
)
from tillstar.models.rejection import propagated_risk
from tillstar.reports import estimates, loads, merchants, payments, star


def collect_unique_rows(df, *columns):
    """Collect the given columns (all by default) as a set of rows, asserting no duplicates."""
    row_counts = collect_row_counts(df.select(*columns) if columns else df)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


@pytest.fixture
def trade(export_of):
    """Build a small star schema export starting on Monday, 1 January 2024.

    Merchant a is renamed in February, and foreign key 77 has no matching dimension row.
    """
    return export_of(
        dim_merchant=[
            make_merchant_version(1, "a", 1, 31, "Old"),
            make_merchant_version(2, "a", 32, name="New"),
            make_merchant_version(3, "b", 1),
            make_merchant_version(4, "c", 40),
        ],
        dim_payment_method=METHODS,
        dim_payment_status=STATUSES,
        fact_payments=[
            make_fact(1, on=1, amount="20"),
            make_fact(2, on=8, amount="30", status_fk=2),
            make_fact(3, on=22, merchant_fk=2, amount="30"),
            make_fact(4, on=7, merchant_fk=3, amount="-15"),
            make_fact(5, on=14, merchant_fk=3, amount="30", status_fk=2),
            make_fact(6, on=40, merchant_fk=4, amount="5"),
            make_fact(7, on=8, merchant_fk=77, amount="999", status_fk=77),
        ],
    )


def test_weekly_trend_fills_missing_weeks_and_computes_growth_only_from_positive_base(
    trade,
):
    columns = ("merchant_id", "week_start", "amount", "growth", "running_amount")
    assert collect_unique_rows(merchants.weekly_trend(trade), *columns) == {
        ("a", jan(1), 20, None, 20),
        ("a", jan(8), 30, 0.5, 50),
        ("a", jan(15), 0, -1, 50),
        ("a", jan(22), 30, None, 80),
        ("b", jan(1), -15, None, -15),
        ("b", jan(8), 30, None, 15),
        ("c", jan(36), 5, None, 5),
    }


def test_cohort_retention_groups_by_first_active_week(trade):
    assert collect_unique_rows(merchants.cohort_retention(trade)) == {
        (jan(1), 0, 2, 2, 5, 1),
        (jan(1), 1, 2, 2, 60, 1),
        (jan(1), 3, 2, 1, 30, 0.5),
        (jan(36), 0, 1, 1, 5, 1),
    }


def test_activity_spells_split_on_gaps_over_seven_days(trade):
    columns = ("merchant_id", "first_date", "last_date", "idle_days_before", "dormant")
    assert collect_unique_rows(merchants.activity_spells(trade, jan(29)), *columns) == {
        ("a", jan(1), jan(8), None, False),
        ("a", jan(22), jan(22), 13, False),
        ("b", jan(7), jan(14), None, True),
        ("c", jan(40), jan(40), None, False),
    }


def test_concentration_tier_uses_cumulative_share_of_higher_ranked_merchants(trade):
    assert collect_unique_rows(merchants.concentration(trade)) == {
        ("a", 1, 80, 80, 0.8, "A"),
        ("b", 2, 15, 95, 0.95, "B"),
        ("c", 3, 5, 100, 1, "C"),
    }


def test_top_rejected_breaks_ties_by_id_and_uses_current_names(trade):
    assert collect_unique_rows(merchants.top_rejected(trade, places=1)) == {
        (jan(8), 1, "a", "New", 1, 30, 60)
    }


def test_snapshots_use_version_valid_at_month_end_and_facts_from_all_versions(trade):
    snapshots_df = merchants.build_month_end_snapshots(trade, [jan(31), jan(60)])
    assert collect_unique_rows(
        snapshots_df, "month_end", "merchant_pk", "facts", "amount"
    ) == {
        (jan(31), 1, 3, 80),
        (jan(31), 3, 2, 15),
        (jan(60), 2, 0, 0),
        (jan(60), 3, 0, 0),
        (jan(60), 4, 1, 5),
    }


def test_payment_view_includes_historical_and_latest_names_and_excludes_orphans(trade):
    view_df = star.payment_view(trade).filter("payment_id IN (2, 3, 7)")
    assert collect_unique_rows(
        view_df, "payment_id", "merchant_name", "latest_merchant_name", "status"
    ) == {
        (2, "Old", "New", "Rejected"),
        (3, "New", "New", "Approved"),
    }


def test_payment_mix_distinguishes_subtotals_from_unmatched_keys(trade):
    by_status_df = star.payment_mix(trade).filter("rolled_up >= 6")
    assert collect_unique_rows(
        by_status_df, "rolled_up", "status", "facts", "amount", "merchants"
    ) == {
        (6, "Approved", 4, 40, 3),
        (6, "Rejected", 2, 60, 2),
        (6, None, 1, 999, 0),
        (7, None, 7, 1099, 3),
    }


def test_audit_sample_selects_by_hash_and_weights_by_stratum(trade):
    min_hash_id = min(
        (1, 3), key=lambda payment_id: md5(b"%d" % payment_id).hexdigest()
    )
    sample_df = payments.audit_sample(trade, draws=1).filter("merchant_id = 'a'")
    assert collect_unique_rows(sample_df) == {
        ("a", False, 1, min_hash_id, 2, 2),
        ("a", True, 1, 2, 1, 1),
    }


def test_ingestion_lags_use_first_arrival_per_payment(export_of):
    arrivals = [(1, 1), (1, 30), (2, 2), (3, 8), (4, 9), (5, None)]
    export = export_of(
        payments=[
            make_payment(payment_id, on=1, sent=ingestion_day)
            for payment_id, ingestion_day in arrivals
        ]
    )
    assert collect_unique_rows(payments.ingestion_lags(export)) == {
        (jan(1), 4, 0, 1, 8, 8, 0.5, 1)
    }


def test_transition_duration_is_measured_from_start_of_previous_status(export_of):
    events = [
        (1, 1, "Pending"),
        (1, 2, "Pending"),
        (1, 5, "Approved"),
        (3, 1, "Approved"),
    ]
    events += [(2, 1, "Pending"), (2, 3, "Approved"), (2, 4, None)]
    export = export_of(
        payments=[
            make_payment(key, 1, day, status=status) for key, day, status in events
        ]
    )
    assert collect_unique_rows(payments.status_transitions(export)) == {
        ("Pending", "Approved", 2, 2, 3, 4)
    }


def test_duplicate_charges_match_approved_payments_using_latest_records(export_of):
    non_duplicates = [
        make_payment(4, 1, 1, method="Cash"),
        make_payment(5, 2, 2),
        make_payment(3, 1, 2, status="Void"),
    ]
    export = export_of(
        payments=[
            *(make_payment(payment_id, 1, 1) for payment_id in (1, 1, 2, 3)),
            *non_duplicates,
        ]
    )
    columns = ("payment_id", "original_payment_id", "charges")
    assert collect_unique_rows(payments.duplicate_charges(export), *columns) == {
        (2, 1, 2)
    }


def test_recovery_requires_same_amount_within_seven_days(export_of):
    rejected = [
        make_payment(day, on=day, sent=day, status="Rejected") for day in (1, 2, 10)
    ]
    export = export_of(
        payments=[*rejected, make_payment(3, 3, 3, amount="9"), make_payment(9, 9, 9)]
    )
    columns = ("payment_id", "recovery_payment_id", "days_to_recover")
    assert collect_unique_rows(payments.recoveries(export), *columns) == {
        (1, None, None),
        (2, 9, 7),
        (10, None, None),
    }


def test_outliers_exceed_ten_median_absolute_deviations(export_of):
    amounts = ["0", "9", "9", "10", "11", "11", "20.01"]
    facts = [
        make_fact(payment_id, 1, amount=amount)
        for payment_id, amount in enumerate(amounts)
    ]
    export = export_of(
        fact_payments=facts, dim_merchant=[make_merchant_version(1, "m1", 1)]
    )
    outlier = (6, "m1", jan(1), Decimal("20.01"), 10, 1)
    assert collect_unique_rows(payments.amount_outliers(export, min_facts=7)) == {
        outlier
    }


def test_pre_and_post_load_checks(export_of):
    export = export_of(
        payments=[
            make_payment(1, on=5, sent=5),
            make_payment(2, on=5, sent=11, merchant="late", method="Wallet"),
            make_payment(3, on=6, sent=10),
            make_payment(4, on=7, sent=None),
        ],
        fact_payments=[make_fact(1, on=5, amount="9"), make_fact(8, on=5, amount="3")],
        dim_merchant=[
            make_merchant_version(1, "m1", 1),
            make_merchant_version(2, "m1", 6, 6),
        ],
        dim_payment_method=METHODS,
        manage_sources=[make_control_row(10)],
    )
    columns = ("payment_id", "merchant_fk", "matches", "payment_method_fk")
    expected_resolved = {(1, 1, 1, 1), (2, -1, 0, None), (3, 2, 2, 1), (4, 1, 1, 1)}
    assert (
        collect_unique_rows(loads.key_resolution(export), *columns) == expected_resolved
    )
    assert collect_unique_rows(loads.reload_preview(export)) == {
        (jan(5), 1, jan(11), 2, 2, 1, 3)
    }
    expected_skipped = {(3, "behind_watermark"), (4, "no_ingestion_date")}
    assert (
        collect_unique_rows(loads.skipped_payments(export), "payment_id", "reason")
        == expected_skipped
    )
    assert collect_unique_rows(loads.reconciliation(export)) == {
        (jan(5), 1, 10, 2, 12, 0, 1, 1, False),
        (jan(6), 1, 10, 0, 0, 1, 0, 0, False),
    }


def test_dominant_keys_meet_minimum_share_of_total_rows(export_of):
    merchant_ids = ["a"] * 5 + ["b"] * 4 + [None] * 11
    export = export_of(
        payments=[
            make_payment(1, 1, 1, merchant=merchant_id) for merchant_id in merchant_ids
        ]
    )
    expected = {("merchant_id", "a", 5, 20), ("customer_id", "c1", 20, 20)}
    assert collect_unique_rows(estimates.dominant_keys(export, share=0.25)) == expected


def test_risk_propagates_through_shared_customer(export_of):
    export = export_of(
        payments=[
            make_payment(1, 1, 1, "a", status="Rejected"),
            make_payment(2, 1, 1, "b"),
        ]
    )
    assert collect_unique_rows(propagated_risk(export, passes=2)) == {
        ("a", 1, 1, 0.75),
        ("b", 1, 0, 0.25),
    }
