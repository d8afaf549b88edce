"""Tests that compare sketches with exact results and evaluate models on held-out payments."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random
from statistics import median_low

import numpy as np
import pytest

from tests.comparison import connect_duckdb
from tests.rows import (
    METHODS,
    STATUSES,
    make_fact,
    jan,
    collect_sorted,
    make_payment,
    make_merchant_version,
)
from tillstar.models.segments import FEATURES
from tillstar.operators.quantiles import median_cents
from tillstar.queries import estimates
from tillstar.queries.estimates_sql import (
    METHOD_RATES,
    TRAILING_CUSTOMERS,
    TRAINING_MEANS,
)
from tillstar.reports.estimates import store_customer_sketches, trailing_customers
from tillstar.schema import PAYMENTS
from tillstar.sources.scratch import create_small_df


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def roc_auc(labels, scores):
    labels, scores = np.array(labels), np.array(scores)
    negative_scores = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negative_scores)


def test_approx_customer_counts_are_within_tolerance(spark, folder):
    exact = sorted(connect_duckdb(folder).sql(TRAILING_CUSTOMERS).fetchall())
    estimated = sorted(estimates.approx_trailing_customers(spark, folder).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (*_, exact_count) in zip(estimated, exact):
        assert abs(row.customers - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_customer_counts_ignore_only_duplicates_and_nulls(spark, export_of):
    rows = [make_payment(1, on=day, sent=1) for day in (0, 1, 84, 84, 400, None)]
    rows += [(*rows[2][:6], customer_id, None) for customer_id in ("", None)]
    result_df = estimates.approx_trailing_customers(
        spark, export_of(payments=rows).folder
    )
    assert collect_sorted(result_df, "days", "active_days", "customers") == [
        (7, 2, 2),
        (30, 2, 2),
        (90, 3, 2),
    ]


def test_later_deliveries_merge_into_stored_sketches(export_of):
    def make_customer_payment(day, customer_id):
        return (*make_payment(1, day, day)[:6], customer_id, None)

    first_batch = export_of(
        payments=[make_customer_payment(1, "a"), make_customer_payment(2, "b")]
    )
    second_batch = export_of(
        payments=[make_customer_payment(2, "a"), make_customer_payment(2, "c")]
    )
    warehouse = first_batch.working_copy()
    for batch in (first_batch, second_batch, second_batch):
        with warehouse.transaction() as txn:
            txn.adopt(PAYMENTS, batch.path_of(PAYMENTS))
            store_customer_sketches(txn)
    assert collect_sorted(
        trailing_customers(txn, jan(5), [7]), "active_days", "customers"
    ) == [(2, 3)]


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, export_of):
    rng = Random(2)
    amounts = {
        key: sorted(
            Decimal(rng.randint(-(10**10) + 1, 10**10 - 1)) / 100 for _ in range(size)
        )
        for key, size in enumerate([1, 2, 3, 10, 199, 20_000])
    }
    export = export_of(
        dim_merchant=[make_merchant_version(key, str(key), 1) for key in amounts],
        fact_payments=[
            make_fact(1, 1, key, amount) for key in amounts for amount in amounts[key]
        ],
    )
    rows = estimates.approx_amount_quantiles(spark, export.folder).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        values = amounts[int(row.merchant_id)]
        assert (row.facts, row.min_amount, row.max_amount) == (
            len(values),
            values[0],
            values[-1],
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = (quantile - 0.005) * len(values)
            max_rank = (quantile + 0.005) * len(values)
            assert (
                math.floor(min_rank)
                <= values.index(estimate) + 1
                <= math.ceil(max_rank)
            )


def test_medians_are_exact_across_buckets(spark):
    rng, amounts_by_key = Random(4), defaultdict(list)
    counts = [
        (rng.randrange(30), rng.randint(-6, 6) * 50_000, rng.randint(1, 4))
        for _ in range(200)
    ]
    for key, amount, count in counts:
        amounts_by_key[key] += [amount] * count
    counts_df = create_small_df(spark, counts, "key int, amount bigint, count bigint")
    medians = collect_sorted(
        median_cents(counts_df, ["key"], "amount", "median"), "key", "size", "median"
    )
    assert medians == [
        (key, len(amounts), median_low(amounts))
        for key, amounts in sorted(amounts_by_key.items())
    ]


def test_rejection_model_beats_method_rate_baseline_on_holdout(spark, folder):
    baseline = dict(connect_duckdb(folder).sql(METHOD_RATES).fetchall())
    ids, labels, scores = zip(*estimates.rejection_risk_model(spark, folder).collect())
    assert sorted(ids) == sorted(baseline)
    assert abs(np.mean(scores) - np.mean(labels)) < 0.03
    baseline_auc = roc_auc(labels, [baseline[payment_id] for payment_id in ids])
    assert roc_auc(labels, scores) > baseline_auc + 0.02


def test_rejection_scores_have_no_label_leakage(spark, export_of):
    history = [
        make_payment(payment_id, on=5, sent=5, amount="-1") for payment_id in range(10)
    ]
    scores = []
    for status in ("Approved", "Rejected"):
        holdout = [
            make_payment(20, 80, 80, status=status),
            make_payment(21, 80, 80, "new", "0", status, "New"),
        ]
        scored_df = estimates.rejection_risk_model(
            spark, export_of(payments=history + holdout).folder
        )
        scores.append(
            [score for _, score in collect_sorted(scored_df, "payment_id", "score")]
        )
    assert scores[0] == pytest.approx(scores[1])
    assert len(scores[0]) == 2 and all(0 <= score <= 1 for score in scores[0])


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    means = dict(connect_duckdb(folder).sql(TRAINING_MEANS).fetchall())
    rows = estimates.merchant_volume_forecast(spark, folder).collect()
    merchant_days = {(row.merchant_id, row.forecast_date) for row in rows}
    assert len(merchant_days) == len(rows) == 7 * len(means)
    assert all(0 <= row.forecast < math.inf for row in rows)
    forecast_error, baseline_error = (
        sum(
            (row[column] - row.actual) ** 2 / (1 + means[row.merchant_id])
            for row in rows
        )
        for column in ("forecast", "last_week")
    )
    assert forecast_error < 0.8 * baseline_error


def test_forecast_uses_only_training_window(spark, export_of):
    monday_facts = [make_fact(1, on=day) for day in range(1, 43, 7) for _ in range(2)]
    export = export_of(
        dim_merchant=[
            make_merchant_version(1, "m1", 1),
            make_merchant_version(2, "new", 1),
        ],
        fact_payments=[
            *monday_facts,
            make_fact(2, on=0),
            make_fact(3, on=44),
            make_fact(4, 44, 2),
            make_fact(5, 8, 99),
        ],
    )
    forecast_df = estimates.merchant_volume_forecast(spark, export.folder)
    assert collect_sorted(
        forecast_df, "forecast_date", "actual", "last_week", "forecast"
    ) == [
        (date(2024, 2, 12), 0, 2, pytest.approx(2)),
        (date(2024, 2, 13), 1, 0, 0),
        *((date(2024, 2, day), 0, 0, 0) for day in range(14, 19)),
    ]


def test_segments_have_low_within_cluster_variance(spark, folder):
    rows = estimates.merchant_segments(spark, folder).collect()
    points = np.array([[row[feature] for feature in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_segmentation_handles_too_few_and_identical_merchants(spark, export_of):
    facts = [
        make_fact(day, on=day, merchant_fk=key, amount="-9", status_fk=1 + (day > 7))
        for key, num_days in ((1, 10), (2, 10), (3, 9), (99, 10))
        for day in range(1, num_days + 1)
    ]
    export = export_of(
        fact_payments=facts,
        dim_merchant=[make_merchant_version(key, f"m{key}", 1) for key in (1, 2, 3)],
        dim_payment_method=METHODS,
        dim_payment_status=STATUSES,
    )
    rows = collect_sorted(
        estimates.merchant_segments(spark, export.folder), *FEATURES, "segment"
    )
    assert rows == [pytest.approx((math.log(10), math.log(10), 0.3, 1, 0.2, 0))] * 2
