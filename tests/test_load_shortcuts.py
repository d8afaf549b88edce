"""Tests that large loads run expensive steps only where needed, without changing results."""

import pytest

from tests.rows import jan, collect_sorted, make_payment, make_merchant_version
from tillstar.operators.validity import join_as_of, build_placeholders
from tillstar.schema import DIM_MERCHANT, MERCHANT_SCD2, PAYMENTS

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("second_start, matches", [(6, 1), (5, 2), (1, 2)])
def test_as_of_join_uses_window_only_when_versions_overlap(
    export_of, second_start, matches
):
    export = export_of(
        payments=[
            make_payment(1, 5, 9),
            make_payment(2, 6, 9),
            make_payment(3, 5, 9, merchant="m2"),
        ],
        dim_merchant=[
            make_merchant_version(1, "m1", 1, 5),
            make_merchant_version(2, "m1", second_start),
            make_merchant_version(3, "m2", 2, 1),
            make_merchant_version(4, "m2", 2),
        ],
    )
    joined_df = join_as_of(
        export.read(PAYMENTS), export.read(DIM_MERCHANT), MERCHANT_SCD2, "payment_date"
    )
    expected = [(1, matches, matches), (2, 2, 1), (3, 4, 1)]
    assert collect_sorted(joined_df, "payment_id", "version", "matches") == expected
    assert ("Window" in get_executed_plan(joined_df)) == (matches > 1)


def test_build_placeholders_semi_joins_merchants_when_few_payments_are_unmatched(
    export_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    export = export_of(
        payments=[make_payment(1, 2, 9), make_payment(2, 4, 9), make_payment(3, 8, 9)],
        dim_merchant=[
            make_merchant_version(1, "m1", 3, 5),
            make_merchant_version(2, "m2", 1),
        ],
    )
    payments_df = export.read(PAYMENTS)
    versions_df = export.read(DIM_MERCHANT)
    placeholders_df = build_placeholders(
        payments_df, versions_df, MERCHANT_SCD2, "payment_date"
    )
    assert collect_sorted(placeholders_df, "from_date", "to_date") == [
        (jan(2), jan(2)),
        (jan(8), jan(8)),
    ]
    assert "LeftSemi" in get_executed_plan(placeholders_df)
