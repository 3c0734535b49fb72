"""Tests for the results and shuffle volume of pivoting order amounts by payment method."""

from decimal import Decimal

import pytest

from martwright.plans.reports.finance import pivot_payment_methods
from tests.comparing import get_physical_plan, collect_sorted_rows, count_shuffled_rows
from tests.made_up import write_sources

BASELINE_PAYMENTS = [
    (payment_id, payment_id // 2, "coupon", "success", 150) for payment_id in range(200)
]
BASELINE_AMOUNTS = [(order_id, 0, 3, 0, 0) for order_id in range(100)]


@pytest.fixture
def pivoted(spark, fixed_plans, tmp_path):
    """Return a function that runs the pivot job on synthetic (id, order, method, status, cents) payments."""

    def run(payments):
        return pivot_payment_methods(
            spark,
            write_sources(tmp_path, raw_payments=[(*row, None) for row in payments]),
        )

    return run


def test_pivot_uses_one_shuffle_and_one_sort_without_hash_aggregate(pivoted):
    amounts_df = pivoted(BASELINE_PAYMENTS + BASELINE_PAYMENTS[:10])
    assert (
        count_shuffled_rows(amounts_df) <= 210
        and collect_sorted_rows(amounts_df) == BASELINE_AMOUNTS
    )
    assert get_physical_plan(amounts_df).count(
        "Sort ["
    ) == 1 and "HashAggregate" not in get_physical_plan(amounts_df)


@pytest.mark.parametrize("order", [None, -1])
def test_skewed_order_is_partitioned_by_payment_id_and_deduplicated_before_shuffle(
    pivoted, order
):
    amounts_df = pivoted(
        BASELINE_PAYMENTS
        + [(1000 + i, order, "gift_card", "success", 100) for i in range(50)] * 40
    )
    assert count_shuffled_rows(
        amounts_df
    ) < 270 and "hashpartitioning(id#" in get_physical_plan(amounts_df)
    assert collect_sorted_rows(amounts_df) == [(order, 0, 0, 0, 50), *BASELINE_AMOUNTS]


@pytest.mark.parametrize("copies", [2, 20], ids=["ordinary orders", "hot orders"])
def test_edge_case_payments_are_deduplicated_and_summed_exactly(pivoted, copies):
    max_bigint = 2**63 - 1
    edge_cases = [
        (-1, None, "coupon", "success", 100),
        (-2, None, "coupon", "success", 100),
    ]
    edge_cases += [
        (-3, -5, "credit_card", "success", max_bigint),
        (-4, -5, "credit_card", "success", max_bigint),
    ]
    edge_cases += [
        (-5, -4, None, "success", 1),
        (-6, -4, "Coupon", "success", 1),
        (-7, -4, "coupon", "success", None),
    ]
    edge_cases += [
        (None, -3, "bank_transfer", "success", -100),
        (-8, -2, "coupon", "fail", 1),
        (-9, -1, "coupon", None, 1),
    ]
    assert collect_sorted_rows(pivoted(BASELINE_PAYMENTS + edge_cases * copies)) == [
        (None, 0, 2, 0, 0),
        (-5, Decimal(2 * max_bigint) / 100, 0, 0, 0),
        (-4, 0, 0, 0, 0),
        (-3, 0, 0, -1, 0),
        *BASELINE_AMOUNTS,
    ]


def test_empty_input_returns_no_rows(pivoted):
    assert collect_sorted_rows(pivoted([])) == []
