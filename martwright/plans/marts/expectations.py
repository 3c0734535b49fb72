"""Data quality check definitions for the source and mart tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from martwright.checks import (
    AcceptedValues,
    Check,
    NonNegativeTotal,
    NotNull,
    Relationships,
    Unique,
    run_checks,
)
from martwright.plans.marts.models import ORDER_STATUSES, PAYMENT_METHODS
from martwright.plans.run import Run
from martwright.sources import SCHEMAS

SOURCE_CHECKS = (
    Check("raw_customers", Unique("id")),
    Check("raw_customers", NotNull("id")),
    Check("raw_orders", Unique("id")),
    Check("raw_orders", NotNull("id")),
    Check("raw_orders", AcceptedValues("status", ORDER_STATUSES)),
    Check("raw_orders", Relationships("user_id", "id"), against="raw_customers"),
    Check("raw_payments", Unique("id")),
    Check("raw_payments", NotNull("id")),
    Check("raw_payments", NotNull("orderid")),
    Check("raw_payments", AcceptedValues("paymentmethod", PAYMENT_METHODS)),
)

MART_CHECKS = (
    Check("stg_payments", NonNegativeTotal("amount", group_by="order_id")),
    Check("fct_orders", Unique("order_id")),
    Check("fct_orders", NotNull("order_id")),
    Check("fct_orders", NotNull("customer_id")),
    Check("fct_orders", NotNull("amount")),
)

# Known source data quality issues that the models tolerate: duplicate rows, unexpected categorical values,
# orders without a known customer, payments without an order and double refunds.
KNOWN_CHECK_FAILURES = {
    ("raw_customers", "id", "unique"),
    ("raw_orders", "id", "unique"),
    ("raw_orders", "status", "accepted_values"),
    ("raw_orders", "user_id", "relationships"),
    ("raw_payments", "id", "unique"),
    ("raw_payments", "orderid", "not_null"),
    ("raw_payments", "paymentmethod", "accepted_values"),
    ("stg_payments", "amount", "non_negative_total"),
    ("fct_orders", "customer_id", "not_null"),
}

STRICT_CHECKS = SOURCE_CHECKS + MART_CHECKS
# Quality gate for the build: the same checks and metrics, with known failures downgraded to warnings.
BUILD_CHECKS = tuple(
    replace(check, severity="warn") if check.identity in KNOWN_CHECK_FAILURES else check
    for check in STRICT_CHECKS
)


def get_checks_for_table(
    table: str, checks: Sequence[Check] = STRICT_CHECKS
) -> list[Check]:
    return [check for check in checks if check.table == table]


def record_checks(
    run: Run, checks: Sequence[Check], *, keep_rows: bool = False
) -> DataFrame:
    """Run checks on a run's source and warehouse tables. Failures are recorded and returned, not raised."""

    def read_table(name: str) -> DataFrame:
        return run.source(name) if name in SCHEMAS else run.warehouse.read(name)

    return run_checks(checks, read_table, run.warehouse, keep_rows=keep_rows)
