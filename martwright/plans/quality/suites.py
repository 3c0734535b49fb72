"""Data quality check suites. Results are also appended to the warehouse's `check_results` table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.checks import (
    Check,
    Equality,
    EqualRowCount,
    NotNull,
    Unique,
    run_checks,
)
from martwright.plans.marts.build import load_fact, load_payments
from martwright.plans.marts.expectations import (
    MART_CHECKS,
    SOURCE_CHECKS,
    record_checks,
)
from martwright.plans.run import Run
from martwright.sources import read_as_delivered
from martwright.tables import Warehouse

MONITORING_CHECKS = (
    Check(
        "deliveries",
        NotNull("fee"),
        name="fee_filled",
        where="is_contactless",
        fail_if="> 50",
    ),
    Check("raw_orders", Unique("id"), name="order_id_unique", severity="warn"),
    Check(
        "prior_orders",
        Equality(),
        name="orders_equal",
        against="raw_orders",
        fail_if="> 100",
    ),
    Check(
        "prior_orders",
        EqualRowCount(group_by="order_date"),
        name="daily_rowcount",
        against="raw_orders",
        warn_if="> 500",
        fail_if="> 5000",
    ),
)


def source_check_suite(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    keep_rows: bool = False,
) -> DataFrame:
    """Run the source checks on customers, orders and payments and return the results."""
    return record_checks(
        Run(Warehouse(spark, warehouse_dir), source_dir),
        SOURCE_CHECKS,
        keep_rows=keep_rows,
    )


def mart_check_suite(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    keep_rows: bool = False,
) -> DataFrame:
    """Load the staged payments and the order fact table, then run their checks and return the results."""
    run = Run(Warehouse(spark, warehouse_dir), source_dir, payments_stored=True)
    load_payments(run)
    load_fact(run)
    return record_checks(run, MART_CHECKS, keep_rows=keep_rows)


def check_suite_thresholds(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the monitoring checks with their failure thresholds, store the failing rows and return the results."""
    results = record_checks(
        Run(Warehouse(spark, warehouse_dir), source_dir),
        MONITORING_CHECKS,
        keep_rows=True,
    )
    return results.select("check_name", "failures", "status")


def recorded_failing_rows(
    spark: SparkSession, source_dir: str, check: Check, warehouse_dir: str | None
) -> DataFrame:
    """Run one check on the sources as delivered, record its result, and return its stored failing rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_checks(
        [check],
        partial(read_as_delivered, spark, source_dir),
        warehouse,
        keep_rows=True,
        strict=True,
    )
    return warehouse.read(check.failing_rows_table)
