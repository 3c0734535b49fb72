"""Standalone mart jobs. Each builds into a new warehouse and returns its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.marts.build import (
    build_marts,
    build_report,
    load_dimension,
    load_fact,
    load_payments,
    offer_customers,
    offer_orders,
)
from martwright.plans.marts.expectations import get_checks_for_table, record_checks
from martwright.plans.marts.staging import build_fact_from_sources
from martwright.plans.run import (
    LATEST_EXTRACT_TIME,
    Run,
    run_on_both_extracts,
    create_run,
)
from martwright.session import run_concurrently
from martwright.tables import PRODUCTION, Warehouse


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer source with mart column names and register it as a SQL view."""
    return offer_customers(create_run(spark, source_dir))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order source with mart column names and register it as a SQL view."""
    return offer_orders(create_run(spark, source_dir))


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load of staged payments, recording source check results concurrently."""
    run = create_run(spark, source_dir)
    table, _ = run_concurrently(
        spark,
        [
            lambda: load_payments(run),
            lambda: record_checks(run, get_checks_for_table("raw_payments")),
        ],
    )
    return table.read()


def stg_payments_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load staged payments from the prior extract, then merge in the latest extract."""
    return run_on_both_extracts(create_run(spark, source_dir), load_payments).read()


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all validly dated orders and their payment totals into the fact table, and record its check results."""
    run = create_run(spark, source_dir)
    table = load_fact(run)
    record_checks(run, get_checks_for_table("fct_orders"))
    return table.read()


def fct_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully load the order fact table from the prior extract, then merge recent orders from the latest extract."""
    return run_on_both_extracts(create_run(spark, source_dir), load_fact).read()


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension with first and latest order dates, order count and lifetime value."""
    run = create_run(spark, source_dir)
    return load_dimension(run, build_fact_from_sources(run)).read()


def build_marts_full(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    target: str = PRODUCTION,
    full_refresh: bool = True,
) -> DataFrame:
    """Build all marts (full refresh by default) and report their row counts, distinct key counts and total amounts."""
    run = Run(
        Warehouse(spark, warehouse_dir, target), source_dir, full_refresh=full_refresh
    )
    return build_report(build_marts(run))


def build_marts_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension after an initial build on the prior extract and an incremental one on the latest."""
    return run_on_both_extracts(create_run(spark, source_dir), build_marts)[
        "dim_customers"
    ]


def build_marts_dev(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    target: str = "dev",
    run_time: datetime = LATEST_EXTRACT_TIME,
) -> DataFrame:
    """Build isolated development marts from recent orders only and return the customer dimension."""
    return build_marts(
        Run(Warehouse(spark, warehouse_dir, target), source_dir, run_time)
    )["dim_customers"]
