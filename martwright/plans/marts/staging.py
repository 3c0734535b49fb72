"""Read a run's sources and apply the staging transformations on demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from martwright.operators import narrowed_to, without_copies
from martwright.plans.marts.models import (
    build_order_fact,
    stage_customers,
    stage_orders,
    stage_payments,
    filter_successful_payments,
    sum_payments_by_order,
)
from martwright.plans.run import Run
from martwright.tables import within_days

MART_SOURCES = ("raw_customers", "raw_orders", "raw_payments")

NON_PRODUCTION_LOOKBACK_DAYS = 30


def read_staged_customers(run: Run) -> DataFrame:
    return stage_customers(run.source("raw_customers"))


def read_staged_orders(run: Run) -> DataFrame:
    """Read staged orders. Non-production targets read only recent orders to keep builds fast."""
    orders = stage_orders(run.source("raw_orders"))
    if run.warehouse.is_production:
        return orders
    return orders.where(
        within_days("order_date", run.time.date(), NON_PRODUCTION_LOOKBACK_DAYS)
    )


def read_staged_payments(run: Run) -> DataFrame:
    """Read the extract's staged payments, including duplicates."""
    return stage_payments(run.source("raw_payments"))


def read_orders_in_window(run: Run, window: Column | None) -> DataFrame:
    return (
        read_staged_orders(run)
        if window is None
        else read_staged_orders(run).where(window)
    )


def amounts_paid(run: Run, window: Column | None = None) -> DataFrame:
    """Return the total of successful payments per order.

    If `window` is given, the matching order IDs prune the payments scan. The result may still include other orders.
    """
    payments = (
        run.warehouse.read("stg_payments")
        if run.payments_stored
        else read_staged_payments(run)
    )
    successful_payments = filter_successful_payments(payments)
    if window is not None:
        successful_payments = narrowed_to(
            successful_payments, read_orders_in_window(run, window), "order_id"
        )
    return sum_payments_by_order(
        successful_payments
        if run.payments_stored
        else without_copies(successful_payments, "payment_id")
    )


def build_fact_from_sources(run: Run, where: Column | None = None) -> DataFrame:
    """Build the order fact without persisting it, optionally filtering the staged orders by `where`."""
    return build_order_fact(read_orders_in_window(run, where), amounts_paid(run))
