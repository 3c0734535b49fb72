"""Revenue and payment reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import cents_to_units, period_start, safe_divide, width_bucket
from martwright.functions.arguments import Names, as_literal
from martwright.functions.arithmetic import money_or_zero
from martwright.operators import (
    as_arrays,
    group_by_leading,
    has_hot_key,
    key_join,
    on_calendar,
    pivot_columns,
    single_value,
    without_copies,
)
from martwright.operators.series import within_calendar
from martwright.plans.marts.build import load_dimension, load_fact
from martwright.plans.marts.models import (
    COMPLETED,
    PAYMENT_SUCCESS_STATUS,
    PAYMENT_METHODS,
)
from martwright.plans.marts.staging import build_fact_from_sources
from martwright.plans.run import create_run
from martwright.sources import read_source


def quarterly_trend(fact: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and distinct customers for completed orders by quarter, oldest first."""
    return (
        fact.where(F.col("status") == COMPLETED)
        .groupBy(period_start("order_date", "quarter").alias("quarter"))
        .agg(
            F.count("*").alias("total_orders"),
            money_or_zero(F.sum("amount")).alias("total_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy("quarter")
    )


def quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the quarterly trend of completed orders directly from the source tables."""
    return quarterly_trend(
        build_fact_from_sources(
            create_run(spark, source_dir), where=F.col("status") == COMPLETED
        )
    )


def daily_revenue_spine(
    spark: SparkSession,
    source_dir: str,
    *,
    unit: str = "day",
    start: date = date(2025, 4, 1),
    end: date = date(2026, 5, 1),
) -> DataFrame:
    """Aggregate order count and revenue over a date spine, zero-filling periods without orders."""
    measures = [
        F.count("*").alias("total_orders"),
        money_or_zero(F.sum("amount")).alias("total_revenue"),
    ]
    orders = build_fact_from_sources(
        create_run(spark, source_dir),
        where=within_calendar("order_date", unit, start, end),
    )
    return on_calendar(orders, "order_date", unit, start, end, measures)


def monthly_finance(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by month, with the count and mean lifetime value of buyers in the dimension."""
    customer_totals = fact.groupBy(
        period_start("order_date", "month").alias("order_month"), "customer_id"
    ).agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    # Customers missing from the dimension have a null lifetime value and are not counted.
    buyer_count = F.count("lifetime_value")
    return (
        key_join(
            customer_totals,
            dimension.select("customer_id", "first_order_date", "lifetime_value"),
            "customer_id",
        )
        .groupBy("order_month")
        .agg(
            F.sum("orders").alias("total_orders"),
            money_or_zero(F.sum("revenue")).alias("total_revenue"),
            buyer_count.alias("buyers"),
            F.count_if(
                period_start("first_order_date", "month") == F.col("order_month")
            ).alias("new_buyers"),
            safe_divide(F.sum("lifetime_value").cast("double"), buyer_count).alias(
                "avg_lifetime_value"
            ),
        )
    )


def monthly_finance_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact and customer dimension tables, then compute monthly finance metrics from them."""
    run = create_run(spark, source_dir)
    fact = load_fact(run).read()
    return monthly_finance(fact, load_dimension(run, fact).read())


def pivot_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum successful payments per order, pivoted by payment method."""
    payments = read_source(spark, source_dir, "raw_payments").where(
        F.col("status") == PAYMENT_SUCCESS_STATUS
    )
    is_skewed = has_hot_key(payments, "orderid")
    if is_skewed is None:
        return _pivot_unskewed_orders(payments)
    return _pivot_unskewed_orders(payments.where(~is_skewed)).unionByName(
        _pivot_skewed_orders(payments.where(is_skewed))
    )


def width_bucket_histogram(
    spark: SparkSession,
    source_dir: str,
    *,
    low: int = 0,
    high: int = 10_000,
    buckets: int = 20,
) -> DataFrame:
    """Count and sum payments by payment method and equal-width amount bucket, in cents."""
    payments = without_copies(read_source(spark, source_dir, "raw_payments"), "id")
    return payments.groupBy(
        "paymentmethod", width_bucket("amount", low, high, buckets).alias("bucket")
    ).agg(F.count("*").alias("n_payments"), F.sum("amount").alias("amount_cents"))


def group_by_first_n(
    spark: SparkSession,
    source_dir: str,
    *,
    exclude: Names = ("id", "created"),
    count: int = 3,
) -> DataFrame:
    """Count payment rows and sum amounts in cents, grouped by the first `count` columns not in `exclude`."""
    grouped = group_by_leading(
        read_source(spark, source_dir, "raw_payments"), count, exclude
    )
    return grouped.agg(
        F.count("*").alias("n_rows"), F.sum("amount").alias("amount_cents")
    )


def columns_as_arrays(
    spark: SparkSession, source_dir: str, *, max_rows: int | None = None
) -> DataFrame:
    """Return payment row counts by method and status as a single row of parallel arrays for charting."""
    group_columns = ["paymentmethod", "status"]
    counts = (
        read_source(spark, source_dir, "raw_payments")
        .groupBy(*group_columns)
        .agg(F.count("*").alias("n_rows"))
    )
    return as_arrays(counts, order_by=group_columns, max_rows=max_rows)


def single_value_lookup(
    spark: SparkSession,
    source_dir: str,
    *,
    statuses: Sequence[str] = (PAYMENT_SUCCESS_STATUS, "chargeback"),
    default: datetime = datetime(2022, 1, 1),
) -> DataFrame:
    """Return each status's latest timestamp in the prior extract and the count of all payments created after it."""
    prior_payments = read_source(spark, source_dir, "prior_payments").where(
        F.col("created").isNotNull()
    )

    def build_status_summary(status: str) -> Column:
        newest_first = prior_payments.where(F.col("status") == status).orderBy(
            F.desc("created")
        )
        latest_created = single_value(
            newest_first.select(F.col("created").cast("string"))
        )
        cutoff = as_literal(latest_created or default).cast("timestamp_ntz")
        return F.struct(
            F.lit(status).alias("status"),
            cutoff.alias("cutoff"),
            F.lit(latest_created is None).alias("used_default"),
            F.count_if(F.col("created") > cutoff).alias("newer_rows"),
        )

    summaries = read_source(spark, source_dir, "raw_payments").agg(
        F.array(*map(build_status_summary, statuses)).alias("answers")
    )
    return summaries.select(F.inline("answers"))


def _pivot_unskewed_orders(payments: DataFrame) -> DataFrame:
    """Deduplicate and pivot payments with one shuffle and one sort, since duplicates share an order ID."""
    deduped = without_copies(payments.repartition("orderid"), ["orderid", "id"])
    # A window sums the sorted rows one order at a time; a groupBy would hold all of a task's orders in memory.
    order_window = Window.partitionBy("orderid")
    amounts = _amounts_by_method(lambda amount: F.sum(amount).over(order_window))
    is_last = F.col("id").eqNullSafe(F.max("id").over(order_window))
    return (
        deduped.select(
            F.col("orderid").alias("order_id"), *amounts, is_last.alias("_last")
        )
        .where("_last")
        .drop("_last")
    )


def _pivot_skewed_orders(payments: DataFrame) -> DataFrame:
    """Pivot orders with too many payments for one task, using partial aggregation after a shuffle by payment ID."""
    return (
        without_copies(payments, "id")
        .groupBy(F.col("orderid").alias("order_id"))
        .agg(*_amounts_by_method(F.sum))
    )


def _amounts_by_method(sum_func: Callable[[Column], Column]) -> list[Column]:
    return pivot_columns(
        "paymentmethod",
        PAYMENT_METHODS,
        aggregate=lambda amount: money_or_zero(sum_func(amount)),
        then=cents_to_units("amount"),
        otherwise=None,
        suffix="_amount",
    )
