"""Mart models defined as pure DataFrame transformations.

Sources contain duplicate rows. Staging preserves them so that data quality checks can detect them;
the fact and dimension models deduplicate them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import as_literal
from martwright.functions.arithmetic import cents_to_units, money_or_zero
from martwright.operators import key_join, lookup_join, one_row_per_key, without_copies

# Accepted values for the categorical source columns.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
COMPLETED = "completed"
PAYMENT_SUCCESS_STATUS = "success"

# Staging columns, defined as SQL expressions so that published views can reuse them.
CUSTOMER_COLUMNS = ("id AS customer_id", "first_name", "last_name")
ORDER_COLUMNS = ("id AS order_id", "user_id AS customer_id", "order_date", "status")

# Watermark for the initial load. Dates at or before this value are treated as placeholders.
SENTINEL_TIMESTAMP = datetime(1900, 1, 1)


def stage_customers(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(*CUSTOMER_COLUMNS)


def stage_orders(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(*ORDER_COLUMNS)


def stage_payments(payments: DataFrame) -> DataFrame:
    """Stage payments with a valid timestamp, converting amounts from cents to currency units."""
    return payments.where(F.col("created") > as_literal(SENTINEL_TIMESTAMP)).select(
        F.col("id").alias("payment_id"),
        F.col("orderid").alias("order_id"),
        F.col("paymentmethod").alias("payment_method"),
        "status",
        cents_to_units("amount").alias("amount"),
        F.col("created").alias("created_at"),
    )


def has_valid_order_date() -> Column:
    """Return a predicate matching orders whose date is non-null and after the sentinel date."""
    return F.col("order_date") > F.lit(SENTINEL_TIMESTAMP.date())


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    """Return the successful staged payments that have an order ID."""
    successful_payments = payments.where(
        (F.col("status") == PAYMENT_SUCCESS_STATUS) & F.col("order_id").isNotNull()
    )
    return successful_payments.select("payment_id", "order_id", "amount")


def sum_payments_by_order(payments: DataFrame) -> DataFrame:
    """Sum `amount` per order, net of refunds. The payments must already be deduplicated."""
    return payments.groupBy("order_id").agg(F.sum("amount").alias("amount"))


def build_order_rows(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Join staged orders to their payment totals, preserving duplicates and defaulting `amount` to 0."""
    return lookup_join(orders, paid, "order_id").withColumn(
        "amount", money_or_zero("amount")
    )


def build_deduplicated_order_rows(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Like `build_order_rows`, but deduplicate orders, assuming that rows sharing an ID are exact duplicates."""
    return key_join(without_copies(orders, "order_id"), paid, "order_id").withColumn(
        "amount", money_or_zero("amount")
    )


def build_order_rows_for_merge(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Like `build_deduplicated_order_rows`, but fail on conflicting rows for an order ID, as a merge requires.

    Conflict detection reuses the join's shuffle.
    """
    return key_join(one_row_per_key(orders, "order_id"), paid, "order_id").withColumn(
        "amount", money_or_zero("amount")
    )


def build_order_fact(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Return one row per order with a valid date."""
    return build_deduplicated_order_rows(orders.where(has_valid_order_date()), paid)


def build_customer_dimension(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row per staged customer with first and latest order dates, order count and lifetime value.

    Orders are aggregated before the join to avoid skew from customers with a large share of the orders.
    """
    order_metrics = fact.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("*").alias("number_of_orders"),
        F.sum("amount").alias("lifetime_value"),
    )
    return (
        key_join(without_copies(customers, "customer_id"), order_metrics, "customer_id")
        .withColumn("number_of_orders", F.coalesce("number_of_orders", F.lit(0)))
        .withColumn("lifetime_value", money_or_zero("lifetime_value"))
    )
