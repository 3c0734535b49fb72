"""Streaming jobs for payments. Each micro-batch is joined to the orders extract as of processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.folders import staged
from martwright.functions.arithmetic import MONEY_TYPE
from martwright.operators import (
    key_join,
    lookup_join,
    narrowed_to,
    union_tables,
    without_copies,
)
from martwright.plans.marts.models import (
    PAYMENT_SUCCESS_STATUS,
    PAYMENT_METHODS,
    stage_orders,
    stage_payments,
)
from martwright.sources import read_source, stream_source
from martwright.streaming.feed import (
    MicroBatch,
    feed,
    first_arrivals,
    make_schema_check,
)
from martwright.tables import Warehouse, accumulate

# Aggregate functions for merging an order's stored totals with those of a new batch.
ORDER_TOTALS = {
    "n_payments": F.sum,
    "amount": F.sum,
    "first_payment_at": F.min,
    "last_batch": F.max,
    "customer_id": lambda customer_id: F.max_by(customer_id, "last_batch"),
}


def stream_order_amounts(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a running payment count and paid total per order, deduplicating by payment ID."""
    warehouse = warehouse or Warehouse(spark)
    totals_table = warehouse.table(
        "order_amounts", warehouse.by_time("first_payment_at")
    )
    processed_table = warehouse.table(
        "counted_payments", warehouse.by_time("created_at")
    )

    def update_totals(batch: MicroBatch) -> None:
        orders_df = stage_orders(read_source(spark, source_dir, "raw_orders")).select(
            "order_id", "customer_id"
        )
        # Commit the processed IDs last so a batch replayed after a restart finds the same new payments.
        with staged(
            first_arrivals(batch.rows, processed_table, "payment_id")
        ) as new_payments_df:
            if batch.is_new_to(totals_table):
                increment_df = _totals_by_order(new_payments_df, orders_df).withColumn(
                    "last_batch", F.lit(batch.number)
                )
                accumulate(
                    totals_table, increment_df, "order_id", ORDER_TOTALS, batch.progress
                )
            processed_table.append(
                new_payments_df.select("payment_id", "created_at"), batch.progress
            )

    payments_df = stage_payments(stream_source(spark, source_dir, "raw_payments")).drop(
        "payment_method"
    )
    order_payments_df = payments_df.where("order_id IS NOT NULL")
    feed(
        order_payments_df,
        processed_table,
        update_totals,
        every,
        make_schema_check(spark, source_dir, "raw_payments"),
    )
    return totals_table.read().select("order_id", "customer_id", "n_payments", "amount")


def unknown_orders(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the distinct non-null `orderid` values in the source payments that have no matching source order."""
    known_ids_df = narrowed_to(
        orders_df.select(F.col("id").alias("orderid")), payments_df, "orderid"
    ).distinct()
    return key_join(
        payments_df.select("orderid").dropna().distinct(),
        known_ids_df,
        "orderid",
        "anti",
    )


def with_reasons(payments_df: DataFrame, unknown_orders_df: DataFrame) -> DataFrame:
    """Add a `reasons` column with each payment's failed validation rules, comma-separated, or null if it is valid."""
    violations = {
        "missing_order": F.col("orderid").isNull(),
        "unknown_order": F.col("_unknown"),
        "bad_method": ~F.col("paymentmethod").isin(*PAYMENT_METHODS),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in violations.items())
    )
    joined_df = lookup_join(
        payments_df, unknown_orders_df.withColumn("_unknown", F.lit(True)), "orderid"
    )
    return joined_df.withColumn("reasons", F.nullif(reasons, F.lit(""))).drop(
        "_unknown"
    )


def stream_payment_quarantine(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Accept valid payments, quarantine invalid ones with their failure reasons, and return each payment's route."""
    warehouse = warehouse or Warehouse(spark)
    accepted_table = warehouse.table("accepted_payments")
    quarantine_table = warehouse.table("quarantined_payments")

    def route_payments(batch: MicroBatch) -> None:
        orders_df = read_source(spark, source_dir, "raw_orders")
        # Unknown orders are usually few. Once their size is known, Spark can broadcast them and not shuffle payments.
        with staged(unknown_orders(batch.rows, orders_df)) as unknown_orders_df:
            validated_df = with_reasons(batch.rows, unknown_orders_df)
            if batch.is_new_to(quarantine_table):
                quarantine_table.append(
                    validated_df.where("reasons IS NOT NULL"), batch.progress
                )
            accepted_table.append(
                validated_df.where("reasons IS NULL").drop("reasons"), batch.progress
            )

    payments_df = stream_source(spark, source_dir, "raw_payments")
    feed(
        payments_df,
        accepted_table,
        route_payments,
        every,
        make_schema_check(spark, source_dir, "raw_payments"),
    )
    return union_tables(
        {"accepted": accepted_table.read(), "quarantined": quarantine_table.read()},
        source_column="route",
    ).select(
        F.col("id").alias("payment_id"),
        F.col("orderid").alias("order_id"),
        F.col("paymentmethod").alias("payment_method"),
        "route",
        "reasons",
    )


def _totals_by_order(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    totals_df = payments_df.groupBy("order_id").agg(
        F.count("*").alias("n_payments"),
        F.sum(F.when(F.col("status") == PAYMENT_SUCCESS_STATUS, F.col("amount")))
        .cast(MONEY_TYPE)
        .alias("amount"),
        F.min("created_at").alias("first_payment_at"),
    )
    return key_join(
        totals_df,
        without_copies(narrowed_to(orders_df, payments_df, "order_id"), "order_id"),
        "order_id",
    )
