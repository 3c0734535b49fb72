"""Data quality checks for the payment source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.checks import (
    CardinalityEquality,
    Check,
    Equality,
    FewerRowsThan,
    NonNegativeTotal,
    NotNull,
    Relationships,
    SequentialValues,
    Unique,
    UniqueCombination,
)
from martwright.functions.arithmetic import MONEY_TYPE, cents_to_units
from martwright.operators import without_copies
from martwright.plans.marts.models import stage_payments
from martwright.plans.quality.suites import recorded_failing_rows
from martwright.sources import read_source


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate payment IDs."""
    return Unique("id").failing_rows(read_source(spark, source_dir, "raw_payments"))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments with a null order ID."""
    return NotNull("orderid").failing_rows(
        read_source(spark, source_dir, "raw_payments")
    )


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return possible double charges: duplicate combinations of order, method, status and amount."""
    rule = UniqueCombination(["orderid", "paymentmethod", "status", "amount"])
    return rule.failing_rows(read_source(spark, source_dir, "raw_payments"))


def check_sequential_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gaps and duplicates in the payment ID sequence."""
    return SequentialValues("id").failing_rows(
        read_source(spark, source_dir, "raw_payments").select("id")
    )


def check_non_negative_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose refunds exceed their payments."""
    payments = without_copies(
        stage_payments(read_source(spark, source_dir, "raw_payments")), "payment_id"
    )
    negative_totals = NonNegativeTotal("amount", group_by="order_id").failing_rows(
        payments
    )
    return negative_totals.select(
        "order_id", F.col("total").cast(MONEY_TYPE).alias("total_amount")
    )


def check_relationships_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return successful payments with no matching non-cancelled order."""
    successful_payments = read_source(spark, source_dir, "raw_payments").where(
        "status = 'success'"
    )
    payments = successful_payments.select(
        F.col("id").alias("payment_id"), F.col("orderid").alias("order_id")
    )
    rule = Relationships("order_id", "id", other_where="status != 'cancelled'")
    return rule.failing_rows(payments, read_source(spark, source_dir, "raw_orders"))


def check_cardinality_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose payment count differs between the prior and latest extracts."""
    return CardinalityEquality("orderid", "orderid").failing_rows(
        *_read_payment_extracts(spark, source_dir)
    )


def check_equality_precision(
    spark: SparkSession, source_dir: str, *, precision: int = 1
) -> DataFrame:
    """Return payments whose order or amount differs between extracts, rounding amounts to `precision` decimal places."""
    converted_extracts = [
        df.withColumn("amount", cents_to_units("amount"))
        for df in _read_payment_extracts(spark, source_dir)
    ]
    return Equality(
        exclude=["STATUS", "paymentmethod", "Created"], precision=precision
    ).failing_rows(*converted_extracts)


def check_fewer_rows_than(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that row counts per method and status have grown since the prior extract, and record the total shortfall."""
    check = Check(
        "prior_payments",
        FewerRowsThan(group_by=["paymentmethod", "status"]),
        against="raw_payments",
    )
    return recorded_failing_rows(spark, source_dir, check, warehouse_dir)


def _read_payment_extracts(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [
        read_source(spark, source_dir, name)
        for name in ("prior_payments", "raw_payments")
    ]
