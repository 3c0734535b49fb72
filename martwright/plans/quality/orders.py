"""Data quality checks for the order and customer sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.checks import (
    AcceptedValues,
    Check,
    Equality,
    EqualRowCount,
    NotEmptyString,
    Relationships,
)
from martwright.operators import unpivot
from martwright.plans.marts.models import ORDER_STATUSES, stage_orders
from martwright.plans.quality.suites import recorded_failing_rows
from martwright.sources import read_source


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unexpected order statuses with their row counts."""
    return AcceptedValues("status", ORDER_STATUSES).failing_rows(
        read_source(spark, source_dir, "raw_orders")
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders whose customer does not exist."""
    orders = stage_orders(read_source(spark, source_dir, "raw_orders")).select(
        "order_id", "customer_id"
    )
    return Relationships("customer_id", "id").failing_rows(
        orders, read_source(spark, source_dir, "raw_customers")
    )


def check_not_empty_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return blank first and last names, flagging those that are empty even before trimming."""
    names = unpivot(
        read_source(spark, source_dir, "raw_customers"),
        keep="id",
        field_name="column_name",
    )
    is_empty = NotEmptyString("value", trim=False).violated()
    return (
        NotEmptyString("value")
        .failing_rows(names)
        .select("id", "column_name", is_empty.alias("fails_untrimmed"))
    )


def check_equal_rowcount(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare daily order counts between the prior and latest extracts, and record the sum of the differences."""
    check = Check(
        "prior_orders", EqualRowCount(group_by="order_date"), against="raw_orders"
    )
    return recorded_failing_rows(spark, source_dir, check, warehouse_dir)


def check_equality(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return order rows present in only one of the two extracts, and record the failure count."""
    check = Check("prior_orders", Equality(), against="raw_orders")
    return recorded_failing_rows(spark, source_dir, check, warehouse_dir)
