"""Data quality checks for the delivery source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.checks import (
    AcceptedRange,
    AtLeastOne,
    Check,
    ColumnsEqual,
    ExpressionIsTrue,
    InList,
    MutuallyExclusiveRanges,
    NotNullProportion,
    Recency,
    label_violations,
)
from martwright.operators import union_tables
from martwright.plans.quality.suites import recorded_failing_rows
from martwright.plans.run import LATEST_EXTRACT_TIME
from martwright.sources import read_source

ACCEPTED_RANGES = (
    AcceptedRange("drop_lat", low=-90, high=90),
    AcceptedRange("parcels", low=0, inclusive=False),
    AcceptedRange("discount", low=0, high="fee", inclusive=False),
)

# Filters defining the payment subsets in which each delivery's order ID is looked up.
PAYMENT_FILTERS = {
    "all": "true",
    "paid": "status = 'success' AND orderid IS NOT NULL",
    "chargeback": "status = 'chargeback'",
}


def check_expression(
    spark: SparkSession,
    source_dir: str,
    *,
    expression: str = "delivered_at >= dispatched_at AND discount <= fee",
    keep_rows_in: str | None = None,
) -> DataFrame:
    """Return deliveries that violate a business rule.

    Set `keep_rows_in` to a warehouse directory to also persist the full failing rows.
    """
    rule = ExpressionIsTrue(expression)
    if keep_rows_in is None:
        failing_rows = rule.failing_rows(read_source(spark, source_dir, "deliveries"))
    else:
        failing_rows = recorded_failing_rows(
            spark, source_dir, Check("deliveries", rule), keep_rows_in
        )
    return failing_rows.select(
        "delivery_id", "dispatched_at", "delivered_at", "discount", "fee"
    )


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per delivery and out-of-range column (latitude, parcel count or discount)."""
    violations = {rule.column: rule.violated() for rule in ACCEPTED_RANGES}
    failing_rows = label_violations(
        read_source(spark, source_dir, "deliveries"), violations, "column_name"
    )
    return failing_rows.select("delivery_id", "column_name")


def check_columns_equal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deliveries whose charged fee differs from the quoted fee."""
    failing_rows = ColumnsEqual("quoted_fee", "fee").failing_rows(
        read_source(spark, source_dir, "deliveries")
    )
    return failing_rows.select("delivery_id", "quoted_fee", "fee")


def check_recency(
    spark: SparkSession,
    source_dir: str,
    *,
    run_time: datetime = LATEST_EXTRACT_TIME,
    days: int = 3,
) -> DataFrame:
    """Return stores with no dispatch in the last `days` days, flagging those that also fail at date granularity."""
    rule = Recency("dispatched_at", "day", days, as_of=run_time, group_by="store_name")
    stale_stores = rule.failing_rows(read_source(spark, source_dir, "deliveries"))
    return stale_stores.withColumn(
        "fails_by_date",
        F.col("most_recent").cast("date") < F.col("threshold").cast("date"),
    )


def check_at_least_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stores that have never recorded a tip."""
    return AtLeastOne("tip", group_by="store_name").failing_rows(
        read_source(spark, source_dir, "deliveries")
    )


def check_not_null_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stores where fewer than 90% of deliveries have a non-null drop-off latitude."""
    rule = NotNullProportion("drop_lat", at_least=0.9, group_by="store_name")
    return rule.failing_rows(read_source(spark, source_dir, "deliveries"))


def check_ranges_courier_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trips that have an invalid time range or do not end before the same courier's next trip starts."""
    trips = read_source(spark, source_dir, "deliveries").select(
        "courier_id", "dispatched_at", "delivered_at"
    )
    rule = MutuallyExclusiveRanges(
        "dispatched_at",
        "delivered_at",
        group_by="courier_id",
        gaps="required",
        zero_length_allowed=True,
    )
    return rule.failing_rows(trips)


def check_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each payment subset, return deliveries whose order ID is absent, using SQL `NOT IN` null semantics."""
    deliveries = read_source(spark, source_dir, "deliveries").select(
        "delivery_id", "order_id"
    )
    payments = read_source(spark, source_dir, "raw_payments")
    rules = {
        name: InList("order_id", "orderid", predicate)
        for name, predicate in PAYMENT_FILTERS.items()
    }
    failures_by_filter = {
        name: rule.failing_rows(deliveries, payments) for name, rule in rules.items()
    }
    return union_tables(failures_by_filter, source_column="list_name")
