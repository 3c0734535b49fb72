"""Customer and subscription reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import period_start
from martwright.operators import (
    cluster_centres,
    distinct_by_period,
    nearest_centre,
    on_calendar,
    pivot_columns,
    standardised,
    without_copies,
)
from martwright.plans.marts.jobs import dim_customers
from martwright.plans.marts.models import (
    COMPLETED,
    ORDER_STATUSES,
    has_valid_order_date,
    stage_orders,
)
from martwright.sources import read_source


def pivot_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per customer, pivoted by status."""
    orders = without_copies(
        stage_orders(read_source(spark, source_dir, "raw_orders")), "order_id"
    )
    return orders.groupBy("customer_id").agg(*pivot_columns("status", ORDER_STATUSES))


def approx_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with a completed order per day, month and quarter."""
    completed = read_source(spark, source_dir, "raw_orders").where(
        (F.col("status") == COMPLETED) & has_valid_order_date()
    )
    return distinct_by_period(completed, "user_id", "order_date").withColumnRenamed(
        "estimate", "approx_customers"
    )


def monthly_active_subscriptions(
    spark: SparkSession,
    source_dir: str,
    *,
    start: date = date(2025, 4, 1),
    end: date = date(2026, 5, 1),
) -> DataFrame:
    """Count active subscriptions and customers per month in [`start`, `end`), with both truncated to the month.

    Each billing period is clipped to the date range and exploded into months to avoid a range join.
    """
    start = start.replace(day=1)
    end = end.replace(day=1)
    # `least` ignores nulls, so open-ended periods are clipped to `end`.
    since = F.greatest("valid_from", F.lit(start))
    until = F.least("valid_to", F.lit(end))
    months = F.sequence(
        period_start(since, "month"), F.date_sub(until, 1), F.expr("INTERVAL 1 MONTH")
    )
    periods = read_source(spark, source_dir, "subscriptions").where(
        F.col("valid_from").isNotNull() & (since < until)
    )
    measures = [
        F.count_distinct("subscription_id").alias("active_subscriptions"),
        F.count_distinct("customer_id").alias("active_customers"),
    ]
    return on_calendar(
        periods.withColumn("month", F.explode(months)),
        "month",
        "month",
        start,
        end,
        measures,
    )


def segmented(dimension: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster a materialised customer dimension into segments; segment 1 has the lowest mean lifetime value.

    The features, order count and lifetime value, are long-tailed, so both are log-transformed and standardised.
    """
    features = {
        "frequency": F.log1p("number_of_orders"),
        "worth": F.log1p(F.greatest("lifetime_value", F.lit(0))),
    }
    scaled_df = standardised(dimension, features)
    segment = F.lit(None)
    if centroids := cluster_centres(scaled_df, list(features), num_segments):
        cluster = nearest_centre(list(features), centroids)
        mean_values = (
            scaled_df.groupBy(cluster.alias("cluster"))
            .agg(F.avg("lifetime_value").alias("mean"))
            .collect()
        )
        ranked_clusters = [
            row.cluster
            for row in sorted(mean_values, key=lambda row: (row.mean, row.cluster))
        ]
        segment = F.array_position(F.lit(ranked_clusters), cluster)
    return scaled_df.select(
        "customer_id",
        "number_of_orders",
        "lifetime_value",
        segment.cast("int").alias("segment"),
    )


def customer_segments(
    spark: SparkSession, source_dir: str, *, segments: int = 4
) -> DataFrame:
    """Build the customer dimension and segment customers by order count and lifetime value."""
    return segmented(dim_customers(spark, source_dir), segments)
