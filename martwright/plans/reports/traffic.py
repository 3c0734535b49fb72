"""Web traffic reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.folders import staged
from martwright.functions import period_start, safe_divide, slugify, url_parameter
from martwright.functions.arguments import Condition, Names
from martwright.operators import (
    column_values,
    frequent_values,
    latest_per_key,
    on_calendar,
    pivot_columns,
    profile,
    ranked_values,
    unpivot,
)
from martwright.session import create_small_dataframe
from martwright.sources import find_source, read_as_delivered, read_source
from martwright.tables import Warehouse

FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout", "purchase")


def campaign_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events, users and purchases by campaign source and medium, using each event's latest version."""
    utm_columns = {
        name: url_parameter("url", name) for name in ("utm_source", "utm_medium")
    }
    # Extract the UTM parameters first to avoid shuffling full URLs.
    events = read_source(spark, source_dir, "web_events").withColumns(utm_columns)
    return (
        latest_per_key(events, "event_id", by="event_version")
        .groupBy(*utm_columns)
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(F.col("event_name") == "purchase").alias("n_purchases"),
        )
        .withColumn("purchases_per_user", safe_divide("n_purchases", "n_users"))
    )


def hourly_events_spine(
    spark: SparkSession,
    source_dir: str,
    *,
    start: date = datetime(2025, 11, 1),
    end: date = datetime(2026, 4, 30, 12),
) -> DataFrame:
    """Count events and distinct users over an hourly time spine, so outages appear as zeros."""
    events = latest_per_key(
        read_source(spark, source_dir, "web_events"), "event_id", by="event_version"
    )
    measures = [
        F.count("*").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
    ]
    return on_calendar(events, "event_time", "hour", start, end, measures)


def pivot_distinct_users(
    spark: SparkSession, source_dir: str, *, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count the distinct users who reached each funnel step per day.

    Pre-aggregating step flags shuffles one row per user and day, whereas multiple distinct
    counts would replicate every event once per step.
    """
    step_flags = (
        read_source(spark, source_dir, "web_events")
        .groupBy(period_start("event_time", "day").alias("event_date"), "user_id")
        .agg(
            *pivot_columns(
                "event_name",
                steps,
                aggregate=F.max,
                then=F.col("user_id").isNotNull().cast("int"),
            )
        )
    )
    return step_flags.groupBy("event_date").agg(
        *(F.sum(step).alias(f"users_{step}") for step in steps)
    )


def pivot_discovered_values(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Write `daily_event_counts` as a dynamic pivot on event name and return it unpivoted.

    Event names with the same slug share a column. Exceeding `max_columns`, if given, raises an error.
    """
    events = read_source(spark, source_dir, "web_events")
    counts = events.groupBy(
        period_start("received_at", "day").alias("received_date"), "event_name"
    ).count()
    column_name = F.when(
        F.col("event_name").isNotNull(), slugify(F.concat(F.lit("n_"), "event_name"))
    )
    with staged(counts.withColumn("column_name", column_name)) as staged_df:
        names = sorted(
            column_values(
                staged_df,
                "column_name",
                where="column_name IS NOT NULL",
                max_values=max_columns,
            )
        )
        pivoted_df = (
            staged_df.groupBy("received_date")
            .pivot("column_name", names)
            .sum("count")
            .fillna(0)
        )
        saved_df = Warehouse(spark, warehouse_dir).save(
            "daily_event_counts", pivoted_df
        )
    if not names:
        return create_small_dataframe(
            spark, [], "received_date date, column_name string, n_rows bigint"
        )
    return unpivot(
        saved_df,
        keep="received_date",
        cast_to="bigint",
        field_name="column_name",
        value_name="n_rows",
    )


def column_profile(
    spark: SparkSession,
    source_dir: str,
    *,
    table: str = "web_events",
    exclude: Names = ("EVENT_TIME", "Received_At"),
) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum of every column not in `exclude`."""
    return profile(read_as_delivered(spark, source_dir, table), exclude)


def column_values_top_k(
    spark: SparkSession,
    source_dir: str,
    *,
    table: str = "web_events",
    column: str = "url",
    where: Condition | None = "event_name = 'page_view'",
    order_by: Column | None = None,
    limit: int | None = 100,
    default: Sequence[Any] | None = None,
) -> DataFrame:
    """Return a column's top values (the most viewed URLs by default), or `default` if the table is missing."""
    source_df = find_source(spark, source_dir, table)
    if source_df is None:
        fallback = F.posexplode(
            F.lit(column_values(source_df, column, default=default))
        ).alias("index", column)
        ranked = (
            spark.range(1)
            .select(fallback)
            .withColumns({"position": F.col("index") + 1, "n_rows": F.lit(None)})
        )
    else:
        ranked = ranked_values(
            source_df, column, where=where, order_by=order_by, limit=limit
        )
    return ranked.select(
        F.col("position").cast("int"), column, F.col("n_rows").cast("long")
    )


def approx_frequent_values(
    spark: SparkSession, source_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Return URLs that account for at least `share` of all events, with approximate counts."""
    return frequent_values(read_source(spark, source_dir, "web_events"), "url", share)
