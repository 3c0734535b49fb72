"""Streaming jobs for web and app events. Each job processes the available files and returns its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import period_start
from martwright.plans.loads.events import EVENT_KEY
from martwright.sources import stream_source
from martwright.streaming.feed import (
    MicroBatch,
    append_stream,
    deduplicate_stream,
    feed,
    make_schema_check,
)
from martwright.tables import Partitioning, Warehouse, accumulate


def stream_append_events(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each app event exactly once, adding a `received_date` column."""
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.table(
        "app_event_log", warehouse.by_date("received_date", "month")
    )
    events_df = stream_source(spark, source_dir, "app_events")
    enriched_df = events_df.withColumn(
        "received_date", period_start("received_at", "day")
    )
    append_stream(
        enriched_df, table, every, make_schema_check(spark, source_dir, "app_events")
    )
    return table.read()


def stream_dedup_events(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate web events to one row per event version, since the collector may redeliver them at any time."""
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.table("web_event_log", warehouse.by_time("received_at"))
    events_df = stream_source(spark, source_dir, "web_events")
    deduplicate_stream(
        events_df,
        table,
        EVENT_KEY,
        every,
        make_schema_check(spark, source_dir, "web_events"),
    )
    return table.read()


def stream_daily_window(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    late_days: int = 3,
) -> DataFrame:
    """Count web events by date and name, accepting those received up to `late_days` days after the event date.

    Lateness is computed per row from `event_time` and `received_at`, so replays count the same rows
    and clock skew on one device cannot close a daily window early for all the others.
    """
    table = (warehouse or Warehouse(spark)).table(
        "daily_event_windows", Partitioning("event_date", "year")
    )
    group_keys = ["event_date", "event_name"]

    def update_counts(batch: MicroBatch) -> None:
        counts_df = batch.rows.groupBy(*group_keys).agg(
            F.count("*").alias("n_rows"), F.max("event_time").alias("last_event_time")
        )
        accumulate(
            table,
            counts_df,
            group_keys,
            {"n_rows": F.sum, "last_event_time": F.max},
            batch.progress,
        )

    events_df = stream_source(spark, source_dir, "web_events").withColumn(
        "event_date", period_start("event_time", "day")
    )
    on_time_df = events_df.where(
        F.datediff(period_start("received_at", "day"), "event_date") <= late_days
    )
    feed(
        on_time_df.select(*group_keys, "event_time"),
        table,
        update_counts,
        every,
        make_schema_check(spark, source_dir, "web_events"),
    )
    return table.read()
