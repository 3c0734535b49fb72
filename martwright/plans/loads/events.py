"""Web event loads: a daily merge with a lookback for late-arriving events, and a resumable backfill."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import period_start
from martwright.functions.arguments import as_literal
from martwright.operators import key_join
from martwright.plans.run import LATEST_EXTRACT_TIME, Run, create_run
from martwright.tables import (
    Batching,
    Table,
    Warehouse,
    finished_batches,
    load_batches,
    merge,
)

EVENT_KEY = ("event_id", "event_version")

MONTHLY_BATCHES = Batching("event_time", begin=date(2025, 11, 1), size="month")


def load_events(
    run: Run,
    time_column: str = "event_time",
    lookback_days: int = 3,
    received_before: datetime | None = None,
) -> Table:
    """Merge events later than the high watermark minus the lookback, tagging each with the run number.

    `received_before` replays a past run by excluding events that had not arrived by then.
    """
    table = run.table("events", run.warehouse.by_time(time_column))
    events = run.source("web_events").where(
        run.past_high_water(table, time_column, lookback_days)
    )
    if received_before is not None:
        events = events.where(F.col("received_at") < as_literal(received_before))
    run_number = table.progress.get("runs", 0) + 1
    increment = events.select(
        *EVENT_KEY,
        "user_id",
        "event_name",
        time_column,
        F.lit(run_number).alias("last_run"),
    )
    merge(table, increment, EVENT_KEY, progress={"runs": run_number})
    return table


def backfill_events(
    run: Run,
    batching: Batching = MONTHLY_BATCHES,
    *,
    batches_per_write: int = 3,
    stop_after: int | None = None,
) -> Table:
    """Copy the raw events into the archive for each pending batch."""
    table = run.table("event_archive", batching.partitioning)
    events = run.source("web_events")
    load_batches(
        table,
        events.where,
        batching,
        run.time,
        batches_per_write=batches_per_write,
        stop_after=stop_after,
    )
    return table


def build_backfill_report(table: Table, batching: Batching) -> DataFrame:
    """Return each completed batch with the attempt that wrote it, its row count and its distinct event count."""
    batch_counts = (
        table.read()
        .groupBy(period_start(batching.event_time, batching.size).alias("batch_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
        )
    )
    batches = finished_batches(table).withColumn(
        "batch_start", period_start("batch_start", batching.size)
    )
    return key_join(batches, batch_counts, "batch_start").fillna(
        0, ["row_count", "event_count"]
    )


def events_lookback_load(
    spark: SparkSession,
    source_dir: str,
    *,
    first_run_at: datetime = datetime(2026, 4, 20),
    time_column: str = "event_time",
    lookback_days: int = 3,
) -> DataFrame:
    """Return the event table after loading the events received before `first_run_at`, then merging incrementally."""
    run = create_run(spark, source_dir)
    load_events(run, time_column, lookback_days, received_before=first_run_at)
    return load_events(run, time_column, lookback_days).read()


def events_microbatch_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    batching: Batching = MONTHLY_BATCHES,
    run_time: datetime = LATEST_EXTRACT_TIME,
    first_attempt_batches: int = 3,
) -> DataFrame:
    """Backfill the events in two attempts, the second resuming where the first stopped, and report each batch."""
    run = Run(Warehouse(spark), source_dir, run_time)
    backfill_events(run, batching, stop_after=first_attempt_batches)
    return build_backfill_report(backfill_events(run, batching), batching)
