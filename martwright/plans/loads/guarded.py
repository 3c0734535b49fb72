"""An order fact table whose daily merge prevents future-dated orders from advancing the watermark."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.marts.build import LOOKBACK_DAYS
from martwright.plans.marts.models import (
    has_valid_order_date,
    build_order_rows_for_merge,
)
from martwright.plans.marts.pricing import OrderLoad, PlannedLoad
from martwright.plans.run import Run, create_run
from martwright.session import evaluate_constant, create_small_dataframe
from martwright.tables import Table, merge, past_mark, stored_mark

log = logging.getLogger(__name__)


@OrderLoad
def load_guarded_fact(run: Run, lookback_days: int = LOOKBACK_DAYS) -> PlannedLoad:
    """Merge orders within the lookback of a watermark that ignores dates after the last completed run.

    Future-dated orders are still stored, and every run reprocesses them until their date has passed. `last_run`
    holds the number of the last run to merge each row, and the table keeps run history for `build_watermark_report`.
    """
    table = run.table("fct_orders_guarded", run.warehouse.by_date("order_date"))
    runs, watermark, future_row_count = table.progress.get("runs", []), None, 0
    if runs:
        last_run_date = date.fromisoformat(runs[-1]["run_date"])
        watermark = stored_mark(table, "order_date", up_to=last_run_date)
        future_row_count = table.read_between(
            last_run_date + timedelta(days=1), date.max
        ).count()
    watermark_str = (
        None
        if watermark is None
        else evaluate_constant(run.spark, watermark.cast("string"))
    )
    runs = [
        *runs,
        {
            "run_date": run.time.date().isoformat(),
            "mark": watermark_str,
            "rows_ahead": future_row_count,
        },
    ]
    log.info(
        "%s: the mark is %s, and %d stored rows lie too far ahead to set it",
        table.path,
        watermark_str,
        future_row_count,
    )

    def write_orders(orders: DataFrame, payment_totals: DataFrame) -> None:
        increment = build_order_rows_for_merge(orders, payment_totals).withColumn(
            "last_run", F.lit(len(runs))
        )
        merge(
            table, increment, "order_id", already_unique=True, progress={"runs": runs}
        )

    return PlannedLoad(
        table,
        (
            has_valid_order_date()
            if watermark is None
            else past_mark("order_date", watermark, lookback_days)
        ),
        write_orders,
    )


def build_watermark_report(table: Table) -> DataFrame:
    """Return each completed run's date, watermark, and count of future-dated rows excluded from the watermark."""
    numbered_runs = enumerate(table.progress.get("runs", []), start=1)
    runs = [
        (run_number, run["run_date"], run["mark"], run["rows_ahead"])
        for run_number, run in numbered_runs
    ]
    report = create_small_dataframe(
        table.spark, runs, "run int, run_date string, mark string, rows_ahead bigint"
    )
    return report.withColumns({name: F.to_date(name) for name in ("run_date", "mark")})


def future_dated_mark(
    spark: SparkSession, source_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the guarded fact table after three runs, the last of which merges despite stored future-dated orders."""
    run = create_run(spark, source_dir)
    for daily_run in (run.previous(), run, run.following()):
        table = load_guarded_fact(daily_run, lookback_days)
    return table.read()
