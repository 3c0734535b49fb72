"""Revenue by day and order status, refreshed incrementally by recomputing only recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import money_or_zero
from martwright.plans.loads.orders import lookback_filter
from martwright.plans.marts.models import build_deduplicated_order_rows
from martwright.plans.marts.staging import amounts_paid, read_orders_in_window
from martwright.plans.run import Run, run_on_both_extracts, create_run
from martwright.tables import Partitioning, Table, insert_overwrite


def refresh_daily_revenue(run: Run) -> Table:
    """Overwrite whole daily partitions, since distinct counts are not additive and a status may drop out of a day."""
    table = run.table("daily_revenue", Partitioning("order_date"))
    load_filter = lookback_filter(run) if table.exists else None
    orders = build_deduplicated_order_rows(
        read_orders_in_window(run, load_filter), amounts_paid(run, load_filter)
    )
    revenue = orders.groupBy("order_date", "status").agg(
        F.count("*").alias("total_orders"),
        money_or_zero(F.sum("amount")).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    insert_overwrite(table, revenue)
    return table


def daily_revenue_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by day and status after a full load from the prior extract and a refresh from the latest."""
    return run_on_both_extracts(
        create_run(spark, source_dir), refresh_daily_revenue
    ).read()
