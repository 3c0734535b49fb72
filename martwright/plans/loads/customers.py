"""SCD Type 2 history of customer names, and point-in-time joins of orders against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arguments import as_literal
from martwright.operators import versions, with_version_at
from martwright.plans.marts.staging import read_staged_customers, read_staged_orders
from martwright.plans.run import Run, create_run
from martwright.tables import HISTORY_PARTITIONING, Table, high_water_mark, snapshot

TRACKED_COLUMNS = ("first_name", "last_name")


def snapshot_customers(run: Run, extracts: DataFrame | None = None) -> Table:
    """Apply extracts to the history table, defaulting to the customer source as of the run time.

    History cannot be rebuilt from the current source, so a full refresh preserves it.
    """
    if extracts is None:
        extracts = read_staged_customers(run).withColumn(
            "extracted_at", as_literal(run.time)
        )
    table = run.warehouse.table("customer_history", HISTORY_PARTITIONING)
    snapshot(table, extracts, "customer_id", "extracted_at", TRACKED_COLUMNS)
    return table


def customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer history after backfilling all earlier extracts and then applying the latest one."""
    run = create_run(spark, source_dir)
    extracts = _read_customer_extracts(run)
    latest_extract_time = high_water_mark(extracts, "extracted_at")
    if latest_extract_time is not None:
        snapshot_customers(
            run, extracts.where(F.col("extracted_at") < latest_extract_time)
        )
        extracts = extracts.where(F.col("extracted_at") == latest_extract_time)
    return snapshot_customers(run, extracts).read()


def orders_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its customer's name as of the start of the order date."""
    run = create_run(spark, source_dir)
    history = versions(
        _read_customer_extracts(run), "customer_id", "extracted_at", TRACKED_COLUMNS
    )
    orders = read_staged_orders(run)
    as_of_time = F.col("order_date").cast("timestamp_ntz")
    enriched_orders = with_version_at(
        orders.drop("status"), history, "customer_id", as_of_time, once_per="order_id"
    )
    return enriched_orders.select(
        "order_id", "customer_id", "order_date", *TRACKED_COLUMNS, "valid_from"
    )


def _read_customer_extracts(run: Run) -> DataFrame:
    return run.source("customer_extracts").withColumnRenamed("id", "customer_id")
