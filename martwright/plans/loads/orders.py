"""Six incremental load strategies for an order table, trading processing cost against the changes they capture.

Each `..._orders` function executes one run. The `inc_...` jobs return the resulting table after two runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.folders import staged
from martwright.functions.arguments import Names, as_literal, named
from martwright.plans.marts.build import LOOKBACK_DAYS
from martwright.plans.marts.models import build_order_rows_for_merge, build_order_rows
from martwright.plans.marts.pricing import OrderLoad, PlannedLoad
from martwright.plans.run import Run, run_on_both_extracts, create_run
from martwright.tables import (
    Batching,
    Partitioning,
    Table,
    delete_insert,
    due_batches,
    insert_overwrite,
    load_batches,
    merge,
    replace_where,
    within_days,
)
from martwright.tables.batches import BATCHES_PER_WRITE

# Columns that can change after an order is placed.
CHANGING_COLUMNS = ("status", "amount")

DAILY_BATCHES = Batching(
    "order_date", begin=date(2026, 3, 22), size="day", lookback=LOOKBACK_DAYS
)


def lookback_filter(run: Run) -> Column:
    """Return a predicate for orders within the lookback of the run date, regardless of the table's watermark."""
    return within_days("order_date", run.time.date(), LOOKBACK_DAYS)


@OrderLoad
def append_orders(run: Run) -> PlannedLoad:
    """Append orders dated after the high watermark. Updates and late-arriving orders are missed."""
    table = run.table("orders_appended", run.warehouse.by_date("order_date", "month"))
    load_filter = (
        run.past_high_water(table, "order_date", by_key=False) if table.exists else None
    )
    return PlannedLoad(
        table,
        load_filter,
        lambda orders, payment_totals: table.append(
            build_order_rows(orders, payment_totals)
        ),
    )


@OrderLoad
def merge_orders(
    run: Run,
    key: Names = "order_id",
    update_columns: Names = (*CHANGING_COLUMNS, "updated_at"),
) -> PlannedLoad:
    """Upsert recent orders with `updated_at` set to the run time. Matched rows change only in `update_columns`."""
    table = run.table("orders_merged", run.warehouse.by_date("order_date"))

    def write_orders(orders: DataFrame, payment_totals: DataFrame) -> None:
        increment = build_order_rows_for_merge(orders, payment_totals).withColumn(
            "updated_at", as_literal(run.time)
        )
        merge(
            table,
            increment,
            key,
            update_columns=update_columns,
            already_unique=key == "order_id",
        )

    return PlannedLoad(table, _high_watermark_filter(run, table), write_orders)


@OrderLoad
def delete_insert_orders(run: Run) -> PlannedLoad:
    """Delete and reinsert all rows of each recent order, regardless of their stored order date."""
    table = run.table("orders_reinserted", run.warehouse.by_date("order_date"))
    load_filter = _high_watermark_filter(run, table)
    return PlannedLoad(
        table,
        load_filter,
        lambda orders, payment_totals: delete_insert(
            table, build_order_rows(orders, payment_totals), "order_id"
        ),
    )


@OrderLoad
def overwrite_orders(run: Run) -> PlannedLoad:
    """Overwrite each recent partition that has source orders. Days are replaced whole, so the grain is always daily."""
    table = run.table("orders_overwritten", Partitioning("order_date"))
    load_filter = lookback_filter(run) if table.exists else None
    return PlannedLoad(
        table,
        load_filter,
        lambda orders, payment_totals: insert_overwrite(
            table, build_order_rows(orders, payment_totals)
        ),
    )


@OrderLoad
def replace_orders(run: Run, predicate: Column | None = None) -> PlannedLoad:
    """Replace all orders matching a predicate on the staged columns, by default those in the lookback window."""
    predicate = lookback_filter(run) if predicate is None else predicate
    table = run.table("orders_replaced", run.warehouse.by_date("order_date"))
    load_filter = predicate if table.exists else None
    return PlannedLoad(
        table,
        load_filter,
        lambda orders, payment_totals: replace_where(
            table, build_order_rows(orders, payment_totals), predicate
        ),
    )


@OrderLoad
def batch_orders(
    run: Run,
    batching: Batching = DAILY_BATCHES,
    batches_per_write: int = BATCHES_PER_WRITE,
    stamped: bool = False,
) -> PlannedLoad:
    """Load pending batches since the begin date, and reprocess recent batches and those of skipped runs.

    Order amounts are computed once, then written and checkpointed a few batches at a time. If `stamped`
    is set, each row also records the run date in `loaded_on`.
    """
    table = run.table("orders_batched", batching.partitioning)

    def write_orders(orders: DataFrame, payment_totals: DataFrame) -> None:
        df = build_order_rows(orders, payment_totals).withColumns(
            {"loaded_on": F.lit(run.time.date())} if stamped else {}
        )
        with staged(df.sortWithinPartitions(named(batching.event_time))) as staged_df:
            load_batches(
                table,
                staged_df.where,
                batching,
                run.time,
                batches_per_write=batches_per_write,
            )

    return PlannedLoad(
        table, batching.covering(due_batches(table, batching, run.time)), write_orders
    )


# Maps each order table to its load function.
ORDER_LOADS = {
    "orders_appended": append_orders,
    "orders_merged": merge_orders,
    "orders_reinserted": delete_insert_orders,
    "orders_overwritten": overwrite_orders,
    "orders_replaced": replace_orders,
    "orders_batched": batch_orders,
}


def inc_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order table after two append-only runs."""
    return run_on_both_extracts(create_run(spark, source_dir), append_orders).read()


def inc_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order table after two runs that upsert status and amount."""
    return run_on_both_extracts(create_run(spark, source_dir), merge_orders).read()


def inc_delete_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order table after two runs that delete and insert by order id."""
    return run_on_both_extracts(
        create_run(spark, source_dir), delete_insert_orders
    ).read()


def inc_insert_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order table after two runs that overwrite the daily partitions present in their input."""
    return run_on_both_extracts(create_run(spark, source_dir), overwrite_orders).read()


def inc_replace_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order table after two runs that replace a rolling date range."""
    return run_on_both_extracts(create_run(spark, source_dir), replace_orders).read()


def inc_microbatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order table after two runs in daily microbatches."""
    return run_on_both_extracts(create_run(spark, source_dir), batch_orders).read()


def microbatch_catch_up(
    spark: SparkSession, source_dir: str, *, batching: Batching = DAILY_BATCHES
) -> DataFrame:
    """Return the order table, with each row's load date, after daily microbatches catch up on five skipped runs."""
    run = create_run(spark, source_dir)
    batch_orders(run, batching, stamped=True)
    return batch_orders(run.following(), batching, stamped=True).read()


def _high_watermark_filter(run: Run, table: Table) -> Column | None:
    return (
        run.past_high_water(table, "order_date", LOOKBACK_DAYS, inclusive=True)
        if table.exists
        else None
    )
