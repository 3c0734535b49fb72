"""Reconcile the stored marts with an extract, including deletes and late corrections that incremental loads miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.folders import staged
from martwright.functions.arguments import as_literal
from martwright.operators import key_join, paired
from martwright.operators.deduplicate import reporting_conflicts
from martwright.plans.marts.build import load_dimension, load_fact
from martwright.plans.marts.models import (
    has_valid_order_date,
    build_order_rows_for_merge,
)
from martwright.plans.marts.staging import amounts_paid, read_orders_in_window
from martwright.plans.run import Run, create_run
from martwright.tables import Partitioning, apply_differences

CHANGE_LOG_TABLE = "fct_order_changes"
CHANGE_TYPES = ("inserted", "updated", "deleted")


def reconcile(run: Run) -> DataFrame:
    """Update the fact and dimension tables to match a full refresh, rewriting only the fact partitions that differ.

    Returns this run's entries in `fct_order_changes`. The change log is written first, partitioned by the
    fact table version it applies to, so retrying an interrupted run logs each change exactly once.
    """
    fact = run.warehouse.table("fct_orders")
    change_log = run.warehouse.table(CHANGE_LOG_TABLE, Partitioning("fact_version"))
    expected_fact = build_order_rows_for_merge(
        read_orders_in_window(run, has_valid_order_date()), amounts_paid(run)
    )
    changed_rows = paired(fact.read(), expected_fact, "order_id").where(
        ~F.equal_null("old", "new")
    )
    with reporting_conflicts(), staged(changed_rows) as differences:
        change_type = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNull(), "deleted")
            .otherwise("updated")
        )
        log_entries = differences.select(
            F.coalesce("old.order_id", "new.order_id").alias("order_id"),
            change_type.alias("change"),
            F.col("old.customer_id").alias("old_customer_id"),
            F.col("new.customer_id").alias("new_customer_id"),
            as_literal(run.time).alias("reconciled_at"),
            F.lit(fact.version).alias("fact_version"),
        )
        change_log.swap([str(fact.version)], log_entries)
        if not differences.isEmpty():
            apply_differences(fact, differences, "order_id")
    load_dimension(run)
    return change_log.read().where(F.col("reconciled_at") == as_literal(run.time))


def summarize_changes_by_customer(
    dimension: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each customer's totals and order change counts by type. A reassigned order counts for both customers."""
    customer_id = F.explode(
        F.array_distinct(F.array("old_customer_id", "new_customer_id"))
    ).alias("customer_id")
    count_exprs = [
        F.count_if(F.col("change") == change_type).alias(f"orders_{change_type}")
        for change_type in CHANGE_TYPES
    ]
    change_counts = (
        changes.select(customer_id, "change").groupBy("customer_id").agg(*count_exprs)
    )
    totals = dimension.select("customer_id", "number_of_orders", "lifetime_value")
    return key_join(totals, change_counts, "customer_id").fillna(
        0, change_counts.columns[1:]
    )


def reconcile_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the marts, reconcile them with the later extract, and summarize the changes per customer."""
    run = create_run(spark, source_dir)
    load_dimension(run, load_fact(run).read())
    changes = reconcile(run.following())
    return summarize_changes_by_customer(run.warehouse.read("dim_customers"), changes)
