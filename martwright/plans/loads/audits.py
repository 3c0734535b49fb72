"""Measure the drift between incremental and full loads, to decide when a full refresh is due."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import paired, stack
from martwright.plans.loads import orders as loads
from martwright.plans.marts.build import load_fact
from martwright.plans.marts.models import has_valid_order_date, build_order_rows
from martwright.plans.marts.pricing import shared_payment_totals
from martwright.plans.marts.staging import (
    amounts_paid,
    build_fact_from_sources,
    read_staged_orders,
)
from martwright.plans.run import Run, run_on_both_extracts, create_run
from martwright.session import run_concurrently
from martwright.tables import Table, Warehouse, high_water_mark, past_mark

STRATEGIES = {
    "append": loads.append_orders,
    "merge": loads.merge_orders,
    "delete_insert": loads.delete_insert_orders,
    "insert_overwrite": loads.overwrite_orders,
    "replace_where": loads.replace_orders,
    "microbatch": loads.batch_orders,
}


def fact_drift(merged_df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Return the orders that are `missing`, `extra` or `changed` in the merged fact table, with both amounts."""
    drift = (
        F.when(F.col("old").isNull(), "missing")
        .when(F.col("new").isNull(), "extra")
        .otherwise("changed")
    )
    return (
        paired(merged_df, full_df, "order_id")
        .where(~F.equal_null("old", "new"))
        .select(
            F.coalesce("old.order_id", "new.order_id").alias("order_id"),
            drift.alias("drift"),
            F.col("old.amount").alias("merged_amount"),
            F.col("new.amount").alias("full_amount"),
        )
    )


def incremental_drift_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the fact table after two daily runs with a full load of the latest extract."""
    run = create_run(spark, source_dir)
    full_run = replace(run, warehouse=Warehouse(spark))
    merged, full = run_concurrently(
        spark,
        [lambda: run_on_both_extracts(run, load_fact), lambda: load_fact(full_run)],
    )
    return fact_drift(merged.read(), full.read())


def lookback_coverage(
    spark: SparkSession,
    source_dir: str,
    *,
    lookbacks: Sequence[int] = (0, 1, 2, 3, 7, 14, 30, 90, 365),
) -> DataFrame:
    """For each lookback, count the orders a daily fact merge would process and the new or changed ones it would miss.

    Orders deleted from the source are excluded, since a merge never removes them.
    """
    run = create_run(spark, source_dir)
    watermark = high_water_mark(
        read_staged_orders(run.previous()).where(has_valid_order_date()), "order_date"
    )
    pairs = paired(
        build_fact_from_sources(run.previous()),
        build_fact_from_sources(run),
        "order_id",
    )
    orders = pairs.where(F.col("new").isNotNull()).withColumn(
        "order_date", F.col("new.order_date")
    )
    is_changed = ~F.equal_null("old", "new")

    def build_coverage_metrics(days: int) -> Column:
        in_window = past_mark("order_date", watermark, days)
        return F.struct(
            F.lit(days).alias("lookback_days"),
            F.count_if(in_window).alias("orders_merged"),
            F.count_if(is_changed & in_window).alias("changes_caught"),
            F.count_if(is_changed & ~in_window).alias("changes_missed"),
        )

    return orders.agg(
        F.array(*map(build_coverage_metrics, lookbacks)).alias("outcomes")
    ).select(F.inline("outcomes"))


def strategy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders with each of the six incremental strategies for two runs, and count missing and stale rows."""
    run = create_run(spark, source_dir)
    tables = run_on_both_extracts(run, _load_with_all_strategies)
    expected = build_order_rows(read_staged_orders(run), amounts_paid(run))
    return _compare_to_expected(
        {
            name: table.read().select(expected.columns)
            for name, table in zip(STRATEGIES, tables)
        },
        expected,
    )


def _load_with_all_strategies(run: Run) -> list[Table]:
    planned_loads = [load.plan(run) for load in STRATEGIES.values()]
    with shared_payment_totals(run, planned_loads) as payment_totals:
        return run_concurrently(
            run.spark,
            [partial(load.carry_out, run, payment_totals) for load in planned_loads],
        )


def _compare_to_expected(
    actuals: dict[str, DataFrame], expected: DataFrame
) -> DataFrame:
    """Compare all tables in one aggregation, using a bitmask to track which tables contain each distinct row."""
    tagged = stack(
        [
            df.withColumn("holders", F.lit(1 << bit))
            for bit, df in enumerate([expected, *actuals.values()])
        ]
    )
    distinct_rows = tagged.groupBy(expected.columns).agg(
        F.bit_or("holders").alias("holders")
    )
    in_expected, *in_actuals = (
        F.bit_get("holders", F.lit(bit)) == 1 for bit in range(len(actuals) + 1)
    )
    metrics = [
        F.struct(
            F.lit(name).alias("strategy"),
            F.count_if(in_actual).alias("row_count"),
            F.count_if(in_expected & ~in_actual).alias("missing_rows"),
            F.count_if(in_actual & ~in_expected).alias("stale_rows"),
        )
        for name, in_actual in zip(actuals, in_actuals)
    ]
    return distinct_rows.agg(F.array(*metrics).alias("scores")).select(
        F.inline("scores")
    )
