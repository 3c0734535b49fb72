"""Publish the marts to the catalog for dashboards and notebooks in other sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.arguments import quoted
from martwright.operators import lookup_join
from martwright.plans.marts.build import build_marts
from martwright.plans.marts.models import CUSTOMER_COLUMNS, ORDER_COLUMNS
from martwright.plans.marts.staging import NON_PRODUCTION_LOOKBACK_DAYS
from martwright.plans.run import Run, create_run
from martwright.sources import source_in_sql
from martwright.tables import publish_table, publish_view

PUBLISHED_TABLES = ("stg_payments", "fct_orders", "dim_customers")


def publish(run: Run, schema: str) -> None:
    """Register the built marts in `schema`, along with customer and order staging views over the run's sources."""
    customers_sql = source_in_sql(run.spark, run.source_dir, "raw_customers")
    orders_sql = source_in_sql(run.spark, run.source_dir, f"{run.extract}_orders")
    if not run.warehouse.is_production:
        orders_sql += f" WHERE order_date >= DATE '{run.time.date() - timedelta(days=NON_PRODUCTION_LOOKBACK_DAYS)}'"
    for name in PUBLISHED_TABLES:
        publish_table(run.warehouse, name, schema)
    publish_view(
        run.warehouse,
        "stg_customers",
        schema,
        f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM {customers_sql}",
    )
    publish_view(
        run.warehouse,
        "stg_orders",
        schema,
        f"SELECT {', '.join(ORDER_COLUMNS)} FROM {orders_sql}",
    )


def orders_with_customer_totals(spark: SparkSession, schema: str) -> DataFrame:
    """Join published orders to each customer's order count and lifetime value, using only catalog table names."""
    fact, dimension = (
        spark.table(f"{quoted(schema)}.{name}")
        for name in ("fct_orders", "dim_customers")
    )
    return lookup_join(
        fact,
        dimension.select("customer_id", "number_of_orders", "lifetime_value"),
        "customer_id",
    )


def publish_marts(
    spark: SparkSession, source_dir: str, *, schema: str = "shop_marts"
) -> DataFrame:
    """Build and publish the marts for two consecutive days, then query them through the catalog in a new session."""
    run = create_run(spark, source_dir)
    for daily_run in (run.previous(), run):
        build_marts(daily_run)
        publish(daily_run, schema)
    return orders_with_customer_totals(spark.newSession(), schema)
