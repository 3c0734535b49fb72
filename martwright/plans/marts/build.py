"""Materialize the marts. The same functions handle the initial load, daily runs and full refreshes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import MONEY_TYPE, money_or_zero
from martwright.operators import stack
from martwright.plans.marts.expectations import (
    MART_CHECKS,
    SOURCE_CHECKS,
    record_checks,
)
from martwright.plans.marts.models import (
    build_customer_dimension,
    has_valid_order_date,
    build_order_rows_for_merge,
)
from martwright.plans.marts.pricing import OrderLoad, PlannedLoad
from martwright.plans.marts.staging import (
    MART_SOURCES,
    read_staged_customers,
    read_staged_orders,
    read_staged_payments,
)
from martwright.plans.run import Run
from martwright.session import run_concurrently
from martwright.tables import Table, merge

# Orders are assumed to be final after this many days, so a daily run looks no further back.
LOOKBACK_DAYS = 3

# Maps each relation to its key column and the amount column summed in the report.
REPORT_COLUMNS_BY_RELATION = {
    "stg_customers": ("customer_id", None),
    "stg_orders": ("order_id", None),
    "stg_payments": ("payment_id", "amount"),
    "fct_orders": ("order_id", "amount"),
    "dim_customers": ("customer_id", "lifetime_value"),
}


def offer_customers(run: Run) -> DataFrame:
    """Register the staged customers as a view, since column renames are not worth materializing."""
    return run.warehouse.offer_view("stg_customers", read_staged_customers(run))


def offer_orders(run: Run) -> DataFrame:
    """Register the target's staged orders as a view."""
    return run.warehouse.offer_view("stg_orders", read_staged_orders(run))


def load_payments(run: Run) -> Table:
    """Merge payments created after the high watermark. Updates to older payments require a full refresh."""
    table = run.table("stg_payments", run.warehouse.by_time("created_at"))
    merge(
        table,
        read_staged_payments(run).where(run.past_high_water(table, "created_at")),
        "payment_id",
    )
    return table


@OrderLoad
def load_fact(run: Run) -> PlannedLoad:
    """Merge orders dated after the high watermark minus the lookback, with their current amounts."""
    table = run.table("fct_orders", run.warehouse.by_date("order_date"))

    def write_orders(orders: DataFrame, payment_totals: DataFrame) -> None:
        merge(
            table,
            build_order_rows_for_merge(
                orders.where(has_valid_order_date()), payment_totals
            ),
            "order_id",
            already_unique=True,
        )

    return PlannedLoad(
        table,
        (
            run.past_high_water(table, "order_date", LOOKBACK_DAYS)
            if table.exists
            else None
        ),
        write_orders,
    )


def load_dimension(run: Run, fact: DataFrame | None = None) -> Table:
    """Rebuild the customer dimension, by default from the stored fact table."""
    table = run.table("dim_customers")
    table.replace(
        build_customer_dimension(
            read_staged_customers(run),
            run.warehouse.read("fct_orders") if fact is None else fact,
        )
    )
    return table


def build_marts(run: Run) -> dict[str, DataFrame]:
    """Update the marts, record check results without failing the build, and return the relations by name.

    Tables that do not exist yet get a full load. Each step is atomic and idempotent, so an
    interrupted build can simply be rerun. A missing source column fails the build before
    anything is loaded.
    """
    run = replace(run, payments_stored=True)
    run_concurrently(run.spark, [partial(run.source, name) for name in MART_SOURCES])

    def build_relations() -> dict[str, DataFrame]:
        relations = {
            "stg_customers": offer_customers(run),
            "stg_orders": offer_orders(run),
        }
        relations["stg_payments"] = load_payments(run).read()
        relations["fct_orders"] = load_fact(run).read()
        dimension, _ = run_concurrently(
            run.spark,
            [lambda: load_dimension(run), lambda: record_checks(run, MART_CHECKS)],
        )
        return relations | {"dim_customers": dimension.read()}

    return run_concurrently(
        run.spark, [build_relations, lambda: record_checks(run, SOURCE_CHECKS)]
    )[0]


def build_report(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each relation's row count, distinct key count and total amount, for reconciliation with the sources."""

    def summarize_relation(
        name: str, key_column: str, amount_column: str | None
    ) -> DataFrame:
        total = (
            money_or_zero(F.sum(amount_column))
            if amount_column
            else F.lit(None).cast(MONEY_TYPE)
        )
        return relations[name].agg(
            F.lit(name).alias("relation_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_column).alias("key_count"),
            total.alias("total_amount"),
        )

    return stack(
        [
            summarize_relation(name, *columns)
            for name, columns in REPORT_COLUMNS_BY_RELATION.items()
        ]
    )
