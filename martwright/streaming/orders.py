"""Maintain the orders table from the order system's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import latest_per_key, without_copies
from martwright.plans.marts.models import stage_orders
from martwright.sources import read_source, stream_source
from martwright.streaming.feed import MicroBatch, feed, make_schema_check
from martwright.tables import Warehouse, merge

# CDC sequence columns. For each order, the change with the highest values takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


def stream_upsert_orders(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Bootstrap from the latest extract, apply inserts, updates and deletes, and return the non-deleted orders.

    Changes may arrive out of order. Deleted orders are kept as tombstones so an older change cannot restore them.
    """
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.table("current_orders", warehouse.by_date("order_date"))
    if not table.exists:
        initial_df = without_copies(
            stage_orders(read_source(spark, source_dir, "raw_orders")), "order_id"
        )
        null_sequence_cols = {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("long"),
        }
        table.replace(
            initial_df.withColumns(null_sequence_cols | {"is_deleted": F.lit(False)})
        )

    def apply_changes(batch: MicroBatch) -> None:
        latest_df = latest_per_key(batch.rows, "order_id", by=CHANGE_ORDER)
        merge(
            table,
            latest_df,
            "order_id",
            newer_by=CHANGE_ORDER,
            already_unique=True,
            progress=batch.progress,
        )

    changes_df = stream_source(spark, source_dir, "order_changes").select(
        "order_id",
        F.col("user_id").alias("customer_id"),
        "order_date",
        "status",
        *CHANGE_ORDER,
        (F.col("change_type") == "delete").alias("is_deleted"),
    )
    feed(
        changes_df,
        table,
        apply_changes,
        every,
        make_schema_check(spark, source_dir, "order_changes"),
    )
    return table.read().where("NOT is_deleted").drop("change_id", "is_deleted")
