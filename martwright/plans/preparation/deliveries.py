"""Delivery transformations: enrich with order columns, unpivot and slugify text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import slugify
from martwright.functions.arguments import Names
from martwright.operators import lookup_join, star, unpivot, without_copies
from martwright.sources import read_as_delivered, read_source

COORDINATE_COLUMNS = ("store_lat", "store_lon", "drop_lat", "drop_lon")


def deliveries_with_orders(
    spark: SparkSession,
    source_dir: str,
    *,
    exclude: Names = (*COORDINATE_COLUMNS, "note"),
) -> DataFrame:
    """Join each delivery to its current order record, returning all non-excluded columns prefixed by table."""
    deliveries = read_as_delivered(spark, source_dir, "deliveries")
    orders = without_copies(read_as_delivered(spark, source_dir, "raw_orders"), "id")
    return lookup_join(
        deliveries.select("order_id", *star(deliveries, exclude, prefix="dlv_")),
        orders.select(
            F.col("id").alias("order_id"),
            *star(orders, "id", prefix="ord_", suffix="_now"),
        ),
        "order_id",
    ).drop("order_id")


def unpivot_deliveries(
    spark: SparkSession,
    source_dir: str,
    *,
    keep: Names = ("delivery_id", "order_id"),
    remove: Names = (*COORDINATE_COLUMNS, "dispatched_at", "delivered_at"),
) -> DataFrame:
    """Unpivot to one row per delivery and field, with values cast to strings."""
    return unpivot(read_source(spark, source_dir, "deliveries"), keep, remove)


def delivery_slugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each delivery's store name and note to identifier-safe slugs."""
    return read_source(spark, source_dir, "deliveries").select(
        "delivery_id",
        slugify("store_name").alias("store_slug"),
        slugify("note").alias("note_slug"),
    )
