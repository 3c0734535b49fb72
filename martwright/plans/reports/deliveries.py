"""Delivery distance and revenue reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import (
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from martwright.sources import read_source

# Distance bands are 2 km wide up to 20 km, with one overflow band for longer trips.
MAX_BAND_DISTANCE_KM = 20
NUM_DISTANCE_BANDS = 10


def delivery_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each delivery's great-circle distance from store to drop-off, in miles and kilometres."""
    distances = [
        _delivery_distance(unit).alias(f"distance_{unit}") for unit in ("mi", "km")
    ]
    return read_source(spark, source_dir, "deliveries").select(
        "delivery_id", *distances
    )


def delivery_takings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gross revenue, fee variance, fee per parcel and tip rate for each delivery.

    Null amounts are treated as 0 in sums and differences.
    """
    return read_source(spark, source_dir, "deliveries").select(
        "delivery_id",
        _gross_revenue().alias("gross_cents"),
        safe_subtract(["fee", "quoted_fee", "discount"]).alias("fee_variance_cents"),
        safe_divide("fee", "parcels").alias("fee_per_parcel"),
        safe_divide("tip", safe_subtract(["fee", "discount"])).alias("tip_rate"),
    )


def delivery_distance_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate delivery count, gross revenue and kilometres by store and distance band."""
    return (
        read_source(spark, source_dir, "deliveries")
        .withColumn("km", _delivery_distance("km"))
        .groupBy(
            "store_name",
            width_bucket("km", 0, MAX_BAND_DISTANCE_KM, NUM_DISTANCE_BANDS).alias(
                "band"
            ),
        )
        .agg(
            F.count("*").alias("n_deliveries"),
            F.sum(_gross_revenue()).alias("gross_cents"),
            F.sum("km").alias("total_km"),
        )
        .withColumn("cents_per_km", safe_divide("gross_cents", "total_km"))
    )


def _delivery_distance(unit: str) -> Column:
    return haversine_distance("store_lat", "store_lon", "drop_lat", "drop_lon", unit)


def _gross_revenue() -> Column:
    return safe_add(["fee", "tip"])
