"""Approximate counting with mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.functions.periods import period_start

# 2^14 registers give a standard error of 0.8%, and near-exact counts for small sets.
DISTINCT_SKETCH_BITS = 14

# Frequency sketches are merged in two stages, so no single task has to merge them all.
MERGE_GROUPS = 256

# A frequency sketch that tracks k values has a count error below 3 N / k. Tracking 20 for each
# value that could reach the requested share keeps the error below a sixth of that share.
TRACKED_PER_FREQUENT_VALUE = 20
MAX_TRACKED_VALUES = 1_000_000


def distinct_by_period(
    df: DataFrame,
    column: str,
    time_column: str,
    grains: Sequence[str] = ("day", "month", "quarter"),
) -> DataFrame:
    """Return the approximate count of distinct non-null values per `grain` and `period_start`, as `estimate`.

    Rows are aggregated once into daily HLL sketches, which are then unioned for longer periods.
    """
    daily_sketches = df.groupBy(period_start(time_column, "day").alias("day")).agg(
        F.hll_sketch_agg(named(column), DISTINCT_SKETCH_BITS).alias("sketch")
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("day", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the non-null values that make up at least `share` of the non-null rows, with an `approx_count`.

    Values with less than half that share are never returned, and the count error is less than
    half that share of the rows. Only sketches are shuffled, regardless of the column's cardinality.
    """
    if not TRACKED_PER_FREQUENT_VALUE / MAX_TRACKED_VALUES <= share <= 1:
        raise ValueError(
            f"share must be between {TRACKED_PER_FREQUENT_VALUE / MAX_TRACKED_VALUES} and 1"
        )
    max_items_tracked = F.lit(math.ceil(TRACKED_PER_FREQUENT_VALUE / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_items_tracked
    )
    partial_sketches = (
        df.where(named(column).isNotNull())
        .select(
            named(column).alias("value"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True).alias("everything")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("n").alias("n"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
    )
    return (
        merged_sketch.select("n", F.inline(top_k))
        .where(F.col("count") >= F.col("n") * (0.75 * share))
        .select(F.col("item").alias(column), F.col("count").alias("approx_count"))
    )
