"""Estimate DataFrame sizes from file sizes before execution, and partition rows evenly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StringType

from martwright.folders import materialized
from martwright.functions.arguments import named

INPUT_BYTES_PER_SLICE = 32 * 1024 * 1024
SAMPLED_ROWS_PER_SLICE = 100

# Spark estimates sizes from compressed files, but a broadcast takes many times that in memory.
# An estimate is trusted only if it is below the session's broadcast threshold by this factor.
ESTIMATE_MARGIN = 4


def will_be_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is safely within the session's broadcast join threshold."""
    return _estimated_bytes(df) * ESTIMATE_MARGIN <= broadcast_limit(df)


def guard_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark would otherwise broadcast `df` without the safety margin."""
    estimate = _estimated_bytes(df)
    return (
        df.hint("merge")
        if estimate <= broadcast_limit(df) < estimate * ESTIMATE_MARGIN
        else df
    )


def may_be_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small, or too wide for `guard_broadcast` but broadcastable after column pruning."""
    return will_be_broadcast(df) or input_bytes(df) <= broadcast_limit(
        df
    ) < _estimated_bytes(df)


def with_known_size(df: DataFrame) -> DataFrame:
    """Materialize `df` to get an accurate size estimate, unless it is already small enough to broadcast.

    Spark's estimates ignore filters, so it would otherwise discover that a heavily filtered table
    can be broadcast only after shuffling the other side of the join.
    """
    return df if will_be_broadcast(df) else materialized(df)


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the query's inputs."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, before adaptive query execution coalesces small ones."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def slice_count(df: DataFrame) -> int:
    """Return a partition count: one per core, or more for large inputs, capped at the shuffle partition count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_cores, input_bytes(df) // INPUT_BYTES_PER_SLICE), shuffle_partitions(df)
    )


def row_salt(df: DataFrame) -> Column:
    """Hash each row's values and input partition ID into a salt, so duplicates in different partitions differ too.

    Unlike a random number, the salt does not depend on row order, so a task retried after
    executor loss sends each row to the same partition.
    """
    hashable_types = NumericType | StringType | DatetimeType
    hash_cols = [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, hashable_types)
    ]
    return F.hash(F.spark_partition_id(), *hash_cols)


def repartition_by_even_ranges(
    df: DataFrame, sort_cols: Sequence[Column], range_id_col: str
) -> DataFrame:
    """Repartition into `slice_count` ranges of about equal size, adding each row's range ID as `range_id_col`.

    Each range gets its own partition in a single shuffle, which a window over `range_id_col` reuses. Boundaries
    come from a sample of bounded size. Large groups of rows with the same sort key are split across ranges.
    """
    num_partitions = slice_count(df)
    key_fields = [
        column.alias(f"_{position}")
        for position, column in enumerate([*sort_cols, row_salt(df)])
    ]
    keyed_df = df.withColumn("_key", F.struct(*key_fields))
    boundaries = _range_boundaries(keyed_df.select("_key"), num_partitions).scalar()
    bucketed_df = keyed_df.withColumn(range_id_col, F.lit(0))
    for step in (
        1 << power for power in reversed(range((num_partitions - 1).bit_length()))
    ):
        past_bound = F.get(boundaries, named(range_id_col) + step - 1) <= F.col("_key")
        bucketed_df = bucketed_df.withColumn(
            range_id_col, named(range_id_col) + F.when(past_bound, step).otherwise(0)
        )
    return bucketed_df.drop("_key").repartitionById(num_partitions, named(range_id_col))


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition by `column` for writing. Spark splits skewed values across several tasks."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Spark would coalesce an input this small into one partition, leaving a single task to write every file.
    if input_bytes(df) < INPUT_BYTES_PER_SLICE:
        return df.repartition(num_cores, named(column))
    return df.hint("rebalance", named(column))


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _range_boundaries(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return a single row holding the lower bound of every range after the first."""
    fraction = min(
        1.0, num_partitions * SAMPLED_ROWS_PER_SLICE / max(keys_df.count(), 1)
    )
    sample_df = keys_df.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("_key")).alias("keys")
    )

    def get_range_id(index: Column) -> Column:
        return F.floor(index.cast("long") * num_partitions / F.size("keys"))

    lower_bounds = F.filter(
        "keys",
        lambda _, index: (index > 0) & (get_range_id(index) > get_range_id(index - 1)),
    )
    boundaries_df = sample_df.select(lower_bounds.alias("cuts"))
    return keys_df.sparkSession.createDataFrame(
        boundaries_df.toArrow(), boundaries_df.schema
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
