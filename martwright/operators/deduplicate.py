"""Deduplicate a DataFrame to one row per key.

Each function reduces its input partitions before the shuffle, so even a heavily skewed key
shuffles only one row per input partition. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arguments import (
    ColumnOrName,
    Names,
    as_column,
    as_names,
    named,
)
from martwright.operators.columns import columns_except, require_columns

_CONFLICT_MESSAGE_PREFIX = "conflicting rows for key "


class ConflictingRows(ValueError):
    """Raised when rows with the same key differ and there is no rule for choosing between them."""


def first_per_key(
    df: DataFrame, key: str | Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to `order_by`, e.g. `[F.desc("version"), F.asc_nulls_last("name")]`."""
    window = Window.partitionBy(*map(as_column, as_names(key))).orderBy(
        *map(as_column, order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_per_key(df: DataFrame, key: Names, by: Names) -> DataFrame:
    """Return the latest row per key, ordering by the `by` columns descending with nulls last."""
    return first_per_key(
        df, key, [named(name).desc_nulls_last() for name in require_columns(df, by)]
    )


def without_copies(df: DataFrame, key: Names) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are exact duplicates.

    Unlike `distinct`, this allows column pruning, and a subsequent join on the same key
    reuses its shuffle.
    """
    return first_per_key(df, key, require_columns(df, key))


def one_row_per_key(df: DataFrame, key: Names) -> DataFrame:
    """Drop exact duplicates, failing the job at execution time if rows with the same key differ."""
    key = require_columns(df, key)
    value_cols = columns_except(df, key)
    if not value_cols:
        return df.distinct()
    value_struct = F.struct(*map(named, value_cols))
    return (
        df.groupBy(*map(named, key))
        .agg(F.min(value_struct).alias("_row"), F.max(value_struct).alias("_rival"))
        .where(raise_on_conflict(F.col("_row") != F.col("_rival"), key))
        .select(
            *(
                named(name) if name in key else F.col("_row")[name].alias(name)
                for name in df.columns
            )
        )
    )


def raise_on_conflict(has_conflict: Column, key: Sequence[str]) -> Column:
    """Return a predicate that raises an error naming the key where `has_conflict` holds, and is true otherwise."""
    key_json = F.to_json(F.struct(*map(named, key)), {"ignoreNullFields": "false"})
    return F.when(
        has_conflict, F.raise_error(F.concat(F.lit(_CONFLICT_MESSAGE_PREFIX), key_json))
    ).otherwise(True)


@contextmanager
def reporting_conflicts() -> Iterator[None]:
    """Re-raise the Spark error from `raise_on_conflict` as `ConflictingRows`."""
    try:
        yield
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(_CONFLICT_MESSAGE_PREFIX):
            raise ConflictingRows(message) from error
        raise
