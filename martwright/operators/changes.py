"""Merge source rows into a target table, and diff two tables.

These functions compute a table's contents after a change. `martwright.tables.strategies` applies
them to the affected partitions of a stored table. Null is treated as a regular key value.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import Condition, Names, all_of, as_condition, named
from martwright.operators.columns import columns_except, require_columns
from martwright.operators.joins import key_join, lookup_join

Totals = Mapping[str, Callable[[Column], Column]]


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Names,
    update_columns: Names | None = None,
    newer_by: Names = (),
) -> DataFrame:
    """Update target rows that match a source key and insert unmatched source rows. Keys must be unique.

    A matched row takes `update_columns` (all by default) from the source, including nulls. With
    `newer_by`, it is updated only if the source's values for those columns are greater (nulls sort
    lowest), which makes the result independent of the order in which changes arrive.
    """
    if update_columns is None and not newer_by:
        return key_join(target, source, key, "anti", nulls_match=True).unionByName(
            source
        )
    columns_to_update = (
        target.columns
        if update_columns is None
        else require_columns(target, update_columns)
    )
    old, new = F.col("old"), F.col("new")
    should_update = new.isNotNull()
    if newer_by:
        version_columns = require_columns(target, newer_by)
        should_update &= _fields(new, version_columns) > _fields(old, version_columns)

    def merge_column(name: str) -> Column:
        use_new = (
            (old.isNull() | should_update)
            if name in columns_to_update
            else old.isNull()
        )
        return F.when(use_new, new[name]).otherwise(old[name]).alias(name)

    return paired(target, source, key, nulls_match=True).select(
        *map(merge_column, target.columns)
    )


def replace_keys(target: DataFrame, source: DataFrame, key: Names) -> DataFrame:
    """Delete target rows that match a source key, then insert all source rows. Duplicate keys are allowed."""
    return lookup_join(
        target, distinct_keys(source, key), key, "anti", nulls_match=True
    ).unionByName(source)


def replace_matching(
    target: DataFrame, source: DataFrame, predicate: Condition
) -> DataFrame:
    """Return the source rows where the predicate is true and the target rows where it is false or null."""
    predicate = as_condition(predicate)
    return target.where(~predicate.eqNullSafe(True)).unionByName(
        source.where(predicate)
    )


def add_up(
    target: DataFrame, source: DataFrame, key: Names, totals: Totals
) -> DataFrame:
    """Merge two partial aggregates. `totals` maps each non-key column to an aggregate function, such as `F.sum`."""
    agg_exprs = [agg_func(named(name)).alias(name) for name, agg_func in totals.items()]
    return (
        target.unionByName(source)
        .groupBy(*map(named, require_columns(target, key)))
        .agg(*agg_exprs)
    )


def distinct_keys(df: DataFrame, key: Names) -> DataFrame:
    return df.select(*map(named, require_columns(df, key))).distinct()


def paired(
    old: DataFrame, new: DataFrame, key: Names, *, nulls_match: bool = False
) -> DataFrame:
    """Full outer join on a unique key, returning the `old` and `new` rows as structs, null where a side lacks the key."""
    key = require_columns(old, key)

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        join_keys = [
            named(name).alias(f"{side}_{position}") for position, name in enumerate(key)
        ]
        return df.select(*join_keys, F.struct(*map(named, old.columns)).alias(side))

    equal = F.equal_null if nulls_match else operator.eq
    join_condition = all_of(
        equal(F.col(f"old_{position}"), F.col(f"new_{position}"))
        for position in range(len(key))
    )
    return (
        pack_rows(old, "old")
        .join(pack_rows(new, "new"), join_condition, "full")
        .select("old", "new")
    )


def counts_by_side(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in two tables with the same columns, as `count_a` and `count_b`.

    Each table is scanned once, and the counts come from a single aggregation without a join.
    """
    tagged = df_a.withColumn("_in_a", F.lit(True)).unionByName(
        df_b.withColumn("_in_a", F.lit(False))
    )
    return tagged.groupBy(*map(named, columns_except(tagged, "_in_a"))).agg(
        F.count_if("_in_a").alias("count_a"),
        F.count_if(~F.col("_in_a")).alias("count_b"),
    )


def _fields(row: Column, names: list[str]) -> Column:
    return F.struct(*(row[name].alias(name) for name in names))
