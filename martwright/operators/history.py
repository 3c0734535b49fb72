"""Slowly changing dimension (SCD Type 2) history: one row per entity version and its validity interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arguments import ColumnOrName, Names, any_of, as_column, named
from martwright.functions.keys import surrogate_key
from martwright.operators.columns import columns_except, require_columns
from martwright.operators.deduplicate import raise_on_conflict
from martwright.operators.joins import has_hot_key, lookup_join


def versions(
    snapshots: DataFrame,
    key: Names,
    time_column: str,
    tracked: Names | None = None,
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 versions from full snapshots, with `valid_from`, `valid_to` and a stable `version_id`.

    A new version starts when a key first appears and whenever a tracked column (all by default)
    differs from the key's previous record, using null-safe comparison. A key missing from a snapshot
    keeps its version open. `open_versions` holds the current versions of a history that predates
    these snapshots; they are included in the result, and closed where the snapshots show a change.

    Any number of snapshots needs only one shuffle, since duplicates never start a new version.
    Only heavily duplicated rows are deduplicated up front, to avoid skew; detecting them scans the
    key and time columns. Conflicting rows for a key within one snapshot fail the job.
    """
    key = require_columns(snapshots, key)
    entity_cols = columns_except(snapshots, time_column)
    value_cols = columns_except(snapshots, [*key, time_column])
    tracked = value_cols if tracked is None else require_columns(snapshots, tracked)
    records = snapshots.select(
        *map(named, entity_cols), named(time_column).alias("valid_from")
    )
    is_hot = has_hot_key(records, [*key, "valid_from"])
    if is_hot is not None:
        records = records.where(~is_hot).unionByName(records.where(is_hot).distinct())
    if open_versions is not None:
        records = records.unionByName(open_versions.drop("valid_to", "version_id"))

    # Break ties on the value columns so that duplicates are adjacent.
    window = Window.partitionBy(*map(named, key)).orderBy(
        "valid_from", *map(named, value_cols)
    )

    def has_changed(names: list[str]) -> Column:
        # Compare columns individually: Spark would build a struct before the shuffle and shuffle each value twice.
        return any_of(
            ~named(name).eqNullSafe(F.lag(named(name)).over(window)) for name in names
        )

    is_first = F.row_number().over(window) == 1
    is_same_snapshot = F.lag("valid_from").over(window) == F.col("valid_from")
    conflict_check = raise_on_conflict(is_same_snapshot & has_changed(value_cols), key)
    return (
        records.withColumn("_opens", conflict_check & (is_first | has_changed(tracked)))
        .where("_opens")
        .drop("_opens")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumn("version_id", surrogate_key([*key, "valid_from"]))
    )


def with_version_at(
    df: DataFrame,
    history: DataFrame,
    key: Names,
    as_of: ColumnOrName,
    sample_from: DataFrame | None = None,
    once_per: Names = (),
) -> DataFrame:
    """Point-in-time join each row to the version of its key valid at `as_of`, with nulls if there is none.

    Versions of a key never overlap, so the join cannot fan out. See `lookup_join` for `sample_from` and `once_per`.
    """
    as_of = as_column(as_of)
    is_valid = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (as_of < F.col("valid_to"))
    )
    return lookup_join(
        df, history, key, condition=is_valid, sample_from=sample_from, once_per=once_per
    )
