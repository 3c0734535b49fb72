"""Incremental load strategies for stored tables.

    strategy           requires    updates        deletes           reads and rewrites
    Table.append       nothing     no             no                nothing
    merge              unique key  by key         no                partitions with matching keys
    delete_insert      key         by key         within a key      partitions with matching keys
    apply_differences  unique key  by key         by key            partitions with changed rows
    insert_overwrite   partitions  by partition   within partition  nothing; swaps partitions
    replace_where      predicate   by predicate   by predicate      partitions with matching rows
    load_batches       event time  by period      by period         nothing; swaps partitions

Each strategy creates the table on its first run and commits its changes atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from martwright.folders import staged
from martwright.functions.arguments import (
    Condition,
    Names,
    as_names,
    named,
    require_choice,
)
from martwright.functions.periods import GRAINS
from martwright.operators.changes import (
    Totals,
    add_up,
    distinct_keys,
    replace_keys,
    replace_matching,
    upsert,
)
from martwright.operators.columns import existing_columns
from martwright.operators.deduplicate import one_row_per_key, reporting_conflicts
from martwright.operators.joins import key_join, lookup_join, narrowed_to
from martwright.tables.table import Partitioning, Progress, Table


def merge(
    table: Table,
    source_df: DataFrame,
    key: Names,
    *,
    update_columns: Names | None = None,
    newer_by: Names = (),
    already_unique: bool = False,
    progress: Progress = None,
) -> None:
    """Update target rows that match a source key and insert unmatched source rows; see `upsert`.

    Exact duplicates in the source are dropped. Rows that share a key but differ raise `ConflictingRows`
    and leave the table unchanged. Pass `already_unique` if both cases are handled upstream;
    it is required for tables with map columns, which Spark cannot compare.
    """
    deduplicated_df = source_df if already_unique else one_row_per_key(source_df, key)
    merge_fn = partial(
        upsert, key=key, update_columns=update_columns, newer_by=newer_by
    )
    with reporting_conflicts():
        _rewrite_affected_partitions(
            table, deduplicated_df, key, merge_fn, progress, keys_repeat=False
        )


def delete_insert(
    table: Table, source_df: DataFrame, key: Names, progress: Progress = None
) -> None:
    """Delete target rows that match a source key, then insert all source rows, including duplicates."""
    _rewrite_affected_partitions(
        table,
        source_df,
        key,
        partial(replace_keys, key=key),
        progress,
        keys_repeat=True,
    )


def accumulate(
    table: Table,
    source_df: DataFrame,
    key: Names,
    totals: Totals,
    progress: Progress = None,
) -> None:
    """Merge a pre-aggregated batch, with one row per key, into the stored totals; see `add_up`.

    Not idempotent: reapplying a batch double-counts it, so identify the batch in `progress`.
    """
    merge_fn = partial(add_up, key=key, totals=totals)
    _rewrite_affected_partitions(
        table, source_df, key, merge_fn, progress, keys_repeat=False
    )


def apply_differences(
    table: Table, diff_df: DataFrame, key: Names, progress: Progress = None
) -> None:
    """Replace each `old` row with its `new` row, as returned by `paired`. A null `old` inserts; a null `new` deletes."""
    old_df, new_df = (
        diff_df.where(f"{side} IS NOT NULL").select(f"{side}.*")
        for side in ("old", "new")
    )
    partitions = table.partitions_of(old_df)
    table.swap(
        partitions,
        key_join(
            table.read(partitions), old_df, key, "anti", nulls_match=True
        ).unionByName(new_df),
        progress,
    )


def insert_overwrite(
    table: Table, source_df: DataFrame, progress: Progress = None
) -> None:
    """Overwrite every partition present in the source, which must contain all rows of those partitions."""
    if table.partitioning is None:
        raise ValueError(
            f"{table.path} is not partitioned, so there are no partitions to overwrite"
        )
    table.swap(None, source_df, progress)


def replace_where(
    table: Table, source_df: DataFrame, predicate: Condition, progress: Progress = None
) -> None:
    """Replace the target rows that match the predicate with the source rows that match it.

    The predicate need not align with partition boundaries. The initial load writes the source unfiltered.
    """
    if not table.exists:
        table.replace(source_df, progress)
        return
    partitions = table.partitions_of(table.read().where(predicate))
    table.swap(
        partitions,
        replace_matching(table.read(partitions), source_df, predicate),
        progress,
    )


def compact(table: Table, max_folders: int = 1) -> None:
    """Rewrite partitions that small loads have fragmented across more than `max_folders` folders."""
    fragmented = [
        partition
        for partition in table.partitions
        if len(table.folders([partition])) > max_folders
    ]
    if fragmented:
        table.swap(fragmented, table.read(fragmented))


def change_grain(table: Table, grain: str) -> None:
    """Rewrite a table at a new partition grain, e.g. when partitions grow too large, preserving its progress."""
    require_choice("grain", grain, GRAINS)
    if table.partitioning is None:
        raise ValueError(
            f"{table.path} is not partitioned, so it has no grain to change"
        )
    table.partitioning = Partitioning(table.partitioning.column, grain)
    table.replace(table.read(), table.progress)


def _rewrite_affected_partitions(
    table: Table,
    source_df: DataFrame,
    key: Names,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    progress: Progress,
    *,
    keys_repeat: bool,
) -> None:
    """Scan the target keys within the source's key range and rewrite the partitions that contain a match."""
    if not table.exists:
        table.replace(source_df, progress)
        return
    scan_columns = (
        [*as_names(key), table.partitioning.column] if table.partitioning else key
    )
    target_df = table.read()
    target_df = target_df.select(*map(named, existing_columns(target_df, scan_columns)))
    with staged(source_df) as staged_df:
        target_df = narrowed_to(target_df, staged_df, key)
        if keys_repeat:
            matched_df = lookup_join(
                target_df, distinct_keys(staged_df, key), key, "semi", nulls_match=True
            )
        else:
            matched_df = key_join(target_df, staged_df, key, "semi", nulls_match=True)
        partitions = table.partitions_of(matched_df)
        table.swap(partitions, merge_fn(table.read(partitions), staged_df), progress)
