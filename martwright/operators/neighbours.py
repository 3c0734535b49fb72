"""Distributed `lag` and `lead` that avoid processing a whole group in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arguments import Names, as_names, named, require_choice
from martwright.operators.sizes import repartition_by_even_ranges

_OFFSET_FUNCTIONS = {"previous": F.lag, "next": F.lead}


def with_neighbour(
    df: DataFrame,
    column: str,
    side: str,
    *,
    order_by: Names,
    group_by: Names = (),
    keep: Column | None = None,
) -> DataFrame:
    """Add `previous_<column>` or `next_<column>` with the value from the adjacent row in the same group.

    Rows are sorted ascending with nulls first. This is equivalent to `lag` or `lead`, but a plain window
    would sort each group, or an entire ungrouped table, in a single task. Instead, rows are range
    partitioned evenly regardless of group, and only the first and last row of each partition are
    brought together to resolve neighbours across partition boundaries.

    `keep` filters the result and may reference the new column. Passing it here instead of filtering
    afterwards drops most rows before the final shuffle.
    """
    require_choice("side", side, _OFFSET_FUNCTIONS)
    offset_fn = _OFFSET_FUNCTIONS[side]
    output_col = f"{side}_{column}"
    keep = F.lit(True) if keep is None else keep
    group_cols = [named(name) for name in as_names(group_by)]
    sort_cols = group_cols + [named(name) for name in as_names(order_by)]

    current_row = F.struct(
        F.struct(*group_cols).alias("group"), named(column).alias("value")
    )
    neighbour_value = F.when(
        F.col("_neighbour.group") == F.struct(*group_cols), F.col("_neighbour.value")
    )
    partition_window = Window.partitionBy("_slice").orderBy(*sort_cols)
    boundary_window = Window.partitionBy(
        F.when(~F.col("_edge"), F.col("_slice"))
    ).orderBy("_slice", "_last")
    return (
        repartition_by_even_ranges(df, sort_cols, "_slice")
        .withColumns(
            {
                "_neighbour": offset_fn(current_row).over(partition_window),
                "_first": F.lag(F.lit(False), 1, True).over(partition_window),
                "_last": F.lead(F.lit(False), 1, True).over(partition_window),
            }
        )
        .withColumns(
            {"_edge": F.col("_first") | F.col("_last"), output_col: neighbour_value}
        )
        .where(F.col("_edge") | keep)
        .withColumn(
            "_neighbour",
            F.coalesce("_neighbour", offset_fn(current_row).over(boundary_window)),
        )
        .withColumn(output_col, neighbour_value)
        .where(keep)
        .select(*map(named, df.columns), named(output_col))
    )
