"""Inspect and profile a table's contents, often to build a subsequent query."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.folders import materialized
from martwright.functions.arguments import Condition, Names, named
from martwright.operators.columns import columns_except, require_columns


def value_counts(
    table: DataFrame,
    column: str,
    *,
    where: Condition | None = None,
    order_by: Column | None = None,
    descending: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """A column's distinct values, null among them, with their `n_rows`, the most frequent first.

    `order_by` is another aggregate to order on, such as `F.max("created")`. Ties go by value.
    With a `limit`, each task hands on only its own leaders.
    """
    return _ranked_counts(table, column, where, order_by, descending, limit)[0].drop(
        "_rank"
    )


def ranked_values(
    table: DataFrame, column: str, *, limit: int | None = None, **options: Any
) -> DataFrame:
    """Return `value_counts` with a 1-based `position`. Without a limit, the sort stays distributed."""
    sorted_counts, sort_cols = _ranked_counts(table, column, limit=limit, **options)
    if limit is None:
        ranked_df = _with_global_position(sorted_counts)
    else:
        top_values = sorted_counts.coalesce(1).sortWithinPartitions(sort_cols)
        ranked_df = top_values.withColumn(
            "position", F.monotonically_increasing_id() + 1
        )
    return ranked_df.select("position", named(column), "n_rows")


def column_values(
    table: DataFrame | None,
    column: str,
    *,
    default: Sequence[Any] | None = None,
    max_values: int | None = None,
    **options: Any,
) -> list[Any]:
    """Collect a column's distinct values into a list, typically for a pivot. `options` are passed to `value_counts`.

    If `table` is None, as `sources.find_table` returns for a table that is not built yet, returns
    `default` or raises `LookupError` if there is none. An empty table also returns `default`.
    Set `max_values` to bound the result size; exceeding it raises `ValueError`.
    """
    if table is None:
        if default is None:
            raise LookupError(
                f"the table with column {column!r} does not exist and there is no default"
            )
        return list(default)
    counts = value_counts(table, column, **options)
    rows = counts.collect() if max_values is None else counts.take(max_values + 1)
    if max_values is not None and len(rows) > max_values:
        raise ValueError(
            f"{column!r} has more than {max_values} values; work with value_counts instead"
        )
    return [row[0] for row in rows] or list(default or ())


def single_value(df: DataFrame, default: Any = None) -> Any:
    """Return the first column of the first row, or `default` if the DataFrame is empty."""
    row = df.select(df[0]).first()
    return default if row is None else row[0]


def as_arrays(df: DataFrame, order_by: Names, max_rows: int | None = None) -> DataFrame:
    """Aggregate a small DataFrame into one row with an array per column, aligned by index and preserving nulls.

    Rows are sorted ascending with nulls first. If `max_rows` is set, exceeding it fails the job.
    """
    sort_key = F.struct(*map(named, require_columns(df, order_by)))
    entry = F.struct(
        sort_key.alias("order"), F.struct(*map(named, df.columns)).alias("row")
    )
    rows = F.col("entries.row")
    if max_rows is not None:
        limit_error = F.raise_error(
            f"more than {max_rows} rows cannot be folded into arrays"
        )
        df, rows = df.limit(max_rows + 1), F.when(
            F.size(rows) <= max_rows, rows
        ).otherwise(limit_error)
    entries_df = df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return entries_df.select(*(rows[name].alias(name) for name in df.columns))


def as_dict(
    df: DataFrame, order_by: Names, max_rows: int | None = None
) -> dict[str, list[Any]]:
    """Collect the result of `as_arrays` into a dict mapping each column name to its values."""
    return as_arrays(df, order_by, max_rows).first().asDict()


def profile(table: DataFrame, exclude: Names = ()) -> DataFrame:
    """Return one row per column with its row, null and exact distinct counts, and its min and max as strings.

    The table is scanned once. All statistics are derived from per-value counts, so frequent values
    are aggregated before the shuffle. Values are cast to strings only at the end, so numbers are
    compared numerically.
    """
    fields = [table.schema[name] for name in columns_except(table, exclude)]
    if not fields:
        raise ValueError("no column is left to profile")
    value_cols = {
        f"value_{i}": data_type
        for i, data_type in enumerate(dict.fromkeys(f.dataType for f in fields))
    }

    def to_struct(position: int) -> Column:
        field = fields[position]
        values = [
            (
                named(field.name)
                if data_type == field.dataType
                else F.lit(None).cast(data_type)
            ).alias(name)
            for name, data_type in value_cols.items()
        ]
        return F.struct(F.lit(position).alias("position"), *values)

    counts = (
        table.select(F.inline(F.array(*map(to_struct, range(len(fields))))))
        .groupBy("position", *value_cols)
        .count()
    )
    # A zero-count row per column ensures that every column is reported, even for an empty table.
    zero_counts = table.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    has_value = F.coalesce(
        *(F.when(F.col(name).isNotNull(), True) for name in value_cols), F.lit(False)
    )
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.lit([field.name for field in fields])[F.col("position")].alias(
                "column_name"
            ),
            F.sum("count").alias("n_rows"),
            F.sum(F.when(has_value, 0).otherwise(F.col("count"))).alias("n_null"),
            F.count_if(has_value).alias("n_distinct"),
            F.coalesce(*(F.min(name).cast("string") for name in value_cols)).alias(
                "min_value"
            ),
            F.coalesce(*(F.max(name).cast("string") for name in value_cols)).alias(
                "max_value"
            ),
        )
        .drop("position")
    )


def _ranked_counts(
    table: DataFrame,
    column: str,
    where: Condition | None = None,
    order_by: Column | None = None,
    descending: bool = True,
    limit: int | None = None,
) -> tuple[DataFrame, list[Column]]:
    """Return the sorted value counts, including their `_rank` sort key, and the sort expressions."""
    filtered_df = table if where is None else table.where(where)
    rank = F.count("*") if order_by is None else order_by
    sort_cols = [F.desc("_rank") if descending else F.asc("_rank"), named(column)]
    counts = (
        filtered_df.groupBy(named(column))
        .agg(F.count("*").alias("n_rows"), rank.alias("_rank"))
        .orderBy(sort_cols)
    )
    return counts if limit is None else counts.limit(limit), sort_cols


def _with_global_position(sorted_df: DataFrame) -> DataFrame:
    """Add a global `position`: the row number within the partition plus the row count of all earlier partitions."""
    id_cols = {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    indexed_df = materialized(sorted_df.withColumns(id_cols))
    partition_stats = indexed_df.groupBy("_part").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    partition_stats = partition_stats.withColumn(
        "_last_position", F.sum("_size").over(Window.orderBy("_part"))
    )
    return indexed_df.join(partition_stats, "_part").withColumn(
        "position", F.expr("_last_position - (_last_id - _id)")
    )
