"""Pivot, unpivot and union DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from martwright.functions.arguments import (
    ColumnOrName,
    Condition,
    Names,
    as_column,
    as_names,
    as_literal,
    named,
    require_choice,
)
from martwright.functions.text import slugify_name
from martwright.operators.columns import (
    existing_columns,
    columns_except,
    require_columns,
)

COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "<=>": F.equal_null,
    "like": F.like,
    "ilike": F.ilike,
}


def pivot_columns(
    column: ColumnOrName,
    values: Sequence[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    then: Any = 1,
    otherwise: Any = 0,
    compare: str = "=",
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value for `groupBy(...).agg`. By default each counts matching rows.

    Each expression aggregates `then` for rows where `column` matches its value under `compare`, and
    `otherwise` for the rest. Unlike `GroupedData.pivot`, this needs a single shuffle, returns
    `otherwise` rather than null for a value with no rows, and can be combined with other aggregates.
    For distinct counts, pass `aggregate=F.count_distinct` and `otherwise=None`.
    """
    require_choice("compare", compare, COMPARISONS)
    names = [f"{prefix}{value}{suffix}" for value in values]
    if slug_names:
        names = [slugify_name(name) for name in names]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"several pivot values give the same column name: {names}")
    predicates = [
        COMPARISONS[compare](as_column(column), as_literal(value)) for value in values
    ]
    return [
        aggregate(
            F.when(predicate, as_literal(then)).otherwise(as_literal(otherwise))
        ).alias(name)
        for predicate, name in zip(predicates, names)
    ]


def unpivot(
    df: DataFrame,
    keep: Names = (),
    remove: Names = (),
    cast_to: DataType | str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in `keep` or `remove` into one row per value, preserving nulls."""
    id_cols = require_columns(df, keep)
    value_cols = columns_except(df, [*id_cols, *as_names(remove)])
    if not value_cols:
        raise ValueError("no column is left to unpivot")
    value_exprs = [named(name).cast(cast_to).alias(name) for name in value_cols]
    return df.unpivot(
        [named(name) for name in id_cols], value_exprs, field_name, value_name
    )


def union_tables(
    tables: Mapping[str, DataFrame],
    *,
    include: Names = (),
    exclude: Names = (),
    types: Mapping[str, DataType | str] | None = None,
    where: Condition | None = None,
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Union named tables by column name, filling missing columns with null.

    Each column takes its casing and type from the first table that has it, unless `types` overrides
    the type. `where` filters each input and may reference columns that are not selected.
    `source_column` holds the name of each row's source table; pass None to omit it.
    """
    if include and exclude:
        raise ValueError(
            "give either columns to include or columns to exclude, not both"
        )
    fields: dict[str, StructField] = {}
    for df in tables.values():
        for name in (
            existing_columns(df, include) if include else columns_except(df, exclude)
        ):
            fields.setdefault(name.lower(), df.schema[name])
    if not fields:
        raise ValueError(f"no column is left to stack from {list(tables)}")
    if source_column and source_column.lower() in fields:
        raise ValueError(
            f"the tables already have a column {source_column!r}; choose another source column"
        )
    type_overrides = {
        name.lower(): data_type for name, data_type in (types or {}).items()
    }

    def align_schema(table_name: str, df: DataFrame) -> DataFrame:
        input_cols = {name.lower(): named(name) for name in df.columns}
        aligned_cols = [
            input_cols.get(key, F.lit(None))
            .cast(type_overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in fields.items()
        ]
        lineage_cols = [F.lit(table_name).alias(source_column)] if source_column else []
        return (df if where is None else df.where(where)).select(
            *lineage_cols, *aligned_cols
        )

    return stack([align_schema(table_name, df) for table_name, df in tables.items()])


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns. A balanced tree keeps plan analysis fast for thousands of shards."""
    if not dfs:
        raise ValueError("there is no table to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return stack(dfs[:middle]).unionByName(stack(dfs[middle:]))
