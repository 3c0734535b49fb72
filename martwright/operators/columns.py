"""Schema-driven column selection and transformation. Column name arguments are case-insensitive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martwright.functions.arguments import Names, as_names, named, quoted


def columns_except(df: DataFrame, exclude: Names = ()) -> list[str]:
    """Return the column names not in `exclude`, in schema order. Unknown exclusions are ignored."""
    excluded = {name.lower() for name in as_names(exclude)}
    return [name for name in df.columns if name.lower() not in excluded]


def existing_columns(df: DataFrame, include: Names) -> list[str]:
    """Return the names in `include` that exist in `df`, using the schema's order and casing."""
    included = {name.lower() for name in as_names(include)}
    return [name for name in df.columns if name.lower() in included]


def require_columns(df: DataFrame, names: Names) -> list[str]:
    """Resolve `names` to the schema's casing, raising `ValueError` if any column is missing."""
    canonical_names = {name.lower(): name for name in df.columns}
    missing = [name for name in as_names(names) if name.lower() not in canonical_names]
    if missing:
        raise ValueError(f"no such columns: {missing}; the table has {df.columns}")
    return [canonical_names[name.lower()] for name in as_names(names)]


def star(
    df: DataFrame, exclude: Names = (), prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Return the columns not in `exclude`, aliased with `prefix` and `suffix`, for `select` or `groupBy`.

    The columns stay bound to `df`, so they are unambiguous after a join. The list may be empty.
    """
    return [
        df[quoted(name)].alias(prefix + name + suffix)
        for name in columns_except(df, exclude)
    ]


def empty_text_to_null(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Replace empty strings with null in all string columns, or only in those listed in `columns`."""
    selected = df.columns if columns is None else require_columns(df, columns)
    str_cols = [
        field.name
        for field in df.schema
        if field.name in selected and isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: F.nullif(named(name), F.lit("")) for name in str_cols})


def group_by_leading(
    df: DataFrame, num_columns: int, exclude: Names = ()
) -> GroupedData:
    """Group by the first `num_columns` columns that are not in `exclude`."""
    names = columns_except(df, exclude)
    if not 1 <= num_columns <= len(names):
        raise ValueError(
            f"cannot group by the first {num_columns} of {len(names)} columns"
        )
    return df.groupBy(*map(named, names[:num_columns]))
