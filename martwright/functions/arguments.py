"""Helpers for normalizing arguments: column names, conditions, literals and lists of names."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Condition = Column | str
Names = str | Sequence[str]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return an escaped SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def as_column(column: ColumnOrName) -> Column:
    return named(column) if isinstance(column, str) else column


def as_condition(condition: Condition) -> Column:
    """Return a boolean column as is, or parse a Spark SQL expression into one."""
    return F.expr(condition) if isinstance(condition, str) else condition


def as_names(names: Names | None) -> list[str]:
    return [names] if isinstance(names, str) else list(names or ())


def as_literal(value: Any) -> Column:
    """Return a literal column. A naive `datetime` becomes `timestamp_ntz` to avoid applying the local time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def require_choice(arg_name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"{arg_name} must be one of {', '.join(choices)}; got {value!r}"
        )
