"""Rules that compare adjacent rows. Even very large groups do not need to be sorted in a single task."""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.checks.rule import Rule, expression_alias
from martwright.functions.arguments import Names, as_names, named, require_choice
from martwright.functions.periods import UNITS, shifted
from martwright.operators.neighbours import with_neighbour

# For each `gaps` setting, the comparison of a range's end to the next range's start that indicates a violation.
_GAP_VIOLATION_OPERATORS = {
    "allowed": operator.gt,
    "not_allowed": operator.ne,
    "required": operator.ge,
}


@dataclass(frozen=True)
class MutuallyExclusiveRanges(Rule):
    """Check that ranges in each group are valid and do not overlap. Returns failing rows with `next_<lower>`.

    `gaps` sets whether gaps between adjacent ranges are `allowed`, `not_allowed` or `required`. Null
    bounds fail; to allow open-ended ranges, pass a `coalesce` expression as the upper bound.
    """

    lower: str
    upper: str
    group_by: Names = ()
    gaps: str = "allowed"
    zero_length_allowed: bool = False

    def __post_init__(self) -> None:
        require_choice("gaps", self.gaps, _GAP_VIOLATION_OPERATORS)

    def violated(self) -> Column:
        """Return the violation predicate. Requires the `next_<lower>` column that `failing_rows` adds."""
        start = named(expression_alias(self.lower))
        end = named(expression_alias(self.upper))
        is_malformed = (
            start.isNull()
            | end.isNull()
            | (start > end if self.zero_length_allowed else start >= end)
        )
        return is_malformed | _GAP_VIOLATION_OPERATORS[self.gaps](
            end, named(f"next_{expression_alias(self.lower)}")
        )

    def failing_rows(self, table: DataFrame) -> DataFrame:
        df, (start, end, *group_keys) = _with_expressions(
            table, [self.lower, self.upper, *as_names(self.group_by)]
        )
        return with_neighbour(
            df,
            start,
            "next",
            order_by=[start, end],
            group_by=group_keys,
            keep=self.violated(),
        )


@dataclass(frozen=True)
class SequentialValues(Rule):
    """Check that values in each group increment by `step`. Returns failing rows with `previous_<column>`.

    For dates and timestamps, `unit` is the time unit of `step`. Duplicate values fail; nulls are ignored.
    """

    column: str
    step: int = 1
    unit: str | None = None
    group_by: Names = ()

    def __post_init__(self) -> None:
        if self.unit is not None:
            require_choice("unit", self.unit, UNITS)

    def failing_rows(self, table: DataFrame) -> DataFrame:
        df, (name, *group_keys) = _with_expressions(
            table, [self.column, *as_names(self.group_by)]
        )
        value = named(name)
        previous = named(f"previous_{name}")
        if self.unit is None:
            is_sequential = value.eqNullSafe(F.try_add(previous, F.lit(self.step)))
        else:
            is_sequential = value.cast("timestamp_ntz") == shifted(
                previous, self.unit, self.step
            )
        is_violation = previous.isNotNull() & ~is_sequential
        non_null_df = df.where(value.isNotNull())
        return with_neighbour(
            non_null_df,
            name,
            "previous",
            order_by=name,
            group_by=group_keys,
            keep=is_violation,
        )


def _with_expressions(
    table: DataFrame, expressions: list[str]
) -> tuple[DataFrame, list[str]]:
    """Add a column for each expression and return the DataFrame along with those column names."""
    aliases = [expression_alias(expression) for expression in expressions]
    return table.withColumns(dict(zip(aliases, map(F.expr, expressions)))), aliases
