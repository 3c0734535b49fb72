"""Row-level rules, which evaluate each row independently."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from numbers import Number
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.checks.rule import RowRule
from martwright.functions.arguments import any_of, as_literal


@dataclass(frozen=True)
class NotNull(RowRule):
    """Check that the column contains no nulls."""

    column: str

    def violated(self) -> Column:
        return F.expr(self.column).isNull()


@dataclass(frozen=True)
class ExpressionIsTrue(RowRule):
    """Check that a SQL predicate is never false. If set, `column` is prepended to an expression such as `">= 0"`."""

    expression: str
    column: str | None = None

    def violated(self) -> Column:
        return ~F.expr(f"{self.column or ''} {self.expression}")


@dataclass(frozen=True)
class AcceptedRange(RowRule):
    """Check that values are within optional bounds, given as literals or as column names or SQL in a string.

    Null values pass. A null bound is ignored, but the other bound still applies.
    """

    column: str
    low: Any = None
    high: Any = None
    inclusive: bool = True

    def violated(self) -> Column:
        value = F.expr(self.column)
        is_below, is_above = (
            (operator.lt, operator.gt) if self.inclusive else (operator.le, operator.ge)
        )
        violations = [
            compare(
                value, F.expr(bound) if isinstance(bound, str) else as_literal(bound)
            )
            for compare, bound in ((is_below, self.low), (is_above, self.high))
            if bound is not None
        ]
        if isinstance(self.high, Number):
            # NaN is greater than any number, but Parquet statistics omit it, so predicate pushdown could skip its file.
            violations.append(F.isnan(value))
        return any_of(violations)


@dataclass(frozen=True)
class NotEmptyString(RowRule):
    """Check that strings are not empty, after stripping ASCII spaces if `trim` is set. Nulls pass."""

    column: str
    trim: bool = True

    def violated(self) -> Column:
        text = F.expr(self.column)
        return (F.trim(text) if self.trim else text) == ""


@dataclass(frozen=True)
class ColumnsEqual(RowRule):
    """Check that two columns are equal wherever both are non-null."""

    column: str
    other_column: str

    def violated(self) -> Column:
        return F.expr(self.column) != F.expr(self.other_column)
