"""Rules on aggregates per group, or over the whole table if `group_by` is empty. Null keys form their own group."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.checks.rule import Rule, aliased_columns
from martwright.functions.arguments import Names, as_literal, require_choice
from martwright.functions.periods import UNITS, shifted, utc_now


@dataclass(frozen=True)
class Recency(Rule):
    """Check freshness: the latest value must be at most `interval` units before `as_of` (default: now in UTC).

    With `ignore_time`, only the dates are compared. A group with no non-null values passes.
    """

    column: str
    unit: str
    interval: int
    as_of: datetime | None = None
    ignore_time: bool = False
    group_by: Names = ()

    def __post_init__(self) -> None:
        require_choice("unit", self.unit, UNITS)

    def failing_rows(self, table: DataFrame) -> DataFrame:
        latest = F.max(F.expr(self.column))
        threshold = shifted(
            as_literal(self.as_of or utc_now()), self.unit, -self.interval
        )
        if self.ignore_time:
            latest = latest.cast("date")
            threshold = threshold.cast("date")
        summary_df = table.groupBy(*aliased_columns(self.group_by)).agg(
            latest.alias("most_recent"), threshold.alias("threshold")
        )
        return summary_df.where("most_recent < threshold")


@dataclass(frozen=True)
class AtLeastOne(Rule):
    """Check that the column has at least one non-null value. Returns the failing groups with `n_rows`.

    Without `group_by`, an empty table fails, and the scan stops at the first non-null value.
    """

    column: str
    group_by: Names = ()

    def failing_rows(self, table: DataFrame) -> DataFrame:
        value = F.expr(self.column)
        counts = F.count("*").alias("n_rows"), F.count(value).alias("_filled")
        all_null_df = (
            table.groupBy(*aliased_columns(self.group_by))
            .agg(*counts)
            .where("_filled = 0")
            .drop("_filled")
        )
        return (
            all_null_df
            if self.group_by or table.where(value.isNotNull()).isEmpty()
            else all_null_df.limit(0)
        )


@dataclass(frozen=True)
class NotConstant(Rule):
    """Fail if the column has exactly one distinct non-null value. Returns that value as `only_value`."""

    column: str
    group_by: Names = ()

    def failing_rows(self, table: DataFrame) -> DataFrame:
        # Comparing min and max takes one shuffle, whereas a distinct count takes two.
        value = F.expr(self.column)
        min_max = F.min(value).alias("only_value"), F.max(value).alias("_greatest")
        return (
            table.groupBy(*aliased_columns(self.group_by))
            .agg(*min_max)
            .where("only_value = _greatest")
            .drop("_greatest")
        )


@dataclass(frozen=True)
class NotNullProportion(Rule):
    """Check that the proportion of non-null values is between `at_least` and `at_most`, inclusive."""

    column: str
    at_least: float
    at_most: float = 1.0
    group_by: Names = ()

    def failing_rows(self, table: DataFrame) -> DataFrame:
        proportion = F.try_divide(F.count(F.expr(self.column)), F.count("*"))
        summary_df = table.groupBy(*aliased_columns(self.group_by)).agg(
            proportion.alias("not_null_proportion")
        )
        return summary_df.where(
            ~F.col("not_null_proportion").between(self.at_least, self.at_most)
        )


@dataclass(frozen=True)
class NonNegativeTotal(Rule):
    """Check that the column's sum is not negative. Returns the failing groups with their `total`."""

    column: str
    group_by: Names = ()

    def failing_rows(self, table: DataFrame) -> DataFrame:
        return (
            table.groupBy(*aliased_columns(self.group_by))
            .agg(F.sum(F.expr(self.column)).alias("total"))
            .where("total < 0")
        )
