"""Uniqueness and accepted-value rules. Partial aggregation before the shuffle keeps skewed values cheap."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.checks.rule import Rule, aliased_columns
from martwright.functions.arguments import Names, as_literal


@dataclass(frozen=True)
class UniqueCombination(Rule):
    """Check that the columns form a unique key, treating nulls as equal. Returns duplicate keys with `n_records`."""

    columns: Names

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("a combination needs at least one column")

    def failing_rows(self, table: DataFrame) -> DataFrame:
        return (
            table.groupBy(*aliased_columns(self.columns))
            .agg(F.count("*").alias("n_records"))
            .where("n_records > 1")
        )


@dataclass(frozen=True)
class Unique(Rule):
    """Check that non-null values are unique. Returns duplicate values with `n_records`."""

    column: str

    def failing_rows(self, table: DataFrame) -> DataFrame:
        return UniqueCombination(self.column).failing_rows(
            table.where(F.expr(self.column).isNotNull())
        )


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Check that every non-null value is in `values`. Returns invalid values as `value_field`, with `n_records`."""

    column: str
    values: Sequence[Any]

    def failing_rows(self, table: DataFrame) -> DataFrame:
        value = F.expr(self.column)
        invalid_df = table.where(value.isNotNull() & ~_is_in_values(value, self.values))
        return invalid_df.groupBy(value.alias("value_field")).agg(
            F.count("*").alias("n_records")
        )


@dataclass(frozen=True)
class NotAcceptedValues(Rule):
    """Check that no value is in `values`; nulls pass. Returns the distinct matches as `value_field`."""

    column: str
    values: Sequence[Any]

    def failing_rows(self, table: DataFrame) -> DataFrame:
        value = F.expr(self.column)
        return (
            table.where(_is_in_values(value, self.values))
            .select(value.alias("value_field"))
            .distinct()
        )


def _is_in_values(column: Column, values: Sequence[Any]) -> Column:
    # A null in the list would make IN return null instead of false for non-matching values.
    return column.isin([as_literal(value) for value in values if value is not None])
