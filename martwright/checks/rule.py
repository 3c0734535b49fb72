"""Base classes and helpers for data quality rules.

A rule returns the rows that violate it; an empty result means the table passes. Column arguments
also accept Spark SQL expressions, so names with special characters must be quoted with backticks.
Rules store only plain Python values and can be declared before a SparkSession exists.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import Names, any_of, as_names, named


class Rule(ABC):
    """Base class for rules. Subclass it and implement `failing_rows` to define a custom rule."""

    @classmethod
    def kind(cls) -> str:
        """Return the snake_case name used in reports and config, such as `not_null` for `NotNull`."""
        return re.sub("(?<=[a-z])(?=[A-Z])", "_", cls.__name__).lower()

    @abstractmethod
    def failing_rows(self, *tables: DataFrame) -> DataFrame:
        """Return the rows that violate the rule. Comparison rules take a second table."""

    def measure(self) -> Column:
        """Return the aggregate expression that computes the failure count from the failing rows."""
        return F.count("*")

    def failures(self, *tables: DataFrame) -> DataFrame:
        """Return the failure count as a one-row, one-column DataFrame. A sum over no values yields null."""
        return self.failing_rows(*tables).agg(self.measure())


class RowRule(Rule):
    """Base class for rules that evaluate each row independently. Any number of these can share one scan."""

    @abstractmethod
    def violated(self) -> Column:
        """Return a predicate that is true for failing rows. Rows pass if it is false or null."""

    def failing_rows(self, table: DataFrame) -> DataFrame:
        return table.where(self.violated())


def label_violations(
    table: DataFrame, violations: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `label_column`. Uses one scan."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in violations.items())
    )
    return (
        table.where(any_of(violations.values()))
        .withColumn(label_column, F.explode(labels))
        .where(named(label_column).isNotNull())
    )


def expression_alias(expression: str) -> str:
    """Return the column alias used for an expression in the failing rows."""
    return expression.replace("`", "")


def aliased_columns(expressions: Names) -> list[Column]:
    """Convert SQL expressions to columns, each named by `expression_alias`."""
    return [
        F.expr(expression).alias(expression_alias(expression))
        for expression in as_names(expressions)
    ]
