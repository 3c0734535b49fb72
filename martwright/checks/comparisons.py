"""Rules that compare the checked table (side a) with another table (side b)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, FractionalType

from martwright.checks.rule import (
    Rule,
    expression_alias,
    label_violations,
    aliased_columns,
)
from martwright.functions.arguments import Names, any_of, as_names, named
from martwright.operators.changes import counts_by_side
from martwright.operators.columns import columns_except, require_columns
from martwright.operators.joins import key_join, lookup_join
from martwright.operators.sizes import will_be_broadcast, with_known_size

# Values of `which_diff`: the row exists only in the checked table, or only in the other table.
ONLY_IN_A = "a_minus_b"
ONLY_IN_B = "b_minus_a"


@dataclass(frozen=True)
class Relationships(Rule):
    """Check referential integrity: every non-null value must exist in the other table's `other_column`.

    `other_where` filters the other table. Returns the full orphaned rows, including duplicates.
    """

    column: str
    other_column: str
    other_where: str = "true"

    def failing_rows(self, table: DataFrame, other: DataFrame) -> DataFrame:
        child_df = self._children(table)
        parent_keys_df = self._parents(other)
        if will_be_broadcast(parent_keys_df):
            return key_join(child_df, parent_keys_df, "_parent", "anti").drop("_parent")
        # Missing parent keys are usually rare. Finding them first avoids shuffling the full child rows.
        missing_keys_df = key_join(
            child_df.select("_parent").distinct(), parent_keys_df, "_parent", "anti"
        )
        return lookup_join(
            child_df, with_known_size(missing_keys_df), "_parent", "semi"
        ).drop("_parent")

    def failures(self, table: DataFrame, other: DataFrame) -> DataFrame:
        """Count orphaned rows, aggregating before the join so that only per-key counts are shuffled."""
        key_counts_df = self._children(table).groupBy("_parent").count()
        return key_join(key_counts_df, self._parents(other), "_parent", "anti").agg(
            F.sum("count")
        )

    def _children(self, table: DataFrame) -> DataFrame:
        return table.withColumn("_parent", F.expr(self.column)).where(
            "_parent IS NOT NULL"
        )

    def _parents(self, other: DataFrame) -> DataFrame:
        return (
            other.where(self.other_where)
            .select(F.expr(self.other_column).alias("_parent"))
            .distinct()
        )


class InList(Relationships):
    """Check that values exist in the other table, following the null semantics of SQL's NOT IN.

    A null on either side evaluates to unknown, so no row fails if the list contains a null. If the list is empty,
    every row fails, including nulls. Spark's native NOT IN is avoided because it broadcasts the list at any size.
    """

    def failing_rows(self, table: DataFrame, other: DataFrame) -> DataFrame:
        has_null = (
            other.where(self.other_where)
            .agg(F.bool_or(F.expr(self.other_column).isNull()))
            .first()[0]
        )
        if has_null is None:
            return table
        return table.limit(0) if has_null else super().failing_rows(table, other)

    def failures(self, table: DataFrame, other: DataFrame) -> DataFrame:
        return Rule.failures(self, table, other)


@dataclass(frozen=True)
class Equality(Rule):
    """Check that both tables contain the same distinct rows, using null-safe equality.

    Compares either `columns` or all columns not in `exclude`. If `precision` is set, fractional numbers are
    first rounded to that many decimal places. Returns rows found in only one table, labelled with `which_diff`.
    """

    columns: Names = ()
    exclude: Names = ()
    precision: int | None = None

    def __post_init__(self) -> None:
        if self.columns and self.exclude:
            raise ValueError(
                "give either columns to compare or columns to exclude, not both"
            )

    def failing_rows(self, table: DataFrame, other: DataFrame) -> DataFrame:
        a = self._compared(table)
        b = self._compared(other)
        if sorted(map(str.lower, a.columns)) != sorted(map(str.lower, b.columns)):
            raise ValueError(
                f"tables with different columns cannot be compared: {a.columns} and {b.columns}"
            )
        side = F.when(F.col("count_b") == 0, ONLY_IN_A).otherwise(ONLY_IN_B)
        # Use temporary positional names to avoid a collision with an input column such as `count_a`.
        temp_names = [f"column_{position}" for position in range(len(a.columns))]
        counts_df = counts_by_side(
            a.toDF(*temp_names), b.select(*map(named, a.columns)).toDF(*temp_names)
        )
        return (
            counts_df.where("count_a = 0 OR count_b = 0")
            .select(side, *temp_names)
            .toDF("which_diff", *a.columns)
        )

    def measure(self) -> Column:
        """Count differing rows plus the imbalance between sides, so missing and changed rows have equal weight."""
        imbalance = F.sum(F.when(F.col("which_diff") == ONLY_IN_A, 1).otherwise(-1))
        return F.count("*") + F.abs(imbalance)

    def _compared(self, table: DataFrame) -> DataFrame:
        def round_column(name: str) -> Column:
            value = named(name)
            data_type = table.schema[name].dataType
            if self.precision is None or not isinstance(data_type, FractionalType):
                return value
            return F.round(
                value.cast("double") if isinstance(data_type, FloatType) else value,
                self.precision,
            )

        column_names = require_columns(table, self.columns) or columns_except(
            table, self.exclude
        )
        if not column_names:
            raise ValueError("no column is left to compare")
        return table.select(*(round_column(name).alias(name) for name in column_names))


@dataclass(frozen=True)
class CardinalityEquality(Rule):
    """Check that value counts match in both tables, including nulls. Returns mismatches with `num_rows` per side."""

    column: str
    other_column: str

    def failing_rows(self, table: DataFrame, other: DataFrame) -> DataFrame:
        name = expression_alias(self.column)
        counts_df = counts_by_side(
            table.select(*aliased_columns(self.column)),
            other.select(F.expr(self.other_column).alias(name)),
        )
        side_conditions = {
            ONLY_IN_A: F.col("count_a") > 0,
            ONLY_IN_B: F.col("count_b") > 0,
        }
        side_count = F.when(
            F.col("which_diff") == ONLY_IN_A, F.col("count_a")
        ).otherwise(F.col("count_b"))
        mismatches_df = label_violations(
            counts_df.where("count_a != count_b"), side_conditions, "which_diff"
        )
        return mismatches_df.select(
            "which_diff", named(name), side_count.alias("num_rows")
        )


@dataclass(frozen=True)
class _RowCounts(Rule):
    """Base class for comparing row counts by group. All groups are returned; the measure determines failures.

    A group found in only one table has nulls for the other side and never fails. Groups with a null
    in their key are treated as unmatched too. With `strict`, a missing group counts as 0 rows and
    keys are matched using null-safe equality.
    """

    group_by: Names = ()
    strict: bool = False

    def _side_by_side(self, table: DataFrame, other: DataFrame) -> DataFrame:
        key_names = [
            expression_alias(expression) for expression in as_names(self.group_by)
        ]
        is_unmatchable = (
            F.lit(False)
            if self.strict
            else any_of(named(name).isNull() for name in key_names)
        )

        def select_keys(df: DataFrame, side: str) -> DataFrame:
            return df.select(*aliased_columns(self.group_by)).withColumn(
                "_alone", F.when(is_unmatchable, side)
            )

        def null_if_missing(value: Column, side: str) -> Column:
            return value if self.strict else F.when(F.col(f"count_{side}") > 0, value)

        return counts_by_side(select_keys(table, "a"), select_keys(other, "b")).select(
            *(
                null_if_missing(named(name), side).alias(f"{name}_{side}")
                for side in "ab"
                for name in key_names
            ),
            *(
                null_if_missing(F.col(f"count_{side}"), side).alias(f"count_{side}")
                for side in "ab"
            ),
        )


class EqualRowCount(_RowCounts):
    """Check that both tables have the same row count per group. The failure count is the sum of `diff_count`."""

    def failing_rows(self, table: DataFrame, other: DataFrame) -> DataFrame:
        return self._side_by_side(table, other).withColumn(
            "diff_count", F.abs(F.col("count_a") - F.col("count_b"))
        )

    def measure(self) -> Column:
        return F.sum("diff_count")


class FewerRowsThan(_RowCounts):
    """Check that each group has strictly fewer rows than in the other table. Sums `row_count_delta` as failures."""

    def failing_rows(self, table: DataFrame, other: DataFrame) -> DataFrame:
        count_diff = F.col("count_a") - F.col("count_b")
        delta = F.when(count_diff >= 0, F.greatest(count_diff, F.lit(1))).otherwise(0)
        return self._side_by_side(table, other).withColumn("row_count_delta", delta)

    def measure(self) -> Column:
        return F.sum("row_count_delta")
