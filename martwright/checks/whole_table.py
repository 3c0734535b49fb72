"""Table-level rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.checks.rule import Rule
from martwright.functions.arguments import Names, as_names
from martwright.session import create_small_dataframe


@dataclass(frozen=True)
class ColumnSet(Rule):
    """Check that the schema has exactly the expected columns, ignoring order and case. Does not scan any rows.

    Returns each mismatched `column_name` with `problem` set to `missing` or `unexpected`.
    """

    expected: Names

    def failing_rows(self, table: DataFrame) -> DataFrame:
        expected, actual = (
            {name.lower() for name in names}
            for names in (as_names(self.expected), table.columns)
        )
        mismatches = [
            (name, "missing" if name in expected else "unexpected")
            for name in sorted(expected ^ actual)
        ]
        return create_small_dataframe(
            table.sparkSession, mismatches, "column_name string, problem string"
        )


@dataclass(frozen=True)
class NoRowsFrom(Rule):
    """Run a custom Spark SQL query that selects failing rows from `{table}` and, if provided, `{other}`."""

    query: str

    def failing_rows(self, *tables: DataFrame) -> DataFrame:
        return tables[0].sparkSession.sql(
            self.query, **dict(zip(("table", "other"), tables))
        )
