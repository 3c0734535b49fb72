"""Data quality checks: rules that return failing rows, and suites that run them and report the results."""

from martwright.checks.comparisons import (
    CardinalityEquality,
    Equality,
    EqualRowCount,
    FewerRowsThan,
    InList,
    Relationships,
)
from martwright.checks.declared import checks_from_toml
from martwright.checks.groups import (
    AtLeastOne,
    NonNegativeTotal,
    NotConstant,
    NotNullProportion,
    Recency,
)
from martwright.checks.rows import (
    AcceptedRange,
    ColumnsEqual,
    ExpressionIsTrue,
    NotEmptyString,
    NotNull,
)
from martwright.checks.rule import RowRule, Rule, label_violations
from martwright.checks.sequences import MutuallyExclusiveRanges, SequentialValues
from martwright.checks.suite import RESULTS_TABLE, Check, evaluate, run_checks
from martwright.checks.values import (
    AcceptedValues,
    NotAcceptedValues,
    Unique,
    UniqueCombination,
)
from martwright.checks.whole_table import ColumnSet, NoRowsFrom

__all__ = [
    "RESULTS_TABLE",
    "AcceptedRange",
    "AcceptedValues",
    "AtLeastOne",
    "CardinalityEquality",
    "Check",
    "ColumnSet",
    "ColumnsEqual",
    "EqualRowCount",
    "Equality",
    "ExpressionIsTrue",
    "FewerRowsThan",
    "InList",
    "MutuallyExclusiveRanges",
    "NoRowsFrom",
    "NonNegativeTotal",
    "NotAcceptedValues",
    "NotConstant",
    "NotEmptyString",
    "NotNull",
    "NotNullProportion",
    "Recency",
    "Relationships",
    "RowRule",
    "Rule",
    "SequentialValues",
    "Unique",
    "UniqueCombination",
    "checks_from_toml",
    "evaluate",
    "label_violations",
    "run_checks",
]
