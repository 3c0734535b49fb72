"""Tests for each data quality rule on valid and invalid data."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright import checks
from tests.comparing import collect_sorted_rows

NOON = datetime(2026, 1, 10, 12)


def failures(rule, *dfs):
    return rule.failures(*dfs).first()[0] or 0


@pytest.fixture
def trips(frame):
    return frame(
        "id int, store string, fee int, tip int, note string, at timestamp_ntz",
        (1, "north", 5, 5, "", NOON - timedelta(hours=25)),
        (2, "north", 5, None, "  ", NOON - timedelta(hours=26)),
        (3, None, 0, None, "\t", None),
        (5, None, -1, None, None, None),
        (6, "south", 9, 1, "ok", NOON - timedelta(hours=24)),
    )


TRIP_CHECK_CASES = [
    (checks.NotNull("id"), 0),
    (checks.NotNull("tip"), 3),
    (checks.ExpressionIsTrue("tip <= fee"), 0),
    (checks.ExpressionIsTrue("tip <= fee AND fee > 0"), 2),
    (checks.ExpressionIsTrue("+ tip = 10", column="fee"), 0),
    (checks.ExpressionIsTrue(">= 0", column="fee"), 1),
    (checks.AcceptedRange("fee"), 0),
    (checks.AcceptedRange("fee", -1, 9), 0),
    (checks.AcceptedRange("fee", -1, 9, inclusive=False), 2),
    (checks.AcceptedRange("fee", 0, "tip"), 2),
    (checks.AcceptedRange("at", high=NOON - timedelta(hours=25)), 1),
    (checks.NotEmptyString("store"), 0),
    (checks.NotEmptyString("note"), 2),
    (checks.NotEmptyString("note", trim=False), 1),
    (checks.ColumnsEqual("tip", "10 - fee"), 0),
    (checks.ColumnsEqual("tip", "fee"), 1),
    (checks.Unique("tip"), 0),
    (checks.Unique("store"), 1),
    (checks.Unique("id % 2"), 2),
    (checks.UniqueCombination(["store", "note"]), 0),
    (checks.UniqueCombination(["store", "tip"]), 1),
    (checks.AcceptedValues("store", ["north", "south"]), 0),
    (checks.AcceptedValues("store", ["North", "south", None]), 1),
    (checks.AcceptedValues("fee", []), 4),
    (checks.NotAcceptedValues("store", ["east"]), 0),
    (checks.NotAcceptedValues("fee", [5, 0, 7]), 2),
    (checks.Recency("at", "day", 1, NOON), 0),
    (checks.Recency("at", "hour", 23, NOON), 1),
    (checks.Recency("at", "day", 1, NOON, group_by="store"), 1),
    (checks.Recency("at", "day", 1, NOON, ignore_time=True, group_by="store"), 0),
    (checks.AtLeastOne("tip"), 0),
    (checks.AtLeastOne("nullif(id, id)"), 1),
    (checks.AtLeastOne("tip", group_by="store"), 1),
    (checks.NotConstant("fee"), 0),
    (checks.NotConstant("tip", group_by="store"), 2),
    (checks.NotNullProportion("tip", 0.4, 0.4), 0),
    (checks.NotNullProportion("tip", 0.5, 0.9, group_by="store"), 2),
    (checks.NonNegativeTotal("fee"), 0),
    (checks.NonNegativeTotal("fee", group_by="store"), 1),
    (checks.SequentialValues("at", unit="hour"), 0),
    (checks.SequentialValues("at", 2, "hour"), 2),
    (checks.SequentialValues("id"), 1),
    (checks.SequentialValues("fee", group_by="store"), 1),
    (checks.ColumnSet(["AT", "note", "tip", "fee", "store", "id"]), 0),
    (checks.ColumnSet(["when", "note", "tip", "fee", "store", "id"]), 2),
    (checks.NoRowsFrom("SELECT * FROM {table} WHERE id > 6"), 0),
    (checks.NoRowsFrom("SELECT store FROM {table} GROUP BY 1 HAVING count(*) > 1"), 2),
]


@pytest.mark.parametrize("rule, expected", TRIP_CHECK_CASES, ids=str)
def test_rule_returns_expected_failure_count(trips, rule, expected):
    assert failures(rule, trips) == expected


def test_accepted_range_detects_nan_omitted_from_parquet_statistics(spark, tmp_path):
    pq.write_table(
        pa.table({"lat": [1.0, float("nan")]}), tmp_path / "positions.parquet"
    )
    assert (
        failures(
            checks.AcceptedRange("lat", -90, 90), spark.read.parquet(str(tmp_path))
        )
        == 1
    )


def test_only_ungrouped_at_least_one_fails_on_empty_table(trips):
    data_rules = [
        rule for rule, _ in TRIP_CHECK_CASES if not isinstance(rule, checks.ColumnSet)
    ]
    failed_rules = [rule for rule in data_rules if failures(rule, trips.limit(0))]
    assert failed_rules == [
        checks.AtLeastOne("tip"),
        checks.AtLeastOne("nullif(id, id)"),
    ]


@pytest.mark.parametrize(
    "ranges, allowed, not_allowed, required",
    [
        ([(0, 2), (2, 4)], 0, 0, 1),
        ([(0, 2), (3, 4)], 0, 1, 0),
        ([(0, 3), (2, 4)], 1, 1, 1),
        ([(0, 2), (0, 2)], 1, 1, 1),
        ([(None, 1), (2, 2), (5, 4), (6, None)], 4, 4, 4),
    ],
)
def test_ranges_under_each_gaps_setting(frame, ranges, allowed, not_allowed, required):
    df = frame("low int, high int", *ranges)
    for gaps, expected in {
        "allowed": allowed,
        "not_allowed": not_allowed,
        "required": required,
    }.items():
        assert (
            failures(checks.MutuallyExclusiveRanges("low", "high", gaps=gaps), df)
            == expected
        )


def test_open_ended_and_zero_length_ranges_by_group(frame):
    jan_1, apr_1 = date(2026, 1, 1), date(2026, 4, 1)
    df = frame(
        "k int, since date, until date",
        (1, jan_1, apr_1),
        (1, jan_1, jan_1),
        (2, jan_1, None),
    )
    upper_bound_expr = "coalesce(until, DATE '9999-12-31')"
    assert failures(checks.MutuallyExclusiveRanges("since", "until", "k"), df) == 2
    assert (
        failures(
            checks.MutuallyExclusiveRanges(
                "since", upper_bound_expr, "k", zero_length_allowed=True
            ),
            df,
        )
        == 0
    )
    assert (
        failures(
            checks.MutuallyExclusiveRanges(
                "since", upper_bound_expr, zero_length_allowed=True
            ),
            df,
        )
        == 1
    )


def test_sequential_values_reports_duplicate_max_bigint_without_overflow(frame):
    df = frame("id bigint", (2**63 - 2,), (2**63 - 1,), (2**63 - 1,))
    assert collect_sorted_rows(checks.SequentialValues("id").failing_rows(df)) == [
        (2**63 - 1, 2**63 - 1)
    ]


def test_relationships_reports_orphan_rows_including_duplicates(frame):
    child_df = frame("parent int", (1,), (2,), (3,), (3,), (None,))
    parent_df = frame(
        "id bigint, live boolean", (1, True), (1, True), (2, None), (None, True)
    )
    assert collect_sorted_rows(
        checks.Relationships("parent", "id").failing_rows(child_df, parent_df)
    ) == [(3,), (3,)]
    assert (
        failures(
            checks.Relationships("parent", "id", other_where="live"),
            child_df,
            parent_df,
        )
        == 3
    )
    assert failures(checks.Relationships("id", "id"), parent_df, parent_df) == 0


def test_equality_compares_sets_of_rows_by_column_name(frame):
    a_df = frame("k int, v string", (1, None), (1, None), (2, "x"), (3, "gone"))
    b_df = frame("V string, k int", (None, 1), ("X", 2))
    expected_diff = [
        ("a_minus_b", 2, "x"),
        ("a_minus_b", 3, "gone"),
        ("b_minus_a", 2, "X"),
    ]
    assert (
        collect_sorted_rows(checks.Equality().failing_rows(a_df, b_df)) == expected_diff
    )
    assert (
        failures(checks.Equality(), a_df, b_df) == 4
        and failures(checks.Equality(), a_df, a_df) == 0
    )
    assert (
        failures(checks.Equality(columns="K"), a_df, b_df.drop("v"))
        == failures(checks.Equality(exclude="v"), a_df, b_df)
        == 2
    )
    with pytest.raises(ValueError, match="different columns"):
        checks.Equality().failing_rows(a_df, b_df.drop("v"))


def test_equality_supports_arbitrary_column_names(frame):
    df = frame("count_a int, `x.y` string", (1, "a"))
    assert collect_sorted_rows(checks.Equality().failing_rows(df, df.limit(0))) == [
        ("a_minus_b", 1, "a")
    ]


def test_equality_precision_rounds_only_fractional_columns(frame):
    a_df = frame("k int, x float", (11, 0.123449))
    b_df = frame("k int, x double", (11, 0.123411))
    assert failures(checks.Equality(precision=4), a_df, b_df) == 0
    assert failures(checks.Equality(precision=5), a_df, b_df) == 2
    assert (
        failures(
            checks.Equality(precision=-1), a_df, frame("k int, x double", (12, 0.1))
        )
        == 2
    )


def test_cardinality_equality_counts_null_as_a_value(frame):
    a_df = frame("x int", (1,), (None,), (None,))
    b_df = frame("y int", (1,), (None,), (2,))
    diff_df = checks.CardinalityEquality("x", "y").failing_rows(a_df, b_df)
    assert collect_sorted_rows(diff_df) == [
        ("a_minus_b", None, 2),
        ("b_minus_a", None, 1),
        ("b_minus_a", 2, 1),
    ]


@pytest.mark.parametrize(
    "a, b, options, unequal, not_fewer",
    [
        ([1, 2], [3, 4], {}, 0, 1),
        ([1], [1, 1, 1], {}, 2, 0),
        ([1, 1, 1], [1], {}, 2, 2),
        ([1, 1], [], {}, 0, 0),
        ([1, 1], [], {"strict": True}, 2, 2),
        ([1, 2, 2, None, None], [1, 1, 3, None], {"group_by": "k"}, 1, 0),
        (
            [1, 2, 2, None, None],
            [1, 1, 3, None],
            {"group_by": "k", "strict": True},
            5,
            3,
        ),
    ],
)
def test_unmatched_groups_fail_only_in_strict_mode(
    frame, a, b, options, unequal, not_fewer
):
    dfs = frame("k int", *zip(a)), frame("k int", *zip(b))
    assert failures(checks.EqualRowCount(**options), *dfs) == unequal
    assert failures(checks.FewerRowsThan(**options), *dfs) == not_fewer


@pytest.mark.parametrize(
    "declare",
    [
        lambda: checks.MutuallyExclusiveRanges("a", "b", gaps="sometimes"),
        lambda: checks.Equality(columns="a", exclude="b"),
        lambda: checks.Recency("a", "fortnight", 1),
        lambda: checks.UniqueCombination([]),
        lambda: checks.Check("t", checks.NotNull("a"), severity="fatal"),
    ],
)
def test_constructors_reject_invalid_arguments(declare):
    with pytest.raises(ValueError):
        declare()


@pytest.mark.parametrize(
    "listed, failing", [([], [None, 1, 2, 2]), ([1, None], []), ([1, 1, 3], [2, 2])]
)
def test_in_list_follows_sql_not_in_null_semantics(frame, listed, failing):
    rule = checks.InList("v", "w")
    dfs = (frame("v int", *zip([None, 1, 2, 2])), frame("w int", *zip(listed)))
    assert collect_sorted_rows(rule.failing_rows(*dfs)) == list(zip(failing))
    assert rule.failures(*dfs).first()[0] == len(failing)
