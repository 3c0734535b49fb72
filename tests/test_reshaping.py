"""Tests for column selection, pivots, unions, series generation and introspection."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from martwright import operators as ops
from tests.comparing import collect_sorted_rows


@pytest.fixture
def meals(frame):
    rows = [
        ("lunch", "soup", 4),
        ("lunch", "soup", 4),
        ("lunch", "chef's pie", 9),
        ("tea", None, 2),
    ]
    return frame("Meal string, dish string, price int", *rows)


def test_star_ignores_case_and_unknown_exclusions(meals):
    selected_columns = ops.star(meals, ["DISH", "nothing"], prefix="m_", suffix="_now")
    assert meals.select(selected_columns).columns == ["m_Meal_now", "m_price_now"]
    assert ops.star(meals, meals.columns) == []


def test_star_stays_unambiguous_after_a_join(frame):
    left_df = frame("id int, `a.b` string", (1, "left"))
    right_df = frame("id int, `a.b` string", (1, "right"))
    joined_df = left_df.join(right_df, left_df.id == right_df.id).select(
        *ops.star(left_df), *ops.star(right_df, "id", "r_")
    )
    assert joined_df.first().asDict() == {"id": 1, "a.b": "left", "r_a.b": "right"}


def test_only_empty_strings_become_null(frame):
    df = frame("a string, b string, n int", ("", " ", 0), ("NULL", "", None))
    assert collect_sorted_rows(ops.empty_text_to_null(df)) == [
        (None, " ", 0),
        ("NULL", None, None),
    ]
    assert collect_sorted_rows(ops.empty_text_to_null(df, "B")) == [
        ("", " ", 0),
        ("NULL", None, None),
    ]


def test_grouping_by_leading_columns(meals):
    assert collect_sorted_rows(ops.group_by_leading(meals, 1, "meal").count()) == [
        (None, 1),
        ("chef's pie", 1),
        ("soup", 2),
    ]
    with pytest.raises(ValueError):
        ops.group_by_leading(meals, 4)


def test_pivot_counts_by_default_and_returns_zero_for_missing_values(meals):
    wide_df = meals.groupBy("meal").agg(
        *ops.pivot_columns("dish", ["soup", "chef's pie", "2 eggs"], slug_names=True)
    )
    assert wide_df.columns == ["meal", "soup", "chefs_pie", "_2_eggs"]
    assert collect_sorted_rows(wide_df) == [("lunch", 2, 1, 0), ("tea", 0, 0, 0)]


def test_pivot_with_custom_aggregates_and_comparisons(meals):
    wide_df = meals.agg(
        *ops.pivot_columns(
            "price", [3, 5], compare=">=", then=F.col("price"), prefix="from_"
        ),
        *ops.pivot_columns(
            "meal",
            ["lunch", "tea"],
            aggregate=F.count_distinct,
            then=F.col("dish"),
            otherwise=None,
        ),
        *ops.pivot_columns("dish", ["%PIE"], compare="ilike"),
    )
    assert wide_df.first().asDict() == {
        "from_3": 17,
        "from_5": 9,
        "lunch": 2,
        "tea": 0,
        "%PIE": 1,
    }


def test_pivot_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="same column name"):
        ops.pivot_columns("dish", ["a b", "a-b"], slug_names=True)


def test_unpivot_preserves_nulls_and_column_name_case(frame):
    df = frame(
        "Id int, isHot boolean, Note string, secret int",
        (1, True, "", 0),
        (2, None, None, 0),
    )
    long_df = ops.unpivot(
        df, keep="ID", remove="SECRET", field_name="field", value_name="text"
    )
    assert long_df.columns == ["Id", "field", "text"]
    assert collect_sorted_rows(long_df) == [
        (1, "Note", ""),
        (1, "isHot", "true"),
        (2, "Note", None),
        (2, "isHot", None),
    ]
    with pytest.raises(ValueError):
        ops.unpivot(df, keep=df.columns)


def test_unpivot_reverses_pivot(meals):
    wide_df = meals.groupBy("meal").agg(
        *ops.pivot_columns("dish", ["soup", "chef's pie"])
    )
    long_df = ops.unpivot(wide_df, keep="meal", cast_to="bigint").where("value > 0")
    assert collect_sorted_rows(long_df) == collect_sorted_rows(
        meals.dropna().groupBy("meal", "dish").count()
    )


@pytest.fixture
def menus(frame):
    return {
        "old": frame("id int, name string, size string", (1, "soup", "large")),
        "new": frame(
            "ID int, size int, vegan boolean", (2, 12, True), (3, None, False)
        ),
    }


def test_union_takes_names_and_types_from_the_first_table(menus):
    union_df = ops.union_tables(menus)
    assert union_df.columns == ["source_relation", "id", "name", "size", "vegan"]
    assert collect_sorted_rows(union_df) == [
        ("new", 2, None, "12", True),
        ("new", 3, None, None, False),
        ("old", 1, "soup", "large", None),
    ]


def test_union_options(menus):
    subset_df = ops.union_tables(
        menus, include="SIZE", where="id < 3", source_column=None
    )
    assert collect_sorted_rows(subset_df) == [("12",), ("large",)]
    cast_df = ops.union_tables(
        menus,
        exclude=["NAME", "size", "vegan"],
        types={"Id": "string"},
        source_column="menu",
    )
    assert cast_df.dtypes == [("menu", "string"), ("id", "string")]


@pytest.mark.parametrize(
    "options",
    [
        {"include": "id", "exclude": "name"},
        {"include": "none"},
        {"source_column": "ID"},
    ],
)
def test_union_rejects_invalid_column_options(menus, options):
    with pytest.raises(ValueError):
        ops.union_tables(menus, **options)


def test_number_series(spark):
    assert collect_sorted_rows(ops.number_series(spark, 3)) == [(1,), (2,), (3,)]
    assert ops.number_series(spark, 10**9).rdd.getNumPartitions() > 100
    with pytest.raises(ValueError):
        ops.number_series(spark, 0)


def test_date_spine_excludes_end_date(spark):
    days_df = ops.date_spine(spark, "day", date(2024, 2, 28), date(2024, 3, 1))
    assert days_df.columns == ["date_day"] and collect_sorted_rows(days_df) == [
        (date(2024, 2, 28),),
        (date(2024, 2, 29),),
    ]
    months_df = ops.date_spine(spark, "month", date(2024, 1, 31), date(2024, 4, 1))
    assert collect_sorted_rows(months_df) == [
        (date(2024, 1, 31),),
        (date(2024, 2, 29),),
        (date(2024, 3, 31),),
    ]
    assert (
        ops.date_spine(spark, "hour", date(2026, 3, 29), date(2026, 3, 30))
        .distinct()
        .count()
        == 24
    )


@pytest.mark.parametrize(
    "unit, end",
    [
        ("day", date(2024, 1, 1)),
        ("month", date(2024, 1, 20)),
        ("moon", date(2025, 1, 1)),
    ],
)
def test_date_spine_rejects_empty_ranges_and_unknown_units(spark, unit, end):
    with pytest.raises(ValueError):
        ops.date_spine(spark, unit, date(2024, 1, 1), end)


def test_on_calendar_uses_complete_periods_and_zero_fills_gaps(frame):
    days = [
        date(2024, 1, 1),
        date(2024, 1, 7),
        date(2024, 1, 21),
        date(2024, 1, 22),
        date(2023, 12, 31),
        None,
    ]
    weekly_df = ops.on_calendar(
        frame("day date", *zip(days)),
        "day",
        "week",
        date(2024, 1, 3),
        date(2024, 1, 24),
        [F.count("*").alias("n")],
    )
    assert collect_sorted_rows(weekly_df) == [
        (date(2024, 1, 1), 2),
        (date(2024, 1, 8), 0),
        (date(2024, 1, 15), 1),
    ]


def test_column_values(meals):
    assert ops.column_values(meals, "dish") == ["soup", None, "chef's pie"]
    assert ops.column_values(
        meals, "dish", where="price > 2", order_by=F.max("price"), limit=1
    ) == ["chef's pie"]
    assert ops.column_values(
        meals, "price", order_by=F.col("price"), descending=False
    ) == [2, 4, 9]
    with pytest.raises(ValueError, match="more than 2"):
        ops.column_values(meals, "dish", max_values=2)


def test_collecting_values_has_no_default_limit(spark):
    df = spark.range(12_000)
    assert (
        ops.column_values(df, "id")
        == ops.as_dict(df, "id")["id"]
        == list(range(12_000))
    )


def test_column_values_of_a_missing_table():
    assert ops.column_values(None, "dish", default=["soup"]) == ["soup"]
    with pytest.raises(LookupError):
        ops.column_values(None, "dish")


@pytest.mark.parametrize("limit", [None, 40, 5000])
def test_ranked_values_are_numbered_across_partitions(frame, as_if_large, limit):
    numbers = [number * number % 211 for number in range(1000)]
    expected_counts = sorted(
        Counter(numbers).items(), key=lambda pair: (-pair[1], pair[0])
    )[:limit]
    ranked_df = ops.ranked_values(frame("n int", *zip(numbers)), "n", limit=limit)
    assert collect_sorted_rows(ranked_df) == [
        (rank, *pair) for rank, pair in enumerate(expected_counts, 1)
    ]


def test_single_value_uses_default_only_for_empty_input(meals):
    assert (
        ops.single_value(meals.orderBy(F.desc("price")).select("dish", "price"))
        == "chef's pie"
    )
    assert ops.single_value(meals.where("meal = 'tea'").select("dish"), "none") is None
    assert ops.single_value(meals.limit(0), "none") == "none"


def test_as_dict_keeps_columns_aligned_and_raises_above_max_rows(meals):
    prices_df = meals.distinct().drop("meal")
    assert ops.as_dict(prices_df, "dish") == {
        "dish": [None, "chef's pie", "soup"],
        "price": [2, 9, 4],
    }
    with pytest.raises(SparkRuntimeException, match="more than 3 rows"):
        ops.as_dict(meals, "dish", max_rows=3)


def test_profile_computes_min_and_max_using_original_column_types(frame):
    rows = [(9, "9", None, 1), (10, "10", None, 1), (9, None, None, 1)]
    df = frame("n int, text string, nothing date, hidden int", *rows)
    assert collect_sorted_rows(ops.profile(df, "HIDDEN")) == [
        ("n", 3, 0, 2, "9", "10"),
        ("nothing", 3, 3, 0, None, None),
        ("text", 3, 1, 2, "10", "9"),
    ]
