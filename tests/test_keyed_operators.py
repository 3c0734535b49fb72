"""Tests for deduplication, lookup joins, lag/lead and upserts, using Python reference results and skewed keys."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from martwright import operators as ops
from martwright.operators.deduplicate import reporting_conflicts
from martwright.operators.sizes import repartition_by_even_ranges
from tests.comparing import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_latest_and_first_per_key_return_entire_rows(frame):
    rows = [
        (1, 1, "old"),
        (1, 2, None),
        (None, None, "a"),
        (None, 0, "b"),
        (2, None, "c"),
    ]
    df = frame("k int, v int, note string", *rows)
    assert collect_sorted_rows(ops.latest_per_key(df, "k", by="v")) == [
        (None, 0, "b"),
        (1, 2, None),
        (2, None, "c"),
    ]
    assert collect_sorted_rows(ops.first_per_key(df, "k", ["v"])) == [
        (None, None, "a"),
        (1, 1, "old"),
        (2, None, "c"),
    ]


def test_deduplication_reduces_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 3)
    for deduplicated_df in (
        ops.latest_per_key(df, "k", by="id"),
        ops.without_copies(df, "k"),
    ):
        assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]


def test_one_row_per_key_removes_duplicates_and_rejects_conflicts(frame):
    duplicates = [(1, None), (1, None), (None, "x"), (None, "x")]
    assert collect_sorted_rows(
        ops.one_row_per_key(frame("k int, v string", *duplicates), "k")
    ) == [(None, "x"), (1, None)]
    with pytest.raises(ops.ConflictingRows, match='"k":1'), reporting_conflicts():
        ops.one_row_per_key(frame("k int, v string", *duplicates, (1, "")), "k").count()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_unsalted_join(frame, as_if_large, how, nulls_match):
    keys = [1] * 60 + [None] * 30 + [2] * 30 + list(range(3, 20))
    df = frame("n int, k int", *enumerate(keys))
    lookup_df = frame(
        "k bigint, label string", (1, "a"), (1, "b"), (None, "c"), (5, "d"), (99, "e")
    )
    salted_df = ops.lookup_join(df, lookup_df, "k", how, nulls_match=nulls_match)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        ops.key_join(df, lookup_df, "k", how, nulls_match=nulls_match)
    )


@pytest.mark.parametrize(
    "ours, theirs",
    [
        ("'07'", "7"),
        ("7.0D", "7"),
        ("7.0", "7.00"),
        ("'A' COLLATE UTF8_LCASE", "'a' COLLATE UTF8_LCASE"),
    ],
)
def test_hot_keys_match_under_type_coercion_and_collation(
    spark, as_if_large, ours, theirs
):
    df = spark.range(50).selectExpr("id", f"{ours} AS k")
    lookup_df = spark.range(1).selectExpr(f"{theirs} AS k")
    assert ops.lookup_join(df, lookup_df, "k", "semi").count() == 50
    assert (
        ops.lookup_join(df.union(df), lookup_df, "k", "semi", once_per="id").count()
        == 50
    )


@pytest.mark.parametrize(
    "partitions, columns",
    [(1, ["id", "k"]), (16, ["k"])],
    ids=["one input task", "copies"],
)
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, configure, partitions, columns
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(300_000, numPartitions=partitions).withColumn(
        "k", F.expr("if(id % 4 > 0, 7, id)")
    )[columns]
    lookup_df = spark.range(1000).select(
        F.col("id").alias("k"), (F.col("id") * 2).alias("double")
    )
    assert largest_partition_share(ops.key_join(df, lookup_df, "k")) > 0.75
    assert largest_partition_share(ops.lookup_join(df, lookup_df, "k")) < 0.35


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limit, mass",
    [("10m", 30), ("-1", 1), ("-1", 30)],
    ids=["broadcast", "shuffled", "salted"],
)
def test_lookup_join_deduplicates_input_rows(
    frame, as_if_large, configure, how, limit, mass
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    unique_rows = [(None, 5), *enumerate([1, None] * mass + list(range(3, 20)))]
    lookup_df = frame(
        "k bigint, label string", (1, "a"), (1, "b"), (None, "c"), (5, "d"), (99, "e")
    )
    joined_df = ops.lookup_join(
        frame("n int, k int", *unique_rows * 3), lookup_df, "k", how, once_per="n"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        ops.key_join(frame("n int, k int", *unique_rows), lookup_df, "k", how)
    )


def test_deduplicating_lookup_join_distributes_skewed_key_in_small_input(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(8000).withColumn("k", F.expr("if(id % 4 > 0, 7, id)"))
    assert (
        largest_partition_share(
            ops.lookup_join(df, spark.range(100).toDF("k"), "k", once_per="id")
        )
        < 0.35
    )


def test_lookup_join_deduplicates_heavily_repeated_rows_before_shuffle(
    spark, fixed_plans
):
    df = spark.range(5000, numPartitions=4).selectExpr(
        "least(id, 100) AS n", "least(id, 100) AS k"
    )
    joined_df = ops.lookup_join(df, spark.range(100).toDF("k"), "k", once_per="n")
    assert count_shuffled_rows(joined_df) < 210 and joined_df.count() == 101


def test_deduplicating_lookup_join_skips_salting_when_pruned_lookup_is_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    df = spark.range(8000).withColumn("k", F.col("id") % 2)
    lookup_df = spark.range(500).selectExpr(
        "id AS k", "md5(string(id)) AS unused", "string(id) AS unused_too"
    )
    plan = get_physical_plan(
        ops.lookup_join(df, lookup_df, "k", once_per="id").select("id", "k")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_is_broadcast_only_when_well_below_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    df = spark.range(10**6)
    near_threshold_df = spark.range(1000)
    small_df = spark.range(100)
    assert "Broadcast" not in get_physical_plan(
        ops.lookup_join(df, near_threshold_df, "id")
    )
    assert "BroadcastHashJoin" in get_physical_plan(ops.lookup_join(df, small_df, "id"))


def test_range_repartitioning_distributes_identical_rows(spark):
    df = spark.range(80_000, numPartitions=16).select(
        (F.col("id") % 10 == 0).alias("rare")
    )
    assert (
        largest_partition_share(
            repartition_by_even_ranges(df, [F.col("rare")], "slice")
        )
        < 0.25
    )


@pytest.mark.parametrize("side", ["previous", "next"])
@pytest.mark.parametrize("size", [1, 9, 400])
def test_lag_and_lead_cross_partition_boundaries(frame, side, size):
    choice = random.Random(size).choice
    rows = [
        (choice([None, 1, 1, 1, choice(range(2, 30))]), choice([None, 3, 3, *range(9)]))
        for _ in range(size)
    ]
    expected = []
    for group, group_rows in groupby(sort_rows(rows), key=lambda row: row[0]):
        sorted_values = [value for _, value in group_rows]
        shifted_values = (
            [None, *sorted_values] if side == "previous" else [*sorted_values[1:], None]
        )
        expected += [(group, *pair) for pair in zip(sorted_values, shifted_values)]
    result_df = ops.with_neighbour(
        frame("g int, v int", *rows), "v", side, order_by="v", group_by="g"
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_lead_uses_one_full_shuffle_and_splits_skewed_group(spark):
    df = spark.range(50_000).withColumn("g", F.expr("if(id % 4 > 0, 7, id)"))
    result_df = ops.with_neighbour(
        df, "id", "next", order_by="id", group_by="g", keep=F.col("next_id") == 2
    )
    plan_after_filter, plan_before_filter = re.split(
        r"Filter \(\(?_(?:first|edge)", get_physical_plan(result_df)
    )
    assert (
        plan_before_filter.count("Exchange"),
        plan_after_filter.count("Exchange"),
    ) == (1, 1)
    assert collect_sorted_rows(result_df) == [(1, 7, 2)]
    assert (
        largest_partition_share(
            repartition_by_even_ranges(df, [F.col("g"), F.col("id")], "slice")
        )
        < 0.2
    )


@pytest.mark.parametrize(
    "limit, most_left", [("10m", 203), ("2k", 2000), ("-1", 10_200)]
)
def test_lookup_is_prefiltered_by_keys_blocks_or_range_without_shuffle(
    spark, frame, configure, limit, most_left
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = [None, *range(-100, 0), *range(10_000, 10_100)]
    lookup_df = spark.range(-50_000, 50_000).union(frame("id long", (None,)))
    filtered_df = ops.narrowed_to(lookup_df, frame("id int", *zip(keys)), "id")
    remaining_keys = {key for (key,) in filtered_df.collect()}
    assert (
        set(keys) <= remaining_keys
        and len(remaining_keys) <= most_left + 1
        and "SortMergeJoin" not in get_physical_plan(filtered_df)
    )


def test_ungrouped_lag_avoids_single_partition(spark):
    result_df = ops.with_neighbour(
        spark.range(1000), "id", "previous", order_by="id", keep=F.col("id") % 400 == 0
    )
    assert "SinglePartition" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [(0, None), (400, 399), (800, 799)]


@pytest.fixture
def stored(frame):
    return frame(
        "k int, v string, version int",
        (1, "a", 5),
        (2, "b", None),
        (None, "n", 1),
        (4, "d", 1),
    )


@pytest.fixture
def increment(frame):
    return frame(
        "k int, v string, version int",
        (1, None, 4),
        (2, "B", 0),
        (None, "N", 2),
        (3, "C", 1),
    )


def test_upsert_replaces_whole_rows(stored, increment):
    assert collect_sorted_rows(ops.upsert(stored, increment, "k")) == sort_rows(
        [*collect_sorted_rows(increment), (4, "d", 1)]
    )


def test_upsert_updates_only_the_listed_columns(stored, increment):
    result_df = ops.upsert(stored, increment, "k", update_columns="V")
    assert collect_sorted_rows(result_df) == [
        (None, "N", 1),
        (1, None, 5),
        (2, "B", None),
        (3, "C", 1),
        (4, "d", 1),
    ]


def test_upsert_ignores_older_versions(stored, increment):
    result_df = ops.upsert(stored, increment, "k", newer_by="version")
    assert collect_sorted_rows(result_df) == [
        (None, "N", 2),
        (1, "a", 5),
        (2, "B", 0),
        (3, "C", 1),
        (4, "d", 1),
    ]


def test_replace_matching_treats_null_predicate_as_false(stored, increment):
    result_df = ops.replace_matching(stored, increment, "k >= 2")
    assert collect_sorted_rows(result_df) == [
        (None, "n", 1),
        (1, "a", 5),
        (2, "B", 0),
        (3, "C", 1),
    ]


def test_replace_keys_matches_upsert_for_unique_keys(stored, increment):
    assert collect_sorted_rows(
        ops.replace_keys(stored, increment, "k")
    ) == collect_sorted_rows(ops.upsert(stored, increment, "k"))
