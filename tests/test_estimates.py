"""Check the error bounds of approximate jobs against brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from martwright import jobs
from martwright.operators import cluster_centres, distinct_by_period, frequent_values
from martwright.plans.marts.sql import CUSTOMER_DIMENSION
from martwright.plans.reports.customers import segmented
from martwright.sources import read_source
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture(params=["shop_sources", "awkward_sources", "empty_sources"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_items(estimates, values, min_support):
    counts = Counter(value for value in values if value is not None)
    error_bound = min_support * counts.total() / 2
    assert {value for value, count in counts.items() if count >= 2 * error_bound} <= {
        value for value, _ in estimates
    }
    assert all(
        counts[value] >= error_bound and abs(counts[value] - estimate) <= error_bound
        for value, estimate in estimates
    )
    assert len(dict(estimates)) == len(estimates)


def assert_well_segmented(rows):
    if not rows:
        return
    rows = sorted(rows, key=lambda row: (row[2], row[0]))
    features = np.array([row[1:3] for row in rows], dtype=float)
    labels = np.array([row[3] for row in rows])
    log_features = np.log1p(np.maximum(features, 0))
    points = (log_features - log_features.mean(axis=0)) / np.where(
        np.ptp(log_features, axis=0) > 0, log_features.std(axis=0), np.inf
    )
    num_distinct_points = len(np.unique(points, axis=0))
    segment_ids = list(range(1, min(4, num_distinct_points) + 1))
    assert sorted(set(labels)) == segment_ids
    assert (
        len(np.unique(np.column_stack([points, labels]), axis=0)) == num_distinct_points
    )
    mean_lifetime_values = [
        features[labels == segment_id, 1].mean() for segment_id in segment_ids
    ]
    assert mean_lifetime_values == sorted(mean_lifetime_values)
    sq_distances = (
        (
            points[:, None]
            - [points[labels == segment_id].mean(axis=0) for segment_id in segment_ids]
        )
        ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    quartile_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
        if len(quartile)
    )
    assert assigned_sq_distances.sum() <= 1.5 * quartile_inertia + 1e-12


def test_approx_unique_customers_is_within_tolerance_for_every_period(
    spark, source_dir
):
    customers_by_period = defaultdict(set)
    for _, customer_id, order_date, status in read_source(
        spark, source_dir, "raw_orders"
    ).collect():
        if status == "completed" and order_date and order_date > date(1900, 1, 1):
            quarter_start = date(
                order_date.year, order_date.month - (order_date.month - 1) % 3, 1
            )
            for period in (
                ("day", order_date),
                ("month", order_date.replace(day=1)),
                ("quarter", quarter_start),
            ):
                customers_by_period[period] |= {customer_id} - {None}
    estimates = collect_sorted_rows(jobs.approx_unique_customers(spark, source_dir))
    assert [row[:2] for row in estimates] == sorted(customers_by_period)
    for grain, period_start, estimate in estimates:
        exact_count = len(customers_by_period[grain, period_start])
        assert abs(estimate - exact_count) <= (
            max(3, 0.05 * exact_count) if exact_count else 0
        )


def test_large_distinct_counts_are_estimated_within_three_percent(spark):
    visits_df = spark.range(600_000).selectExpr(
        "id % 250000 AS guest", "DATE '2026-01-01' + int(id % 59) AS day"
    )
    assert distinct_by_period(
        visits_df, "guest", "day", ["year"]
    ).first().estimate == pytest.approx(250_000, rel=0.03)


def test_frequent_urls_are_within_error_bounds(spark, source_dir):
    urls = [
        row.url
        for row in read_source(spark, source_dir, "web_events").select("url").collect()
    ]
    assert_frequent_items(
        collect_sorted_rows(jobs.approx_frequent_values(spark, source_dir)), urls, 0.002
    )


@pytest.mark.parametrize("order", ["frequent first", "frequent last", "shuffled"])
def test_finds_frequent_values_in_long_tailed_data(frame, order):
    values = (
        [""] * 2050
        + ["ü"] * 2050
        + ["just below"] * 1000
        + [None] * 9000
        + [f"rare {n}" for n in range(95_000)]
    )
    if order == "shuffled":
        random.Random(0).shuffle(values)
    df = frame(
        "v string", *zip(reversed(values) if order == "frequent last" else values)
    )
    assert_frequent_items(
        collect_sorted_rows(frequent_values(df, "v", 0.02)), values, 0.02
    )


def test_customer_segments_are_valid_and_independent_of_partitioning(spark, source_dir):
    segments_df = jobs.customer_segments(spark, source_dir)
    features_sql = f"SELECT customer_id, number_of_orders, lifetime_value FROM ({CUSTOMER_DIMENSION})"
    assert_matches_sql(segments_df.drop("segment"), features_sql, source_dir)
    assert_well_segmented(collect_sorted_rows(segments_df))
    assert collect_sorted_rows(
        segmented(segments_df.drop("segment").repartition(5))
    ) == collect_sorted_rows(segments_df)


@pytest.mark.parametrize(
    "figures",
    [
        [(0, 0)] * 5,
        [(1, -5), (1, 0), (1, 7), (1, 7)],
        [(1, 10), (2, 10), (3, 10), (4, 10), (5, 10)],
        [(0, 0)] * 50
        + [(9000, 100_000), (9000, 100_001), (9001, 100_000), (9001, 100_001)],
    ],
    ids=["all equal", "two points", "equal worth", "points that nearly coincide"],
)
def test_segmentation_handles_degenerate_features(frame, figures):
    rows = [
        (customer_id, order_count, Decimal(lifetime_value))
        for customer_id, (order_count, lifetime_value) in enumerate(figures)
    ]
    dimension_df = frame(
        "customer_id bigint, number_of_orders bigint, lifetime_value decimal(20,2)",
        *rows,
    )
    assert_well_segmented(collect_sorted_rows(segmented(dimension_df)))


def test_clustering_raises_when_centroids_do_not_converge(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_centres(
            spark.range(100).selectExpr("id * 1D AS x"), ["x"], 3, max_passes=1
        )
