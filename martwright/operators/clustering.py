"""Deterministic k-means for a small number of numeric features.

MLlib's `KMeans` samples its initial centres per partition, so its results depend on the file
layout, and it can produce empty clusters. Neither is acceptable for segments that drive decisions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.functions.arithmetic import width_bucket

Centre = Sequence[float]

# Initial centres are fitted on a histogram of the points with at most this many cells.
HISTOGRAM_CELLS = 10_000
HISTOGRAM_STARTS = 12

MAX_PASSES = 100
CONVERGENCE_FRACTION = 0.99

# Floating-point sums vary slightly with row order; rounding keeps the results reproducible.
STABLE_DIGITS = 12


def standardised(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature scaled to mean 0 and standard deviation 1. Constant features become 0."""
    stats = [
        F.array(F.avg(value), F.stddev_pop(value), F.max(value) - F.min(value))
        for value in features.values()
    ]
    scaled = {}
    for (name, value), (mean, stddev, value_range) in zip(
        features.items(), df.agg(*stats).first()
    ):
        scaled[name] = (
            (value - _round_significant(mean)) / _round_significant(stddev)
            if value_range
            else F.lit(0.0)
        )
    return df.withColumns(scaled)


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the 1-based index of the centre nearest to each row. Ties resolve to the lowest index."""
    distances = F.array(
        *(
            sum((named(name) - x) ** 2 for name, x in zip(features, centre))
            for centre in centres
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def cluster_centres(
    points: DataFrame, features: Sequence[str], k: int, max_passes: int = MAX_PASSES
) -> list[Centre]:
    """Fit the centres of `k` non-empty clusters, or fewer if there are fewer than `k` distinct points.

    Each pass aggregates over all points, so `points` should be cached or materialized. The fit converges
    when nearly every point is nearest to its own cluster's mean, which takes two passes given good
    initial centres. Raises `RuntimeError` if it has not converged after `max_passes`.
    """
    previous = None
    centres = _initial_centres(points, features, k)
    if not centres:
        return []
    for _ in range(max_passes):
        clusters = _compute_cluster_stats(
            points, features, centres, previous or centres
        )
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        if len(clusters) < k and splittable:
            to_split = max(splittable, key=lambda cluster: cluster.spread)
            other_centres = [
                cluster.mean for cluster in clusters if cluster is not to_split
            ]
            previous = None
            centres = [*other_centres, to_split.lowest, to_split.highest]
        elif previous and sum(c.stayed for c in clusters) >= CONVERGENCE_FRACTION * sum(
            c.size for c in clusters
        ):
            return previous
        else:
            previous = centres
            centres = [cluster.mean for cluster in clusters]
    raise RuntimeError(f"the clusters have not settled after {max_passes} passes")


def _compute_cluster_stats(
    points: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    previous_centres: Sequence[Centre],
) -> list[Row]:
    point = F.array(*map(named, features))
    cluster_stats = (
        points.withColumn("_cluster", nearest_centre(features, centres))
        .groupBy("_cluster")
        .agg(
            F.count("*").alias("size"),
            F.count_if(
                F.col("_cluster") == nearest_centre(features, previous_centres)
            ).alias("stayed"),
            _mean_point(features).alias("mean"),
            (sum(F.var_pop(named(name)) for name in features) * F.count("*")).alias(
                "spread"
            ),
            F.min(point).alias("lowest"),
            F.max(point).alias("highest"),
        )
    )
    return sorted(cluster_stats.collect())


def _initial_centres(
    points: DataFrame, features: Sequence[str], k: int
) -> list[Centre]:
    ranges = points.agg(
        *(F.array(F.min(named(name)), F.max(named(name))) for name in features)
    ).first()
    # Reserve one bucket per feature, because the maximum value falls into an overflow bucket.
    num_buckets = max(int(HISTOGRAM_CELLS ** (1 / len(features))) - 1, 1)
    bucket_cols = [
        width_bucket(name, low, high, num_buckets)
        for name, (low, high) in zip(features, ranges)
    ]
    histogram = points.groupBy(*bucket_cols).agg(
        _mean_point(features).alias("mean"), F.count("*").alias("size")
    )
    cells = sorted(histogram.select("mean", "size").collect())
    if len(cells) <= k:
        return [row.mean for row in cells]
    means = np.array([row.mean for row in cells])
    sizes = np.array([row.size for row in cells], dtype=float)
    fits = [_fit_histogram(means, sizes, k, seed) for seed in range(HISTOGRAM_STARTS)]
    return min(fits)[1]


def _fit_histogram(
    means: np.ndarray, sizes: np.ndarray, k: int, seed: int
) -> tuple[float, list[Centre]]:
    """Run weighted k-means++ on the histogram cells and return the sum of squared distances and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None, :] - centres) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    sampling_weights = sizes
    centre_indices = []
    for _ in range(k):
        centre_indices.append(
            rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = sizes * squared_distances(means[centre_indices]).min(axis=1)
    centres = means[centre_indices]
    for _ in range(MAX_PASSES):
        previous_centres = centres.copy()
        labels = squared_distances(centres).argmin(axis=1)
        for cluster in np.unique(labels):
            centres[cluster] = np.average(
                means[labels == cluster], axis=0, weights=sizes[labels == cluster]
            )
        if np.array_equal(previous_centres, centres):
            break
    return float(sizes @ squared_distances(centres).min(axis=1)), centres.tolist()


def _mean_point(features: Sequence[str]) -> Column:
    return F.array(*(F.round(F.avg(named(name)), STABLE_DIGITS) for name in features))


def _round_significant(value: float) -> float:
    return float(f"{value:.{STABLE_DIGITS}g}")
