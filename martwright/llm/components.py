"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import ScratchSpace
from martwright.operators.joins import lookup_join


def component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    Component roots have no output row of their own. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which takes a logarithmic number of iterations even on a chain.
    """
    edges = scratch.store("component edges", edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        min_neighbours = scratch.store("lowest neighbours", _min_neighbours(edges))
        edges = scratch.store("component edges", _large_star(edges, min_neighbours))
        edges = scratch.store("component edges", _small_star(edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), "node", "inner")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(1).alias("downward")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("downward").alias("downward"), F.count("*").alias("degree")
    )
    return degrees.where("downward > 0 AND degree > 1").count() == 0
