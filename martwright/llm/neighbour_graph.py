"""Build an inner-product nearest neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Every node starts with random neighbours. Each iteration uses joins to group a node's forward and reverse
neighbours. Group members are neighbours of neighbours, so each gets its best matches in the group as candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.frames import ScratchSpace, materialize_result
from martwright.llm.neighbour_lists import (
    ENTRIES_TYPE,
    NeighbourEntries,
    min_entry_score,
    unexplored_nodes,
    merge_top_entries,
    resize_vector,
    is_valid_vector,
)
from martwright.llm.texts import RaggedArray, binary_column, concat_ranges
from martwright.operators.joins import key_join, lookup_join
from martwright.session import create_small_dataframe

# Maximum number of candidates a node receives from a single group.
CANDIDATES_PER_MEMBER = 4
# Number of random links per node, which let a search escape an isolated cluster.
LONG_RANGE_LINKS = 4
_MEMBERS_PER_BATCH = 4096


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour graph index.

    `nodes` has the columns `node` (0 to `size` - 1), `vector` and `links`. `members` maps each `id` to its `node`.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    dimensions: int


def build_neighbour_graph(
    vectors: DataFrame,
    *,
    degree: int = 32,
    settled_share: float = 0.25,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourGraph:
    """Build a graph index over the vectors and materialize its tables in the shared folder.

    Stops once an iteration replaces less than a fraction `settled_share` of all neighbour entries.
    Each node is linked to its top `degree` neighbours and its top `degree` reverse neighbours.
    Identical vectors share a node, and repeated rows are deduplicated. Shorter vectors are zero-padded.
    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite component.
    """
    if degree < 1 or settled_share <= 0:
        raise ValueError("degree and settled_share must be positive")
    valid_rows = filter_valid_vectors(vectors, id_column, vector_column)
    num_rows, dimensions = valid_rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    valid_rows = valid_rows.withColumn(
        "vector", resize_vector(F.col("vector"), dimensions)
    )
    with ScratchSpace() as scratch:
        nodes, num_nodes = _assign_node_ids(
            valid_rows.select("vector").distinct(), math.isqrt(num_rows) + 1, scratch
        )
        adjacency = nodes.select(
            "node", "code", "scale", _random_entries(degree, num_nodes).alias("entries")
        )
        num_updates = num_nodes * degree
        while num_nodes > 1 and num_updates >= settled_share * num_nodes * degree:
            adjacency = scratch.store(
                "lists", _nn_descent_step(adjacency, degree, salt=num_updates)
            )
            num_updates = adjacency.agg(
                F.sum(F.size(unexplored_nodes(F.col("entries"))))
            ).first()[0]
        linked_nodes = materialize_result(
            key_join(
                nodes.select("node", "vector"),
                _build_links(adjacency, degree, num_nodes),
                "node",
                "inner",
            )
        )
    members = (
        lookup_join(valid_rows, linked_nodes.drop("links"), "vector", "inner")
        .select("id", "node")
        .distinct()
    )
    return NeighbourGraph(
        linked_nodes, materialize_result(members), num_nodes, dimensions
    )


def filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        named(id_column).alias("id"), named(vector_column).alias("vector")
    )
    return df.where(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def _assign_node_ids(
    vectors: DataFrame, num_buckets: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Assign consecutive node ids that depend only on the vectors. Only bucket counts are collected to the driver."""
    vectors = scratch.store(
        "nodes", vectors.withColumn("lot", F.pmod(F.xxhash64("vector"), num_buckets))
    )
    bucket_counts = dict(sorted(vectors.groupBy("lot").count().collect()))
    bucket_offsets = list(
        zip(bucket_counts, accumulate(bucket_counts.values(), initial=0))
    )
    with_offsets = key_join(
        vectors,
        create_small_dataframe(
            vectors.sparkSession, bucket_offsets, "lot long, first long"
        ),
        "lot",
        "inner",
    )
    node_id = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("lot").orderBy("vector"))
        - 1
    )
    nodes = with_offsets.select(node_id.alias("node"), "vector").withColumn(
        "coded", _quantize(F.col("vector"))
    )
    return scratch.store("nodes", nodes.select("node", "vector", "coded.*")), sum(
        bucket_counts.values()
    )


def _quantize(vector: Column) -> Column:
    """Quantize to int8 with a per-vector `scale`. This is precise enough to pick neighbours and reduces shuffle size."""

    @F.arrow_udf("code binary, scale double")
    def quantize_batch(column: pa.Array) -> pa.Array:
        components = RaggedArray.of_lists(column)
        max_abs = np.maximum.reduceat(np.abs(components.values), components.bounds[:-1])
        codes = np.rint(components.values / max_abs[components.owners] * 127).astype(
            np.int8
        )
        fields = [binary_column(RaggedArray(codes, components.bounds)), max_abs / 127]
        return pa.StructArray.from_arrays(fields, ["code", "scale"])

    return quantize_batch(vector)


def _random_other_nodes(num_samples: int, num_nodes: int) -> Column:
    """Sample pseudo-random node ids, excluding `node` unless it is the only one."""
    node = F.col("node")
    seeds = F.sequence(F.lit(1), F.lit(num_samples))
    offsets = F.array_distinct(
        F.transform(
            seeds,
            lambda seed: 1 + F.pmod(F.xxhash64(node, seed), max(num_nodes - 1, 1)),
        )
    )
    return F.transform(offsets, lambda offset: (node + offset) % max(num_nodes, 1))


def _random_entries(degree: int, num_nodes: int) -> Column:
    return F.transform(
        _random_other_nodes(degree, num_nodes),
        lambda node: F.struct(node, F.lit(-np.inf), F.lit(True)),
    ).cast(ENTRIES_TYPE)


def _nn_descent_step(adjacency: DataFrame, degree: int, salt: int) -> DataFrame:
    """Run one NN-descent iteration and return the updated neighbour lists.

    Each iteration takes a different sample of a hub's reverse neighbours, before the shuffle.
    """
    node_columns = [
        "node",
        "code",
        "scale",
        min_entry_score(F.col("entries"), degree).alias("floor"),
    ]
    edges = adjacency.select(*node_columns, F.explode("entries").alias("entry"))
    forward_edges = edges.select(
        F.col("node").alias("pivot"),
        "entry.node",
        "entry.fresh",
        F.lit(-1).alias("turn"),
    )
    sample_key = F.pmod(F.xxhash64("node", "entry.node", F.lit(salt)), 1 << 62).alias(
        "turn"
    )
    reverse_edges = edges.select(
        F.col("entry.node").alias("pivot"),
        "node",
        "entry.fresh",
        sample_key,
        "code",
        "scale",
        "floor",
    )
    members = lookup_join(
        forward_edges, adjacency.select(node_columns), "node", "inner"
    ).unionByName(reverse_edges)
    members = _top_n_per_key(
        members, "pivot", [F.col("turn"), F.col("node")], 2 * degree
    )
    member = F.struct("node", "fresh", "scale", "floor", "code")
    groups = members.groupBy("pivot").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )

    candidates = groups.mapInArrow(
        _generate_candidates, f"node long, offered {ENTRIES_TYPE}"
    )
    candidates = _top_n_per_key(
        candidates, "node", [F.col("offered")[0]["score"].desc()], 8 * degree
    )
    candidates = candidates.groupBy("node").agg(
        F.flatten(F.collect_list("offered")).alias("offered")
    )
    explored_entries = F.transform(
        "entries", lambda entry: entry.withField("fresh", F.lit(False))
    )
    entries = merge_top_entries(explored_entries, F.col("offered"), degree).alias(
        "entries"
    )
    return key_join(adjacency, candidates, "node").select(
        "node", "code", "scale", entries
    )


def _top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n).drop("place")


def _generate_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = RaggedArray.of_lengths(
            batch["members"].flatten(), batch["members"].value_lengths().to_numpy()
        )
        scored_pairs = [
            pairs
            for _, chunk in groups.slices(_MEMBERS_PER_BATCH)
            for pairs in _top_pairs_per_group(chunk)
        ]
        nodes, candidates, scores = map(np.concatenate, zip(*scored_pairs))
        nodes, list_ids = np.unique(nodes, return_inverse=True)
        entries = NeighbourEntries(candidates, scores, np.ones(len(candidates), bool))
        candidate_lists = entries.best_lists(list_ids, len(nodes), groups.lengths.max())
        yield pa.record_batch({"node": nodes, "offered": candidate_lists})


def _top_pairs_per_group(
    groups: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score each group with one small matrix product and yield the top pairs as (nodes, candidates, scores).

    Pairs in which neither node is fresh are skipped because they have already been compared.
    """
    *scalar_columns, codes = groups.values.flatten()
    max_group_size = groups.lengths.max()
    # Pad smaller groups with their first member.
    padded_idx = np.repeat(groups.bounds[:-1, None], max_group_size, axis=1)
    member_mask = np.arange(max_group_size) < groups.lengths[:, None]
    padded_idx[member_mask] = concat_ranges(groups.bounds[:-1], groups.lengths)
    nodes, is_fresh, scales, min_scores = (
        column.to_numpy(zero_copy_only=False)[padded_idx] for column in scalar_columns
    )
    member_mask[:, :-1] &= (nodes[:, :-1] != nodes[:, 1:]) | ~member_mask[:, 1:]
    codes = (
        RaggedArray.of_texts(codes)
        .values.view(np.int8)
        .reshape(len(codes), -1)[padded_idx]
        .astype(np.float32)
    )

    pair_mask = (
        (is_fresh[:, :, None] | is_fresh[:, None])
        & member_mask[:, None]
        & ~np.eye(max_group_size, dtype=bool)
    )
    scores = np.where(
        pair_mask, (codes @ codes.swapaxes(1, 2).copy()) * scales[:, None], -np.inf
    )
    group_idx, member_idx = np.nonzero(member_mask)
    scores = scores[member_mask]
    for rank in range(CANDIDATES_PER_MEMBER):
        candidate_idx = scores.argmax(axis=1)
        row_idx = np.arange(len(scores))
        best_scores = scores[row_idx, candidate_idx] * scales[group_idx, member_idx]
        thresholds = min_scores[group_idx, member_idx]
        scores[row_idx, candidate_idx] = -np.inf
        # A list that is still random would accept any candidate; the top few from each group are enough to fill it.
        accepted = (best_scores > thresholds) & (
            (rank < CANDIDATES_PER_MEMBER // 2) | np.isfinite(thresholds)
        )
        group_idx = group_idx[accepted]
        member_idx = member_idx[accepted]
        scores = scores[accepted]
        yield nodes[group_idx, member_idx], nodes[
            group_idx, candidate_idx[accepted]
        ], best_scores[accepted]


def _build_links(adjacency: DataFrame, degree: int, num_nodes: int) -> DataFrame:
    edges = adjacency.select("node", F.explode("entries").alias("entry"))
    forward_edges = edges.select(
        "node", F.col("entry.node").alias("link"), F.lit(np.inf).alias("score")
    )
    reverse_edges = edges.select(
        "entry.node", F.col("node").alias("link"), "entry.score"
    )
    links = _top_n_per_key(
        forward_edges.union(reverse_edges),
        "node",
        [F.desc("score"), F.col("link")],
        2 * degree,
    )
    links_by_node = links.groupBy("node").agg(F.collect_set("link").alias("links"))
    return links_by_node.withColumn(
        "links",
        F.sort_array(
            F.array_union("links", _random_other_nodes(LONG_RANGE_LINKS, num_nodes))
        ),
    )
