"""Batched approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a beam of the best nodes seen so far. Each hop joins the top unexplored nodes to their
links, routes the query to the vector blocks containing those candidates, and merges any better ones into
the beam. Neither the graph nor the queries are broadcast, and the beams are materialized after every hop.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import ScratchSpace, materialize_result, let
from martwright.llm.neighbour_graph import NeighbourGraph, filter_valid_vectors
from martwright.llm.neighbour_lists import (
    ENTRIES_TYPE,
    NeighbourEntries,
    min_entry_score,
    unexplored_nodes,
    merge_top_entries,
    resize_vector,
)
from martwright.llm.texts import RaggedArray, run_starts
from martwright.operators.joins import key_join, lookup_join

BLOCK_BYTES = 1024 * 1024
# A query has converged once its top results are explored and at most this fraction of its beam is unexplored.
MAX_UNEXPLORED_FRACTION = 0.1

_REQUEST_SCHEMA = (
    "block long, query long, vector array<double>, floor double, nodes array<long>"
)
_NODES_PER_BATCH = 1 << 19


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    *,
    neighbours: int = 20,
    beam: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate top `neighbours` rows by inner product for each query, excluding the query's own id.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, which is exact and in double precision. Ties
    go to the smaller id. A wider `beam` improves recall. The default grows with the square root of the graph
    size, which unstructured vectors require; use `beam_for_recall` to check whether a narrower one is enough.

    Queries are validated the same way as indexed rows and deduplicated. The result is empty if there are
    no queries or no nodes.
    """
    beam = max(neighbours + 1, beam or _default_beam_width(graph, neighbours))
    with ScratchSpace() as scratch:
        queries = scratch.store(
            "queries", _assign_query_ids(queries, graph, id_column, vector_column)
        )
        blocks = scratch.store("blocks", _build_vector_blocks(graph))
        beams = queries.withColumn("entries", F.array().cast(ENTRIES_TYPE))
        candidates, frontier_size = _entry_points(graph, beams, beam), max(
            4, beam // 24
        )
        while True:
            scored = _score_requests(
                _build_score_requests(candidates, beam, _nodes_per_block(graph)),
                blocks,
                graph,
                beam,
            )
            scored = scored.groupBy("query").agg(
                F.flatten(F.collect_list("found")).alias("found")
            )
            entries = merge_top_entries(F.col("entries"), F.col("found"), beam)
            beams = scratch.store(
                "beams",
                key_join(beams, scored, "query")
                .withColumn("entries", entries)
                .drop("found"),
            )
            if beams.where(_needs_expansion(neighbours)).isEmpty():
                return materialize_result(
                    _ranked(
                        beams.select("id", F.inline(_top_entries(neighbours))),
                        graph,
                        neighbours,
                    )
                )
            # Expand few nodes while still approaching the query, then more in later hops to cover its neighbourhood.
            beams = beams.withColumn(
                "chosen",
                F.when(
                    _needs_expansion(neighbours), _top_unexplored_nodes(frontier_size)
                ),
            )
            candidates, frontier_size = _expand_neighbours(graph, beams), min(
                beam, 3 * frontier_size
            )
            beams = beams.withColumn(
                "entries", _mark_explored(F.col("entries"), F.col("chosen"))
            ).drop("chosen")


def exact_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    *,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Compute by brute force the exact result that `search_graph` approximates. Intended for a sample of queries."""
    queries = materialize_result(
        _assign_query_ids(queries, graph, id_column, vector_column)
    )
    nodes_per_block = _nodes_per_block(graph)
    block = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.lit(max(graph.size - 1, 0) // nodes_per_block)
        )
    ).alias("block")
    nodes = F.sequence(
        F.col("block") * nodes_per_block,
        F.least((F.col("block") + 1) * nodes_per_block, F.lit(graph.size)) - 1,
    )
    requests = queries.select(
        block, "query", "vector", F.lit(-np.inf).alias("floor")
    ).withColumn("nodes", nodes)
    scored = _score_requests(
        requests, _build_vector_blocks(graph), graph, nodes_per_block
    ).withColumnRenamed("found", "entries")
    scored = key_join(
        scored.select("query", F.inline(_top_entries(neighbours))),
        queries.select("query", "id"),
        "query",
    )
    return _ranked(scored, graph, neighbours)


def recall(found: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of true neighbours present in `found`, or None if `ground_truth` is empty."""
    joined = key_join(
        ground_truth,
        found.select("query_id", "vec_id", F.lit(1).alias("found")),
        ["query_id", "vec_id"],
    )
    return joined.agg(F.avg(F.coalesce("found", F.lit(0)))).first()[0]


def beam_for_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    *,
    target: float = 0.95,
    sample_queries: int = 200,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> int:
    """Double the beam width from its minimum and return the first width that reaches the `target` recall.

    Recall is measured against `exact_search` on at most `sample_queries` queries, sampled by hash. Doubling
    stops once the beam is as wide as the graph, since every node is then scored. If there are no true
    neighbours, the minimum width is returned.
    """
    _validate_recall_args(target, sample_queries)
    with ScratchSpace() as scratch:
        sample = scratch.store(
            "sample", _sample_queries(queries, sample_queries, id_column, vector_column)
        )
        ground_truth = scratch.store(
            "exact", exact_search(graph, sample, neighbours=neighbours)
        )
        return _widen_beam(
            neighbours + 1, graph, sample, ground_truth, target, neighbours
        )


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    *,
    target: float = 0.95,
    sample_queries: int = 200,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Run `search_graph`, and rerun it with a wider beam if recall is below `target`.

    Recall is measured on a sample, as in `beam_for_recall`. Only the sample is searched at each
    doubling of the default beam width, so the full query set is searched at most twice.
    """
    _validate_recall_args(target, sample_queries)
    search = partial(
        search_graph,
        neighbours=neighbours,
        id_column=id_column,
        vector_column=vector_column,
    )
    found = search(graph, queries)
    with ScratchSpace() as scratch:
        sample = scratch.store(
            "sample", _sample_queries(queries, sample_queries, id_column, vector_column)
        )
        ground_truth = scratch.store(
            "exact", exact_search(graph, sample, neighbours=neighbours)
        )
        if _meets_recall_target(found, ground_truth, target):
            return found
        beam = _widen_beam(
            2 * _default_beam_width(graph, neighbours),
            graph,
            sample,
            ground_truth,
            target,
            neighbours,
        )
    return search(graph, queries, beam=beam)


def _default_beam_width(graph: NeighbourGraph, neighbours: int) -> int:
    return max(4 * neighbours, math.ceil(1.25 * math.sqrt(graph.size)))


def _validate_recall_args(target: float, sample_queries: int) -> None:
    if not 0 < target <= 1 or sample_queries < 1:
        raise ValueError("target must be a positive share, and sample_queries positive")


def _sample_queries(
    queries: DataFrame, sample_size: int, id_column: str, vector_column: str
) -> DataFrame:
    valid_queries = filter_valid_vectors(queries, id_column, vector_column).distinct()
    return (
        valid_queries.orderBy(F.xxhash64("id", "vector"))
        .limit(sample_size)
        .toDF("vec_id", "embedding")
    )


def _meets_recall_target(
    found: DataFrame, ground_truth: DataFrame, target: float
) -> bool:
    measured_recall = recall(found, ground_truth)
    return measured_recall is None or measured_recall >= target


def _widen_beam(
    beam: int,
    graph: NeighbourGraph,
    sample: DataFrame,
    ground_truth: DataFrame,
    target: float,
    neighbours: int,
) -> int:
    """Double the beam width until the sample reaches the target recall or the beam covers every node."""
    while beam < graph.size:
        if _meets_recall_target(
            search_graph(graph, sample, neighbours=neighbours, beam=beam),
            ground_truth,
            target,
        ):
            break
        beam *= 2
    return beam


def _assign_query_ids(
    queries: DataFrame, graph: NeighbourGraph, id_column: str, vector_column: str
) -> DataFrame:
    valid_queries = filter_valid_vectors(queries, id_column, vector_column).where(
        F.lit(graph.size > 0)
    )
    valid_queries = valid_queries.withColumn(
        "vector", resize_vector(F.col("vector"), graph.dimensions)
    ).distinct()
    return valid_queries.withColumn("query", F.monotonically_increasing_id())


def _nodes_per_block(graph: NeighbourGraph) -> int:
    return max(1, BLOCK_BYTES // (8 * graph.dimensions))


def _build_vector_blocks(graph: NeighbourGraph) -> DataFrame:
    """Concatenate the vectors of consecutive nodes into one flat array per block."""
    vectors = F.flatten(
        F.sort_array(F.collect_list(F.struct("node", "vector")))["vector"]
    )
    return graph.nodes.groupBy(
        F.expr(f"node div {_nodes_per_block(graph)}").alias("block")
    ).agg(vectors.alias("vector"))


def _entry_points(graph: NeighbourGraph, beams: DataFrame, beam: int) -> DataFrame:
    """Seed each query with enough evenly spaced nodes to fill its beam, plus any node with an identical vector."""
    num_seeds = max(1, min(beam, graph.size))
    offset = F.pmod(F.xxhash64("vector"), max(1, graph.size // num_seeds))
    stride = max(1, graph.size // num_seeds)
    seed_nodes = F.sequence(
        offset, offset + (num_seeds - 1) * stride, F.lit(stride).cast("long")
    )
    joined = lookup_join(beams, graph.nodes.select("vector", "node"), "vector")
    return joined.withColumn(
        "nodes", F.array_compact(F.array_append(seed_nodes, F.col("node")))
    )


def _needs_expansion(neighbours: int) -> Column:
    entries = F.col("entries")
    has_unexplored_results = (
        F.size(unexplored_nodes(F.slice(entries, 1, neighbours + 1))) > 0
    )
    return has_unexplored_results | (
        F.size(unexplored_nodes(entries)) > MAX_UNEXPLORED_FRACTION * F.size(entries)
    )


def _top_unexplored_nodes(count: int) -> Column:
    return F.slice(unexplored_nodes(F.col("entries")), 1, count)


def _mark_explored(entries: Column, frontier: Column) -> Column:
    """Mark the `frontier` nodes as explored. They are the first unexplored entries, so the last one sets the cutoff."""

    def mark_explored_before(cutoff: Column) -> Column:
        return F.transform(
            entries,
            lambda entry, i: entry.withField("fresh", entry["fresh"] & (i >= cutoff)),
        )

    last_frontier_node = F.try_element_at(frontier, F.lit(-1))
    return let(
        F.coalesce(F.array_position(entries["node"], last_frontier_node), F.lit(0)),
        mark_explored_before,
    )


def _expand_neighbours(graph: NeighbourGraph, beams: DataFrame) -> DataFrame:
    frontier = beams.select("query", F.explode_outer("chosen").alias("node"))
    links = lookup_join(frontier, graph.nodes.select("node", "links"), "node", "inner")
    candidates = links.groupBy("query").agg(
        F.flatten(F.collect_list("links")).alias("nodes")
    )
    return key_join(candidates, beams, "query", "inner")


def _build_score_requests(
    candidates: DataFrame, beam: int, nodes_per_block: int
) -> DataFrame:
    """Build one request per query and block, listing the distinct candidate `nodes` to score in that block."""

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, node_lists in RaggedArray.of_lists(batch["nodes"]).slices(
                _NODES_PER_BATCH
            ):
                nodes = np.concatenate(
                    [np.sort(node_lists[row]) for row in range(len(node_lists))]
                )
                distinct_mask = run_starts(nodes, node_lists.owners)
                nodes = nodes[distinct_mask]
                row_indices = node_lists.owners[distinct_mask]
                starts = np.flatnonzero(
                    run_starts(nodes // nodes_per_block, row_indices)
                )
                requests = (
                    batch[row_slice]
                    .select(["query", "vector", "floor"])
                    .take(row_indices[starts])
                )
                requests = requests.add_column(
                    0, "block", pa.array(nodes[starts] // nodes_per_block)
                )
                yield requests.append_column(
                    "nodes",
                    RaggedArray(nodes, np.append(starts, len(nodes))).to_arrow(),
                )

    min_score = min_entry_score(F.col("entries"), beam).alias("floor")
    return candidates.select("query", "vector", min_score, "nodes").mapInArrow(
        split_by_block, _REQUEST_SCHEMA
    )


def _score_requests(
    requests: DataFrame, blocks: DataFrame, graph: NeighbourGraph, top_k: int
) -> DataFrame:
    """Return each request's `top_k` nodes that score at least its `floor`.

    Each block is sorted ahead of its requests, so they can be scored in a single streaming pass.
    """
    dimensions = graph.dimensions
    nodes_per_block = _nodes_per_block(graph)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for row_slice, node_lists in RaggedArray.of_lists(batch["nodes"]).slices(
                _NODES_PER_BATCH
            ):
                chunk, scores = batch[row_slice], [np.zeros(0)]
                vectors = RaggedArray.of_lists(chunk["vector"])
                for row, is_block in enumerate(chunk["query"].is_null().to_pylist()):
                    if is_block:
                        block = vectors[row].reshape(-1, dimensions).copy()
                    else:
                        scores.append(
                            np.einsum(
                                "ij,j->i",
                                block.take(node_lists[row] % nodes_per_block, axis=0),
                                vectors[row],
                            )
                        )
                entries = NeighbourEntries(
                    node_lists.values,
                    np.concatenate(scores),
                    np.ones(len(node_lists.values), bool),
                )
                meets_min_score = (
                    entries.score
                    >= chunk["floor"].to_numpy(zero_copy_only=False)[node_lists.owners]
                )
                request_indices, group_ids = np.unique(
                    node_lists.owners[meets_min_score], return_inverse=True
                )
                top_entries = entries.at(meets_min_score).best_lists(
                    group_ids, len(request_indices), top_k
                )
                yield pa.record_batch(
                    {
                        "query": chunk["query"].take(request_indices),
                        "found": top_entries,
                    }
                )

    requests_and_blocks = requests.unionByName(
        blocks, allowMissingColumns=True
    ).repartition("block")
    sorted_by_block = requests_and_blocks.sortWithinPartitions(
        "block", F.col("query").asc_nulls_first()
    )
    return sorted_by_block.mapInArrow(score, f"query long, found {ENTRIES_TYPE}")


def _top_entries(neighbours: int) -> Column:
    """Return the top `neighbours` + 1 entries, including ties. The extra entry allows for a self-match."""
    entries = F.col("entries")
    return let(
        min_entry_score(entries, neighbours + 1),
        lambda min_score: F.filter(entries, lambda entry: entry["score"] >= min_score),
    )


def _ranked(found: DataFrame, graph: NeighbourGraph, neighbours: int) -> DataFrame:
    """Expand nodes to their member rows and rank them per query. Only a node's smallest ids can win the tie-break."""
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    members = graph.members.withColumn("seniority", member_rank).where(
        F.col("seniority") <= neighbours + 1
    )
    candidates = lookup_join(
        found, members.select("node", F.col("id").alias("vec_id")), "node", "inner"
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.where("vec_id != id").select(
        F.col("id").alias("query_id"), rank.alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= neighbours)
