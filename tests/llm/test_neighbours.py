"""Tests for neighbour graph construction and search, checked against brute-force search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import graph_search, jobs
from martwright.llm.graph_search import (
    beam_for_recall,
    recall,
    exact_search,
    search_graph,
)
from martwright.llm.neighbour_graph import build_neighbour_graph
from tests.comparing import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    """Return the exact top-k (query_id, rank, vec_id, score) rows, given a mapping from IDs to vectors."""
    rows = []
    for query_id in query_ids:
        scores = [
            (-float(np.dot(vector, vectors[query_id])), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


def test_nn_descent_and_narrow_beam_search_have_high_recall(frame, monkeypatch):
    monkeypatch.setattr(graph_search, "BLOCK_BYTES", 50_000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3100, 16)) + rng.normal(size=(10, 16)).repeat(310, axis=0)
    points = rng.permutation(
        points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(np.float32)
    rows = list(enumerate(points.tolist()))
    graph = build_neighbour_graph(frame(VECTORS_SCHEMA, *rows[:3000]), degree=12)

    nodes = graph.nodes.orderBy("node").collect()
    vectors = np.array([node.vector for node in nodes])
    true_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert [node.node for node in nodes] == list(range(3000))
    assert (
        np.mean(
            [
                np.isin(neighbour_ids, node.links).mean()
                for node, neighbour_ids in zip(nodes, true_neighbours)
            ]
        )
        > 0.9
    )

    queries = frame(VECTORS_SCHEMA, *rows[3000:])
    exact_df = exact_search(graph, queries, neighbours=10)
    expected_ids = np.argsort(-points[3000:].astype(float) @ points[:3000].T, axis=1)[
        :, :10
    ]
    assert [
        row[2] for row in collect_sorted_rows(exact_df)
    ] == expected_ids.ravel().tolist()
    assert recall(search_graph(graph, queries, neighbours=10, beam=24), exact_df) > 0.95


def test_search_handles_skewed_norms_and_duplicate_vectors(frame, as_if_large):
    rng = np.random.default_rng(1)
    points = (
        (rng.normal(size=(1200, 8)) * rng.lognormal(0, 1.5, (1200, 1)))
        .astype(np.float32)
        .astype(float)
    )
    points[::3] = points[np.linalg.norm(points, axis=1).argmax()]
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(points.tolist()))
    actual = collect_sorted_rows(
        search_graph(
            build_neighbour_graph(vectors_df), vectors_df.where("vec_id % 20 = 0")
        )
    )
    exact_rows = brute_force_neighbours(dict(enumerate(points)), range(0, 1200, 20), 20)
    expected = {(query_id, vec_id): score for query_id, _, vec_id, score in exact_rows}
    matches = [
        score == pytest.approx(expected.get((query_id, vec_id)), rel=1e-12)
        for query_id, _, vec_id, score in actual
    ]
    assert len(actual) == len(expected) and np.mean(matches) > 0.95


def test_beam_widens_until_sparse_graph_reaches_target_recall(frame):
    points = (
        np.random.default_rng(2).normal(size=(40, 32)).astype(np.float32).astype(float)
    )
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(points.tolist()))
    graph = build_neighbour_graph(vectors_df, degree=1, settled_share=1.0)
    beam_width = beam_for_recall(graph, vectors_df, target=1.0, neighbours=10)
    actual = collect_sorted_rows(
        search_graph(graph, vectors_df, neighbours=10, beam=beam_width)
    )
    assert beam_width in (22, 44)
    assert [row[:3] for row in actual] == [
        row[:3]
        for row in brute_force_neighbours(dict(enumerate(points)), range(40), 10)
    ]
    assert beam_for_recall(graph, frame(VECTORS_SCHEMA, (1, None)), neighbours=10) == 11


def test_job_widens_beam_for_low_recall_graph(spark, frame, tmp_path, monkeypatch):
    points = (
        np.random.default_rng(3).normal(size=(300, 32)).astype(np.float32).astype(float)
    )
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(points.tolist()))
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    graph = build_neighbour_graph(vectors_df, degree=1, settled_share=2.0)
    sparse_graph = replace(
        graph, nodes=graph.nodes.withColumn("links", F.slice("links", 1, 1))
    )
    monkeypatch.setattr(jobs, "build_neighbour_graph", lambda _: sparse_graph)
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            dict(enumerate(points)), range(0, 300, 20), 20
        )
    }

    def compute_recall(result):
        return len(
            exact_pairs & set(collect_sorted_rows(result.select("query_id", "vec_id")))
        ) / len(exact_pairs)

    assert (
        compute_recall(search_graph(sparse_graph, vectors_df.where("vec_id % 20 = 0")))
        < 0.9
    )
    assert compute_recall(jobs.nearest_embeddings(spark, str(tmp_path))) >= 0.95


def test_search_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(frame):
    valid_vectors = {
        9: [1, 0],
        2: [1, 0],
        5: [1, 3],
        4: [1, -3],
        7: [-2, 0],
        8: [2.0**127, 2.0**127],
        3: [2, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, float("-inf")],
    ]
    rows = [
        *(valid_vectors | {3: [2]}).items(),
        (9, [1, 0]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, start=20),
    ]
    rows = [
        (vec_id, vector and [None if x is None else float(x) for x in vector], 0, 0)
        for vec_id, vector in rows
    ]
    vectors_df = frame(f"{VECTORS_SCHEMA}, node int, score int", *rows)
    assert collect_sorted_rows(
        search_graph(build_neighbour_graph(vectors_df), vectors_df)
    ) == brute_force_neighbours(valid_vectors, sorted(valid_vectors), 20)


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(0, [1.0]), (1, [1.0])], [(0, 1, 1, 1.0), (1, 1, 0, 1.0)])],
)
def test_search_handles_empty_and_single_node_graphs(frame, rows, expected):
    vectors_df = frame(VECTORS_SCHEMA, *rows)
    assert (
        collect_sorted_rows(search_graph(build_neighbour_graph(vectors_df), vectors_df))
        == expected
    )
