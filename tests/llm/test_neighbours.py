import numpy as np
import pytest

from cohortlab.llm import neighbours
from cohortlab.llm.neighbours import NeighbourIndex, default_beam_width
from cohortlab.llm.nn_descent import SLOT_BITS
from cohortlab.llm.packing import unpacked
from cohortlab.sources.tables import create_local_dataframe
from tests.made_up import INF, NAN
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows, element_type: str = "double"):
    df = create_local_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return df.selectExpr("*", "0 AS node", "0 AS vector", "0 AS rank")


def test_graph_and_search_have_high_recall_against_exact_knn(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BEAM_NODES_PER_BATCH", 200)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 8))
    query_points = rng.normal(size=(40, 8))
    index = NeighbourIndex.build(
        make_embeddings_df(spark, enumerate(points.tolist())),
        degree=16,
        components_per_shard=12_000,
    )

    shards = index.graph.collect()
    vectors = [np.frombuffer(shard.vectors).reshape(-1, 8) for shard in shards]
    node_ids = np.concatenate(
        [
            shard.shard << SLOT_BITS | np.arange(len(shard_vectors))
            for shard, shard_vectors in zip(shards, vectors)
        ]
    )
    vectors, adjacency = np.vstack(vectors), np.hstack(
        [unpacked(shard.links) for shard in shards]
    ).reshape(1500, -1)
    exact_neighbours = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort(
        axis=1
    )[:, 1:11]
    assert len(shards) == 4 and index.converged
    assert (node_ids[exact_neighbours][:, :, None] == adjacency[:, None]).any(
        axis=2
    ).mean() > 0.95

    results = index.search(
        make_embeddings_df(spark, enumerate(query_points.tolist(), 5000)), beam_width=30
    ).toPandas()
    distances = np.linalg.norm(query_points[:, None] - points, axis=2)
    assert len(results) == 400
    np.testing.assert_allclose(
        results.distance, distances[results.query_id - 5000, results.vec_id], 1e-12
    )
    assert (
        results.vec_id
        == distances.argsort(axis=1)[results.query_id - 5000, results["rank"] - 1]
    ).mean() > 0.95


def test_handles_duplicates_ties_and_invalid_rows(spark):
    duplicate_rows = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (3, [1.0, 3.0]),
        (2, [1.0, 1.0]),
        (500, [1.0, 4.0]),
        (7, [1e30, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [-INF, 2.0]]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *duplicate_rows,
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 2.0]),
        ],
        "float",
    )
    results_df = NeighbourIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id IN (1, 101, 300) OR vec_id BETWEEN 10 AND 20"), k=3
    )
    expected = [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 100, 2.0)]
    expected += [
        (101, rank, vec_id, 0.0) for rank, vec_id in enumerate([100, 102, 103], 1)
    ]
    expected += [
        (300, rank, vec_id, 0.0) for rank, vec_id in enumerate([100, 101, 102], 1)
    ]
    assert_same_rows(results_df, expected)


def test_handles_index_with_fewer_than_k_rows(spark):
    duplicates_df = make_embeddings_df(spark, [(1, [3.0]), (2, [3.0])])
    assert_same_rows(
        NeighbourIndex.build(duplicates_df).search(duplicates_df),
        [(1, 1, 2, 0.0), (2, 1, 1, 0.0)],
    )
    assert (
        NeighbourIndex.build(make_embeddings_df(spark, []))
        .search(duplicates_df)
        .isEmpty()
    )


def test_searches_only_same_dimension_vectors_and_logs_non_convergence(spark, caplog):
    rng = np.random.default_rng(1)
    points = [rng.normal(size=(2, 5)[i % 2]) for i in range(120)] + [np.ones(3)]
    embeddings_df = make_embeddings_df(
        spark, enumerate(point.tolist() for point in points)
    )
    index = NeighbourIndex.build(
        embeddings_df, degree=8, max_iterations=1, components_per_shard=400
    )
    assert not index.converged and "still changed after 1 iterations" in caplog.text

    expected = []
    for query_id in range(120):
        candidates = sorted(
            (np.linalg.norm(points[query_id] - points[vec_id]), vec_id)
            for vec_id in range(query_id % 2, 120, 2)
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[1:4], 1)
        ]
    assert_same_rows(
        index.search(
            embeddings_df.union(make_embeddings_df(spark, [(500, [1.0] * 4)])), k=3
        ),
        expected,
    )


def test_default_beam_width_scales_with_sqrt_of_index_size():
    assert default_beam_width(10**10) == pytest.approx(
        10 * default_beam_width(10**8), rel=1e-3
    )
