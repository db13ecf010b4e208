import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarescreen.operators.boxtree import NearestNeighbourSearch
from rarescreen.operators.neighbours import APPROXIMATE_SLACK, NeighbourIndex
from rarescreen.queries import rebalancing
from tests.support import (
    brute_force_neighbours,
    to_pandas,
    load_valid_vectors,
    make_vector_df,
)

POINT_GENERATORS = {
    "cloud": lambda rng, n: rng.normal(size=(n, 4)),
    "lattice": lambda rng, n: rng.integers(0, 3, (n, 4)) / 10,
    "mostly_copies": lambda rng, n: rng.normal(size=(n, 4))
    * (rng.random((n, 1)) < 0.4),
    "far_from_zero": lambda rng, n: 1e9 + rng.normal(size=(n, 4)) * [1e-3, 1, 1e3, 0],
    "outliers": lambda rng, n: rng.standard_cauchy((n, 4)) ** 3,
}


def search(spark, points, ids, k, cell_values, slack=0.0):
    vectors_df = make_vector_df(spark, points, ids % 2, ids)
    index = NeighbourIndex(
        vectors_df, k, ["fraud_bool", "features"], cell_values=cell_values
    )
    results = index.search(vectors_df, slack).collect()
    points_by_id = dict(zip(ids, points.tolist()))
    for neighbour in (neighbour for row in results for neighbour in row.neighbours):
        assert neighbour.features == points_by_id[neighbour.transaction_id]
        assert neighbour.fraud_bool == neighbour.transaction_id % 2
    assert len(results) == len(ids)
    return {
        row.transaction_id: [tuple(n)[:2] for n in row.neighbours] for row in results
    }


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(sorted(POINT_GENERATORS)),
    st.integers(1, 2000),
    st.integers(1, 6),
    st.integers(0, 99),
)
def test_local_search_matches_brute_force(shape, size, k, seed):
    points = POINT_GENERATORS[shape](np.random.default_rng(seed), size)
    ids = np.arange(size)
    knn = NearestNeighbourSearch(
        points[::7], ids[::7], np.full(len(ids[::7]), np.inf), k
    )
    knn.run(points, ids, slack=0.0)
    expected = brute_force_neighbours(points[::7], ids[::7], points, ids, k)
    for query_id, distances, positions in zip(ids[::7], knn.distances, knn.positions):
        assert [pair for pair in zip(distances, positions) if pair[1] >= 0] == expected[
            query_id
        ]


@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_search_across_cells_matches_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    points = POINT_GENERATORS[shape](rng, 900)
    ids = rng.permutation(900) * 3 - 1000
    expected = brute_force_neighbours(points, ids, points, ids, 5)
    assert search(spark, points, ids, 5, cell_values=4 * 100) == expected


@pytest.mark.parametrize("shape", ["cloud", "outliers"])
def test_oversized_cells_are_split_and_distant_subpartitions_pruned(
    spark, monkeypatch, shape
):
    monkeypatch.setattr("rarescreen.operators.neighbours._SAMPLE_VALUES", 4 * 200)
    monkeypatch.setattr("rarescreen.operators.neighbours._MOST_TREE_BYTES", 400)
    points = POINT_GENERATORS[shape](np.random.default_rng(2), 1500)
    ids = np.arange(1500)
    index = NeighbourIndex(
        make_vector_df(spark, points, ids % 2), 3, cell_values=4 * 70
    )
    subpartitions = to_pandas(index._base.groupBy("_cell", "_part").count())
    assert (
        max(index._overfull.values()) > 5 * 70
        and subpartitions["count"].max() <= 2 * 70
    )
    query_df = index._base.drop("_part").selectExpr("*", "0.1D as _radius")
    assert (
        index._in_parts(query_df).count()
        < 2 * len(ids)
        < len(subpartitions) * len(ids) / 10
    )
    expected = brute_force_neighbours(points, ids, points, ids, 3)
    assert search(spark, points, ids, 3, cell_values=4 * 70) == expected


@pytest.mark.parametrize("size, cell_values", [(0, 400), (1, 400), (4, 400), (4, 4)])
def test_index_smaller_than_k_returns_all_available_neighbours(
    spark, size, cell_values
):
    points = POINT_GENERATORS["cloud"](np.random.default_rng(3), size)
    ids = np.arange(size)
    expected = brute_force_neighbours(points, ids, points, ids, 5)
    assert search(spark, points, ids, 5, cell_values) == expected


def test_slack_bounds_relative_distance_error(spark):
    points = POINT_GENERATORS["cloud"](np.random.default_rng(4), 3000)
    ids = np.arange(3000)
    actual = search(spark, points, ids, 5, cell_values=4 * 800, slack=APPROXIMATE_SLACK)
    for query_id, expected in brute_force_neighbours(
        points, ids, points, ids, 5
    ).items():
        for (distance, _), (true_distance, _) in zip(
            actual[query_id], expected, strict=True
        ):
            assert true_distance <= distance <= true_distance * (1 + APPROXIMATE_SLACK)


def test_approximate_neighbours_have_high_recall(spark, medium_tables):
    ids, labels, points = load_valid_vectors(medium_tables)
    exact = brute_force_neighbours(points, ids, points, ids, 5)
    pairs = to_pandas(rebalancing.nearest_neighbours_approx(spark, medium_tables))
    query_idx = ids.searchsorted(pairs.transaction_id)
    neighbour_idx = ids.searchsorted(pairs.neighbour_id)
    assert (
        len(set(zip(query_idx, neighbour_idx))) == len(pairs) == 5 * len(ids)
        and (query_idx != neighbour_idx).all()
    )
    assert np.allclose(
        pairs.distance,
        np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=1),
    )
    is_true_neighbour = pairs.distance <= [
        exact[query_id][-1][0] for query_id in pairs.transaction_id
    ]
    assert (
        is_true_neighbour.mean() >= 0.95
        and is_true_neighbour[labels[query_idx] == 1].mean() >= 0.95
    )
