"""Tests for the memory overhead of a neighbour search task beyond its input rows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from rarescreen.functions.vectors import to_list_array
from rarescreen.operators.boxtree import KDTree
from rarescreen.operators.neighbours import _build_matrix


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_bounding_box_search_does_not_copy_all_points():
    points = np.random.default_rng(0).random((100_000, 20))
    tree, _ = KDTree.grow(points[:400], 100)
    tree.open_boxes()
    rows_by_leaf, peak_bytes = measure_peak_memory(
        lambda: dict(tree.reach(points, np.zeros(len(points)), 0.0))
    )
    leaf_ids = tree.locate(points)
    assert rows_by_leaf.keys() == set(leaf_ids) and peak_bytes < points.nbytes / 2
    assert all(
        np.array_equal(rows, np.flatnonzero(leaf_ids == leaf))
        for leaf, rows in rows_by_leaf.items()
    )


def test_build_matrix_reorders_rows_with_single_copy():
    rng = np.random.default_rng(0)
    points = rng.random((30_000, 59))
    positions = rng.permutation(30_000)
    chunks = [
        to_list_array(batch.ravel(), np.full(len(batch), 59))
        for batch in np.split(points, 3)
    ]
    matrix, peak_bytes = measure_peak_memory(
        lambda: _build_matrix(pa.chunked_array(chunks), positions, 59)
    )
    assert (
        np.array_equal(matrix[positions], points) and peak_bytes < 1.2 * points.nbytes
    )
