"""Fitted tree ensembles: tree representation and scoring."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.vectors import as_array, to_matrix
from rarescreen.layout import FEATURES
from rarescreen.sources.model_store import PlainModel

# The split decisions of a tree's top levels fit into one byte per row.
_TOP_LEVELS = 3


class Tree(NamedTuple):
    """A binary tree stored as parallel node arrays, root first.

    A row goes to node ``left``, or to ``left + 1`` if feature ``slot`` exceeds threshold ``cut``.
    A leaf has an infinite threshold and is its own left child, so extra traversal steps are no-ops.
    """

    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def root(cls) -> Tree:
        return cls(
            np.zeros(1, int), np.full(1, np.inf), np.zeros(1, int), np.zeros(1), 0
        )

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def route(self, columns: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the node at ``depth`` for all or selected ``rows`` of a (features, rows) array."""
        return self.look_up(np.arange(len(self.left)), columns, rows)

    def look_up(
        self,
        node_values: np.ndarray,
        columns: np.ndarray,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the ``node_values`` entry for the node that ``route`` assigns to each row."""
        num_rows = columns.shape[1]
        top_levels = min(self.depth, _TOP_LEVELS)
        is_binned = columns.dtype == np.uint8
        thresholds = (
            np.minimum(self.cut, 255).astype(np.uint8) if is_binned else self.cut
        )
        top_children = tuple(self.left[: 2**top_levels - 1].tolist())
        branch_bits = np.zeros(num_rows, np.uint8)
        for node in reversed(range(len(top_children))):
            branch_bits += branch_bits
            branch_bits += (columns[self.slot[node]] > thresholds[node]).view(np.uint8)
        path_lookup = _build_path_lookup(top_children, top_levels)
        branch_bits = branch_bits if rows is None else branch_bits.take(rows)
        if self.depth == top_levels:
            return node_values.take(path_lookup).take(branch_bits)
        nodes = path_lookup.take(branch_bits)
        rows = np.arange(num_rows) if rows is None else rows
        flat_values = columns.ravel()
        offsets = self.slot * num_rows
        for _ in range(self.depth - top_levels):
            nodes = self.left.take(nodes) + (
                flat_values.take(offsets.take(nodes) + rows) > thresholds.take(nodes)
            )
        return node_values.take(nodes)

    def split(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> Tree:
        """Return a tree one level deeper, with two new leaves appended for each of ``nodes``."""
        children = len(self.left) + np.arange(2 * len(nodes))
        all_features = np.append(self.slot, np.zeros_like(children))
        all_thresholds = np.append(self.cut, np.full(len(children), np.inf))
        left = np.append(self.left, children)
        all_features[nodes], all_thresholds[nodes], left[nodes] = (
            features,
            thresholds,
            children[::2],
        )
        return Tree(
            all_features, all_thresholds, left, np.zeros(len(left)), self.depth + 1
        )


@cache
def _build_path_lookup(left: tuple[int, ...], steps: int) -> np.ndarray:
    """Map each branch bitmask to the node it reaches; bit i set means go right at node i."""
    branch_bits = np.arange(2 ** len(left))
    nodes = np.zeros(2 ** len(left), int)
    for _ in range(steps):
        nodes = np.take(left, nodes) + (branch_bits >> nodes & 1)
    return nodes


def add_leaf_values(
    margins: np.ndarray,
    trees: Iterable[Tree],
    columns: np.ndarray,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Return margins plus leaf values for all or selected ``rows`` of a (features, rows) matrix."""
    for tree in trees:
        margins = margins + tree.look_up(tree.value, columns, rows)
    return margins


def to_columns(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a (features, rows) matrix."""
    return np.ascontiguousarray(to_matrix(vectors, width).T)


class EnsembleModel(PlainModel):
    """Trees whose leaf values sum to a margin; ``transform`` adds the fraud ``prediction``.

    Feature vectors may be arrays or ML vectors. The job fails if a vector's length differs from
    the length the model was trained on.
    """

    @classmethod
    def from_trees(
        cls,
        trees: Iterable[Tree],
        base: float,
        width: int,
        settings: dict,
        **extra_state,
    ) -> Self:
        serialized = [[np.asarray(field).tolist() for field in tree] for tree in trees]
        return cls(
            trees=serialized, base=base, width=width, settings=settings, **extra_state
        )

    @property
    def trees(self) -> list[Tree]:
        return self._stored_trees()

    @property
    def rounds(self) -> int:
        return len(self.state["trees"])

    def _stored_trees(self) -> list[Tree]:
        return [
            Tree(*map(np.array, nodes), depth) for *nodes, depth in self.state["trees"]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self._stored_trees()
        base = self.state["base"]
        width = self.state["width"]

        def predict_margins(vectors: pa.Array) -> pa.Array:
            base_margins = np.full(len(vectors), base)
            return pa.array(
                add_leaf_values(base_margins, trees, to_columns(vectors, width))
            )

        margin = F.arrow_udf(predict_margins, "double")(
            as_array(dataset.schema[FEATURES])
        )
        return dataset.withColumn("prediction", self._probability(margin))

    @abstractmethod
    def _probability(self, margin: Column) -> Column:
        """Convert the margin to a score between 0 and 1."""


class BoostedTreesModel(EnsembleModel):
    """Gradient-boosted trees; the margin is the log-odds of fraud."""

    def _probability(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-margin))


class AdaBoostModel(EnsembleModel):
    """Boosted decision stumps; the prediction is the weighted fraction of votes for fraud."""

    def _probability(self, margin: Column) -> Column:
        max_margin = sum(float(np.abs(tree.value).max()) for tree in self.trees)
        return 0.5 + margin / (2 * max_margin or 1.0)


class ForestModel(EnsembleModel):
    """Independent trees; the prediction is the mean fraud rate of a row's leaves."""

    @property
    def trees(self) -> list[ForestModel]:
        """Each tree as a separate model, matching Spark ML's forest API."""
        per_tree_keys = self.state.keys() & {"trees", "gains"}
        return [
            ForestModel(
                **self.state | {key: [self.state[key][i]] for key in per_tree_keys}
            )
            for i in range(self.rounds)
        ]

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's mean impurity decrease, normalized per tree as in Spark ML's forests."""
        importances = np.zeros(self.state["width"])
        for tree, gains in zip(self._stored_trees(), self.state["gains"], strict=True):
            importances += np.bincount(tree.slot, gains, len(importances)) / (
                sum(gains) or 1.0
            )
        return DenseVector(importances / (importances.sum() or 1.0))

    def _probability(self, margin: Column) -> Column:
        return margin / self.rounds
