"""Train multiple random forests on one training set using shared Spark jobs.

Each job grows all trees by one level. Tasks compute class counts per leaf and bin, a shuffle
aggregates the counts by tree, and only the best splits are collected to the driver. A tree depends
only on its config, not on its forest's size or depth, so forests that differ only in those
hyperparameters share their trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rarescreen.functions.vectors import to_list_array
from rarescreen.layout import FEATURES
from rarescreen.models.binning import BINS
from rarescreen.models.blocks import MAX_VALUES_PER_TASK, BinnedSet, Block, CachedBlocks
from rarescreen.models.ensembles import ForestModel, Tree, to_columns
from rarescreen.models.training_set import TrainingSet
from rarescreen.runtime import expect_short_tasks, task_slots

_TREES_PER_PASS = 512
_TREES_PER_MERGE = 32
# Every task emits counts for every leaf, so it needs enough work (rows x trees) to offset that cost.
_FEWEST_WALKS_PER_TASK = 20_000_000
_BLOCK_ROWS = 20_000
_EPSILON = 1e-12

_MAX_FEATURES_FUNCTIONS = {"sqrt": math.sqrt, "log2": math.log2, "all": float}
# Node impurity multiplied by node weight, computed from the weighted counts of both classes.
_IMPURITY_FUNCTIONS = {
    "gini": lambda neg, pos: 2 * neg * pos / np.maximum(neg + pos, _EPSILON),
    "entropy": lambda neg, pos: _x_log_x(neg + pos) - _x_log_x(neg) - _x_log_x(pos),
}
# Lookup table from a row's 16-bit hash to its bootstrap count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)])
_BOOTSTRAP_COUNTS = _POISSON_CDF.searchsorted(np.arange(2**16) + 0.5).astype(np.uint8)
_IN_BAG_THRESHOLD = int(np.flatnonzero(_BOOTSTRAP_COUNTS)[0])


class TreeConfig(NamedTuple):
    """The hyperparameters and seed that determine a tree's splits."""

    criterion: str
    max_features: str
    min_leaf_rows: int
    bootstrap: bool
    seed: int

    def sample(
        self, keys: np.ndarray, multiplier: np.uint32
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample rows by key and return the in-bag row indices and their sample counts."""
        if not self.bootstrap:
            return np.arange(len(keys)), np.ones(len(keys), np.uint32)
        hashes = keys * multiplier >> 16
        rows = np.flatnonzero(hashes >= _IN_BAG_THRESHOLD)
        return rows, _BOOTSTRAP_COUNTS.take(hashes.take(rows)).astype(np.uint32)

    def random(self, step: int) -> np.random.Generator:
        return np.random.default_rng([step, self.seed % 2**64])


class BinnedForest(NamedTuple):
    """A forest of unpruned classification trees, one per tree config."""

    recipes: Sequence[TreeConfig]
    max_depth: int

    def fit(self, training: TrainingSet) -> ForestModel:
        states = grow_trees([self], training)
        cuts = BinnedSet.of(training).cuts
        trees = [cuts.with_real_cuts(states[config].tree) for config in self.recipes]
        gains = [states[config].gains.tolist() for config in self.recipes]
        settings = self.recipes[0]._asdict() | {"max_depth": self.max_depth}
        return ForestModel.from_trees(trees, 0.0, training.width, settings, gains=gains)


class _TreeState(NamedTuple):
    """A tree in training, with its splittable ``leaves`` and each node's impurity decrease."""

    recipe: TreeConfig
    tree: Tree
    leaves: np.ndarray
    gains: np.ndarray

    def tried_slots(self, width: int) -> np.ndarray:
        """Sample candidate feature indices without replacement, one column per leaf."""
        subset_size = max(
            math.ceil(_MAX_FEATURES_FUNCTIONS[self.recipe.max_features](width)), 1
        )
        draws = self.recipe.random(self.tree.depth + 1).random(
            (len(self.leaves), width)
        )
        return np.sort(draws.argpartition(subset_size - 1, axis=1)[:, :subset_size]).T


class _Splits(NamedTuple):
    """The splits selected for one level of a tree.

    ``total`` holds the class counts over all evaluated leaves. The other fields cover only the
    leaves that split: their node IDs, split features and bins, child class counts, and gains.
    """

    total: np.ndarray
    leaves: np.ndarray
    slots: np.ndarray
    bins: np.ndarray
    children: np.ndarray
    gains: np.ndarray


def fit_and_score_forests(
    forests: Sequence[BinnedForest], training: TrainingSet
) -> Column:
    """Fit all forests and return an array column of their fraud probabilities for ``features``."""
    states = grow_trees(forests, training)
    cuts = BinnedSet.of(training).cuts
    sizes = np.array([len(forest.recipes) for forest in forests])
    forests_by_tree = defaultdict(list)
    for forest_idx, forest in enumerate(forests):
        for config in forest.recipes:
            forests_by_tree[config, forest.max_depth].append(forest_idx)

    def score(vectors: pa.Array) -> pa.Array:
        codes = cuts.encode(to_columns(vectors, len(cuts.counts)))
        totals = np.zeros((len(sizes), len(vectors)))
        for (config, depth), forest_indices in forests_by_tree.items():
            tree = states[config].tree
            scores = tree.value.take(
                tree._replace(depth=min(depth, tree.depth)).route(codes)
            )
            for forest_idx in forest_indices:
                totals[forest_idx] += scores
        return to_list_array(
            (totals.T / sizes).ravel(), np.full(len(vectors), len(sizes))
        )

    return F.arrow_udf(score, "array<double>")(FEATURES)


def grow_trees(
    forests: Sequence[BinnedForest], training: TrainingSet
) -> dict[TreeConfig, _TreeState]:
    """Grow one tree per config, up to the largest ``max_depth`` of the forests that use it.

    Split thresholds are bin indices. Every node stores its weighted fraud rate, so truncating a
    traversal gives the prediction of a shallower tree.
    """
    if not all(forest.recipes and forest.max_depth >= 0 for forest in forests):
        raise ValueError("n_estimators must be at least 1 and max_depth at least 0")
    by_depth = sorted(forests, key=lambda forest: forest.max_depth)
    depths = {
        config: forest.max_depth for forest in by_depth for config in forest.recipes
    }
    for config in depths:
        if (
            config.criterion not in _IMPURITY_FUNCTIONS
            or config.max_features not in _MAX_FEATURES_FUNCTIONS
        ):
            raise ValueError(f"unknown criterion or max_features in {config}")
    target_tasks = math.ceil(training.size * len(depths) / _FEWEST_WALKS_PER_TASK)
    min_tasks = math.ceil(training.values / MAX_VALUES_PER_TASK)
    num_tasks = max(
        min_tasks, min(target_tasks, task_slots(training.rows.sparkSession))
    )

    weights, states = np.array([1.0, training.fraud_weight]), {}
    binned_sets = [BinnedSet.of(training)]
    with CachedBlocks(
        binned_sets, min(num_tasks, training.partitions), _BLOCK_ROWS
    ) as blocks:
        for configs in batched(depths, _TREES_PER_PASS):
            active = [
                _TreeState(config, Tree.root(), np.zeros(1, int), np.zeros(1))
                for config in configs
            ]
            while active:
                splits = split_level(blocks, active, training.width, weights)
                updated = [
                    _apply_splits(state, splits[i], weights)
                    for i, state in enumerate(active)
                ]
                states |= {state.recipe: state for state in updated}
                active = [
                    s
                    for s in updated
                    if len(s.leaves) and s.tree.depth < depths[s.recipe]
                ]
    return {
        config: state._replace(
            tree=state.tree._replace(depth=min(state.tree.depth, depths[config]))
        )
        for config, state in states.items()
    }


def split_level(
    blocks: CachedBlocks, states: Sequence[_TreeState], width: int, weights: np.ndarray
) -> Mapping[int, _Splits]:
    """Find the next level of splits for every active tree in a single pass over the data."""

    def build_histograms(partition: Iterable[Block]) -> Iterator[tuple[int, tuple]]:
        expect_short_tasks()
        partition = list(partition)
        for tree_idx, state in enumerate(states):
            counts = _class_counts(partition, state, width)
            yield tree_idx, (
                pa.compress(counts.tobytes(), "zstd", asbytes=True),
                counts.nbytes,
            )

    def select_splits(
        records: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[int, _Splits]]:
        expect_short_tasks()
        totals = defaultdict(np.int64)
        for tree_idx, (compressed, size) in records:
            totals[tree_idx] += np.frombuffer(
                pa.decompress(compressed, size, "zstd"), np.uint32
            )
        for tree_idx, counts in totals.items():
            yield tree_idx, _find_best_splits(states[tree_idx], counts, width, weights)

    num_partitions = max(
        blocks.rdd.getNumPartitions(), math.ceil(len(states) / _TREES_PER_MERGE)
    )
    shuffled_rdd = blocks.rdd.mapPartitions(build_histograms).partitionBy(
        min(num_partitions, len(states))
    )
    splits = shuffled_rdd.mapPartitions(select_splits).collectAsMap()
    shuffled_rdd.cleanShuffleDependencies()
    return splits


def _class_counts(blocks: Iterable[Block], state: _TreeState, width: int) -> np.ndarray:
    """Count the sampled rows by candidate feature, leaf, class and bin."""
    config, tree, leaves, _ = state
    multiplier = config.random(0).integers(2**32, dtype=np.uint32) | 1
    # Rows in inactive leaves are counted at an extra position, which is dropped from the result.
    position_by_node = np.full(len(tree.left), len(leaves))
    position_by_node[leaves] = np.arange(len(leaves))
    features = np.ascontiguousarray(np.pad(state.tried_slots(width), ((0, 0), (0, 1))))
    counts = np.zeros((len(features), (len(leaves) + 1) * 2 * BINS), np.uint32)
    for block in blocks:
        rows, sample_counts = config.sample(block.key, multiplier)
        leaf_positions = position_by_node.take(tree.route(block.codes, rows))
        codes = block.codes.ravel()
        offsets = leaf_positions * (2 * BINS) + block.label.take(rows) * BINS
        for histogram, starts in zip(counts, features * len(block.key)):
            np.add.at(
                histogram,
                offsets + codes.take(starts.take(leaf_positions) + rows),
                sample_counts,
            )
    return counts[:, : -2 * BINS]


def _find_best_splits(
    state: _TreeState, counts: np.ndarray, width: int, weights: np.ndarray
) -> _Splits:
    """Find each leaf's split with the largest impurity decrease, if any; ties go to the first."""
    features = state.tried_slots(width)
    leaf_positions = np.arange(len(state.leaves))
    cumulative = counts.reshape(*features.shape, 2, BINS).cumsum(axis=3)
    left = cumulative.transpose(2, 1, 0, 3).reshape(2, len(leaf_positions), -1)
    total = left[:, :, -1:]
    right = total - left

    def impurity(class_counts: np.ndarray) -> np.ndarray:
        return _IMPURITY_FUNCTIONS[state.recipe.criterion](
            *(class_counts * weights[:, None, None])
        )

    gains = impurity(total) - (impurity(left) + impurity(right))
    gains *= (
        np.minimum(left.sum(axis=0), right.sum(axis=0)) >= state.recipe.min_leaf_rows
    )
    leaf_positions = leaf_positions[
        gains.max(axis=1) > _EPSILON * (weights @ total[:, :, 0])
    ]
    best = gains[leaf_positions].argmax(axis=1)
    children = np.hstack(
        [left[:, leaf_positions, best].T, right[:, leaf_positions, best].T]
    ).reshape(-1, 2)
    split_points = features[best // BINS, leaf_positions], best % BINS
    leaves = state.leaves[leaf_positions]
    return _Splits(
        total.sum(axis=(1, 2)),
        leaves,
        *split_points,
        children,
        gains[leaf_positions, best],
    )


def _apply_splits(
    state: _TreeState, splits: _Splits, weights: np.ndarray
) -> _TreeState:
    def fraud_rate(counts: np.ndarray) -> np.ndarray:
        return counts[:, 1] * weights[1] / np.maximum(counts @ weights, _EPSILON)

    config, tree, _, gains = state
    values = tree.value if tree.depth else fraud_rate(splits.total[None])
    children = splits.children
    splittable = (children.min(axis=1) > 0) & (
        children.sum(axis=1) >= 2 * config.min_leaf_rows
    )
    if len(children):
        tree = tree.split(splits.leaves, splits.slots, splits.bins)
    tree = tree._replace(value=np.append(values, fraud_rate(children)))
    gains = np.pad(gains, (0, len(children)))
    gains[splits.leaves] = splits.gains
    return _TreeState(config, tree, len(values) + np.flatnonzero(splittable), gains)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, _EPSILON))
