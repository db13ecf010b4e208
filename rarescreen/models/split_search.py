"""Histogram-based split finding for boosting. Each pass splits one level of every tree.

Each task sums the loss derivatives per leaf and bin, and Spark merges the partial histograms.
Their size depends on the trees, not the rows, so no class or category can cause data skew. Each
entry is a complex number: the real part is the negative gradient, the imaginary part the Hessian.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from rarescreen.models.blocks import Block, CachedBlocks
from rarescreen.models.ensembles import Tree, add_leaf_values
from rarescreen.models.histograms import FeatureBundles
from rarescreen.runtime import expect_short_tasks

# Histograms up to this total size are collected to the driver. Larger ones are aggregated on the
# executors by shuffles, each of which merges at most FAN_IN of a fit's partial histograms into one.
COLLECTED_BYTES = 1 << 20
FAN_IN = 128

NO_SPLIT = -1
_LEVELS_PER_CHECKPOINT = 10
# Smaller relative differences are rounding error from summation order and must not affect splits.
_TOLERANCE = 1e-9

# Histograms keyed by (fit index, partition index). The parent level uses a sentinel partition index.
HistogramRecord = tuple[tuple[int, int], np.ndarray]
_PARENT_LEVEL = -1


class SplitRule(NamedTuple):
    """The ``find_best_splits`` parameters and leaf-to-parent mapping for one tree level.

    Below the root, ``parent_lines`` maps each requested leaf to its parent's position in the
    previous level's histograms.
    """

    cut_counts: np.ndarray
    allowed_slots: np.ndarray
    min_child_weight: float
    penalty: float
    parent_lines: np.ndarray | None

    @property
    def cells(self) -> int:
        """Number of histogram entries per leaf: the total, plus the bin above each cut point."""
        return 1 + int(self.cut_counts.sum())


class SplitRequest(NamedTuple):
    """One fit's request to split the given ``leaves`` of its ``tree`` and their siblings.

    ``derivatives`` maps labels and margins to the negative gradient and Hessian of the loss.
    ``unsettled`` lists completed trees not yet included in the blocks' margins. ``row_draw`` is an
    odd hash multiplier used to sample a ``row_share`` fraction of the rows for the tree.
    """

    tree: Tree
    leaves: np.ndarray
    unsettled: list[Tree]
    derivatives: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    rule: SplitRule
    pieces: int
    row_draw: np.uint32
    row_share: float


class LevelSplits(NamedTuple):
    """The ``find_best_splits`` results for the requested leaves, followed by their siblings.

    ``first_total`` holds the summed gradient stats of the first leaf.
    """

    cut_nos: np.ndarray
    sides: np.ndarray
    first_total: complex


class BoostingBlocks(CachedBlocks):
    """Blocks with their latest histograms, on the driver (``collected``) or executors (``kept``)."""

    collected: Mapping[int, np.ndarray] = {}
    kept: RDD | None = None
    _kept_levels = 0

    def collect(
        self, records: RDD[HistogramRecord], rules: Mapping[int, SplitRule]
    ) -> dict[int, LevelSplits]:
        """Find splits on the driver to avoid a shuffle."""
        results = list(_find_level_splits(rules, self.collected, records.collect()))
        self._forget()
        self.collected, self._kept_levels = {
            fit_idx: histograms for (fit_idx, _), histograms, _ in results
        }, 0
        return {fit_idx: splits for (fit_idx, _), _, splits in results}

    def keep(
        self, records: RDD[HistogramRecord], rules: Mapping[int, SplitRule]
    ) -> dict[int, LevelSplits]:
        """Find splits on the executors, co-partitioning each fit with its parent histograms."""
        num_partitions = self.kept.getNumPartitions() if self.kept else len(rules)
        merged_rdd = records.partitionBy(
            min(num_partitions, self.rdd.getNumPartitions()), _get_fit_index
        )
        if self.kept:
            merged_rdd = merged_rdd.mapPartitions(
                _sum_by_key, preservesPartitioning=True
            ).union(self.kept)
        find_splits = partial(_find_level_splits, rules, self.collected)
        level_rdd = merged_rdd.mapPartitions(find_splits, preservesPartitioning=True)
        level_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._kept_levels += 1
        if should_checkpoint := self._kept_levels % _LEVELS_PER_CHECKPOINT == 0:
            level_rdd.checkpoint()
        splits_by_fit = level_rdd.mapPartitions(_extract_level_splits).collectAsMap()
        self._forget(shuffles=False)
        if should_checkpoint:
            merged_rdd.cleanShuffleDependencies()
        self.kept = level_rdd
        return splits_by_fit

    def __exit__(self, *exc_info) -> None:
        self._forget()
        super().__exit__(*exc_info)

    def _forget(self, shuffles: bool = True) -> None:
        if self.kept:
            self.kept.unpersist()
            if shuffles:
                self.kept.cleanShuffleDependencies()
        self.collected, self.kept = {}, None


def sum_leaves(
    blocks: BoostingBlocks, requests: Mapping[int, SplitRequest]
) -> dict[int, LevelSplits]:
    """Aggregate histograms for the requested leaves and return the best splits for each fit."""
    rules = {fit_idx: request.rule for fit_idx, request in requests.items()}
    records = blocks.rdd.mapPartitionsWithIndex(partial(_build_histograms, requests))
    size_bytes = sum(
        16 * len(r.leaves) * r.rule.cells * r.pieces for r in requests.values()
    )
    needs_cached_parents = blocks.kept and any(
        request.tree.depth for request in requests.values()
    )
    if size_bytes <= COLLECTED_BYTES and not needs_cached_parents:
        return blocks.collect(records, rules)
    num_partials = max(request.pieces for request in requests.values())
    while num_partials > FAN_IN:
        num_partials = math.ceil(num_partials / FAN_IN)
        records = records.map(
            lambda record: ((record[0][0], record[0][1] // FAN_IN), record[1])
        )
        records = records.reduceByKey(np.add, num_partials * len(requests))
    return blocks.keep(records, rules)


def find_best_splits(
    histograms: np.ndarray,
    cut_counts: np.ndarray,
    feature_mask: np.ndarray,
    min_child_weight: float,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's best cut index (or ``NO_SPLIT``) and the gradient stats of both children.

    The best cut maximizes the second-order gain (Chen and Guestrin 2016); ties go to the first.
    """
    total = histograms[:, :1]
    cumulative = histograms.cumsum(axis=1)
    feature_end_sums = cumulative[:, cut_counts.cumsum()].repeat(cut_counts, axis=1)
    # The first candidate has an empty right child and represents not splitting.
    right = np.hstack([0 * total, feature_end_sums - cumulative[:, :-1]])
    child_stats = np.array([total - right, right])

    min_hessian = np.maximum(
        min_child_weight * (1 - _TOLERANCE), total.imag * _TOLERANCE
    )
    is_valid = feature_mask.repeat(cut_counts) & (
        child_stats.imag.min(axis=0)[:, 1:] > min_hessian
    )
    scores = (
        np.square(child_stats.real) / np.maximum(child_stats.imag + penalty, 1e-100)
    ).sum(axis=0)
    scores[:, 1:] *= is_valid
    best = (scores >= scores.max(axis=1, keepdims=True) * (1 - _TOLERANCE)).argmax(
        axis=1
    )
    return best + NO_SPLIT, child_stats[:, np.arange(len(histograms)), best].T


def _build_histograms(
    requests: Mapping[int, SplitRequest], piece: int, blocks: Iterable[Block]
) -> Iterable[HistogramRecord]:
    expect_short_tasks()
    histograms = {}
    for block in blocks:
        bundles = None
        for fit_idx in block.margins.keys() & requests.keys():
            request = requests[fit_idx]
            bundles = bundles or FeatureBundles(block.codes, request.rule.cut_counts)
            if (fit_idx, piece) not in histograms:
                histograms[fit_idx, piece] = np.zeros(
                    (len(request.leaves), request.rule.cells), complex
                )
            rows, leaf_positions, stats = _compute_gradient_stats(
                block, block.margins[fit_idx], request
            )
            bundles.add(
                histograms[fit_idx, piece],
                rows,
                leaf_positions,
                stats,
                request.rule.allowed_slots,
            )
    return histograms.items()


def _compute_gradient_stats(
    block: Block, margins: np.ndarray, request: SplitRequest
) -> tuple[np.ndarray, ...]:
    """Return the sampled rows in the requested leaves, their leaf positions and gradient stats."""
    rows, leaf_positions = _select_requested_rows(block, request)
    labels = block.label
    if rows is not None:
        labels = labels.take(rows)
        margins = margins.take(rows)
    margins = add_leaf_values(margins, request.unsettled, block.codes, rows)
    neg_gradients, hessians = request.derivatives(labels, margins)
    if (block.label_weights != 1).any():
        weights = block.label_weights.astype(float).take(labels)
        neg_gradients = neg_gradients * weights
        hessians = hessians * weights
    stats = np.empty(len(labels), complex)
    stats.real, stats.imag = neg_gradients, hessians
    return rows, leaf_positions, stats


def _select_requested_rows(
    block: Block, request: SplitRequest
) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Return the row indices to aggregate and each row's position in ``request.leaves``.

    Row indices of None mean all rows. Positions are None if only one leaf is requested.
    """
    tree = request.tree
    leaves = request.leaves
    sampled = None
    if request.row_share < 1:
        sampled = np.flatnonzero(
            block.key * request.row_draw < math.ceil(request.row_share * 2**32)
        )
    if not tree.depth:
        return sampled, None
    position_by_node = np.full(len(tree.left), -1)
    position_by_node[leaves] = np.arange(len(leaves))
    leaf_positions = tree.look_up(position_by_node, block.codes, sampled)
    selected = np.flatnonzero(leaf_positions >= 0)
    rows = selected if sampled is None else sampled.take(selected)
    return rows, leaf_positions.take(selected) if len(leaves) > 1 else None


def _find_level_splits(
    rules: Mapping[int, SplitRule],
    above: Mapping[int, np.ndarray],
    records: Iterable[tuple],
) -> Iterator[tuple[tuple[int, int], np.ndarray, LevelSplits]]:
    """Yield the record key, full-level histograms and best splits for each fit.

    Uses histogram subtraction: only one child of each parent is aggregated, and its sibling is
    derived by subtracting that child from the parent's histogram in ``above``.
    """
    expect_short_tasks()
    above, totals = dict(above), defaultdict(complex)
    for (fit_idx, partition_idx), histograms, *_ in records:
        if partition_idx == _PARENT_LEVEL:
            above[fit_idx] = histograms
        else:
            totals[fit_idx] += histograms
    for fit_idx, histograms in totals.items():
        *settings, parent_positions = rules[fit_idx]
        if parent_positions is not None:
            histograms = np.vstack(
                [histograms, above[fit_idx][parent_positions] - histograms]
            )
        yield (fit_idx, _PARENT_LEVEL), histograms, LevelSplits(
            *find_best_splits(histograms, *settings), histograms[0, 0]
        )


def _extract_level_splits(
    records: Iterable[tuple],
) -> Iterator[tuple[int, LevelSplits]]:
    expect_short_tasks()
    return ((fit_idx, splits) for (fit_idx, _), _, splits in records)


def _sum_by_key(records: Iterable[HistogramRecord]) -> Iterable[HistogramRecord]:
    expect_short_tasks()
    totals = defaultdict(complex)
    for (fit_idx, _), histograms in records:
        totals[fit_idx, 0] += histograms
    return totals.items()


def _get_fit_index(key: tuple[int, int]) -> int:
    return key[0]
