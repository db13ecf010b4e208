"""Train multiple boosted models, on the same or different data, in shared Spark jobs.

Spark ML's booster cannot resume from a saved model, lacks AdaBoost, child weights and Newton
steps, and needs a job per level of every tree of every model. Here one job grows a level for all
models at once. Each model's trees are still fitted sequentially, on the errors of all prior trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict
from typing import NamedTuple

import numpy as np

from rarescreen.models.binning import BinEdges
from rarescreen.models.blocks import MAX_VALUES_PER_TASK, BinnedSet, Block
from rarescreen.models.ensembles import EnsembleModel, Tree, add_leaf_values
from rarescreen.models.learners import Booster
from rarescreen.models.split_search import (
    NO_SPLIT,
    BoostingBlocks,
    LevelSplits,
    SplitRequest,
    SplitRule,
    sum_leaves,
)
from rarescreen.models.training_set import TrainingSet
from rarescreen.runtime import map_concurrently, task_slots

# Each pass reapplies the trees finished since the last checkpoint to the cached margins.
_PASSES_PER_CHECKPOINT = 40
_BLOCK_ROWS = 60_000


class BoostingJob(NamedTuple):
    """A model to fit, optionally warm-started from the trees of an ``earlier`` model."""

    learner: Booster
    training: TrainingSet
    earlier: EnsembleModel | None = None


def boost(jobs: Sequence[BoostingJob]) -> list[EnsembleModel]:
    """Fit one model per job, with the same results as fitting each separately."""
    if not jobs:
        return []
    spark = jobs[0].training.rows.sparkSession
    unique_inputs = list(dict.fromkeys((job.training, job.earlier) for job in jobs))
    set_ids = [unique_inputs.index((job.training, job.earlier)) for job in jobs]
    binned_sets = map_concurrently(
        spark, lambda args: _get_binned_set(*args), unique_inputs
    )
    states = [
        _FitState(job, binned_sets[set_id].cuts) for job, set_id in zip(jobs, set_ids)
    ]
    base_margins = [{} for _ in binned_sets]
    for model_id, state in enumerate(states):
        base_margins[set_ids[model_id]][model_id] = state.base

    num_tasks = _choose_num_tasks(binned_sets, task_slots(spark))
    keyed = any(job.learner.row_share < 1 for job in jobs)
    with BoostingBlocks(
        binned_sets, num_tasks, _BLOCK_ROWS, base_margins, keyed
    ) as blocks:
        passes = 0
        while active := {
            i: state for i, state in enumerate(states) if not state.is_done
        }:
            passes += 1
            if passes % _PASSES_PER_CHECKPOINT == 0:
                _update_margins(blocks, active)
            requests = {
                i: state.request(blocks.pieces[set_ids[i]])
                for i, state in active.items()
            }
            level_splits = sum_leaves(blocks, requests)
            for model_id, state in active.items():
                state.grow(level_splits[model_id])
    return [state.model() for state in states]


class _FitState:
    """Training state of one model. Split thresholds are bin indices until the model is built."""

    def __init__(self, job: BoostingJob, edges: BinEdges):
        self.learner, self.training, init_model = job
        self.cuts = edges
        self.base = (
            init_model.state["base"]
            if init_model
            else self.learner.base_margin(self.training)
        )
        self.inherited = init_model.trees if init_model else []
        self.is_done = self.learner.n_estimators == 0
        self._finished: list[Tree] = []
        self._settled = 0
        self._plant()

    def request(self, pieces: int) -> SplitRequest:
        """Build the split request for the current tree's next level, over ``pieces`` partitions."""
        regularization = self.learner.min_child_weight, self.learner.penalty
        return SplitRequest(
            tree=self._tree,
            leaves=self._asked,
            unsettled=self._finished[self._settled :],
            derivatives=self.learner.derivatives,
            rule=SplitRule(
                self.cuts.counts, self._allowed, *regularization, self._parent_lines
            ),
            pieces=pieces,
            row_draw=self._row_draw,
            row_share=self.learner.row_share,
        )

    def grow(self, splits: LevelSplits) -> None:
        """Grow the tree by one level of splits; finish it if no leaf can be split further.

        Only the lower-weight sibling is requested; the other is derived by histogram subtraction.
        """
        learner, leaves = self.learner, self._asked
        if self._tree.depth:
            # A left child has an odd index, and its sibling has the next index.
            leaves = np.append(leaves, np.where(leaves % 2, leaves + 1, leaves - 1))
        else:
            self._node_sums = np.array([splits.first_total])
        split_indices = np.flatnonzero(splits.cut_nos != NO_SPLIT)
        leaves = leaves[split_indices]
        edge_ids = splits.cut_nos[split_indices]
        child_sums = splits.sides[split_indices]
        lighter_children = (
            len(self._node_sums)
            + 2 * np.arange(len(child_sums))
            + child_sums.imag.argmin(axis=1)
        )
        features = self.cuts.slots[edge_ids]
        if len(leaves):
            self._tree = self._tree.split(
                leaves, features, edge_ids - self.cuts.starts[features]
            )
            self._node_sums = np.append(self._node_sums, child_sums)

        # A split needs twice the minimum child weight; 1.99 allows for rounding error.
        can_split = child_sums.imag.max(axis=1) > 1.99 * learner.min_child_weight
        self._asked, self._parent_lines = (
            lighter_children[can_split],
            split_indices[can_split],
        )
        if self._tree.depth == learner.max_depth or not can_split.any():
            self._finish()

    def settle(self) -> list[Tree]:
        """Return the trees finished since the last call and mark them as applied."""
        pending_trees, self._settled = self._finished[self._settled :], len(
            self._finished
        )
        return pending_trees

    def model(self) -> EnsembleModel:
        trees = self.inherited + [
            self.cuts.with_real_cuts(tree) for tree in self._finished
        ]
        settings = asdict(self.learner)
        return self.learner.model_class.from_trees(
            trees, self.base, self.training.width, settings
        )

    def _plant(self) -> None:
        tree_idx = len(self.inherited) + len(self._finished)
        num_features = self.training.width
        rng = np.random.default_rng([self.learner.seed, tree_idx])
        num_sampled = max(math.floor(self.learner.column_share * num_features), 1)
        self._allowed = rng.permutation(num_features) < num_sampled
        self._row_draw = rng.integers(2**32, dtype=np.uint32) | 1
        self._tree, self._asked = Tree.root(), np.zeros(1, int)
        self._node_sums = self._parent_lines = None

    def _finish(self) -> None:
        tree = self._tree
        leaf_sums = self._node_sums[self._tree.is_leaf]
        tree.value[tree.is_leaf] = self.learner.leaf_values(
            leaf_sums.real, leaf_sums.imag
        )
        self._finished.append(tree)
        is_last_round = len(self._finished) == self.learner.n_estimators
        self.is_done = is_last_round or self.learner.ends_early(
            leaf_sums.real, leaf_sums.imag
        )
        self._plant()


def _get_binned_set(
    training: TrainingSet, init_model: EnsembleModel | None
) -> BinnedSet:
    if init_model and (width := init_model.state["width"]) != training.width:
        raise ValueError(f"the model takes {width} slots, not {training.width}")
    return BinnedSet.of(training, init_model.trees if init_model else ())


def _choose_num_tasks(binned_sets: Sequence[BinnedSet], slots: int) -> int:
    """Return the task count for the fewest full waves that fit the data, capped by partitions."""
    waves = math.ceil(
        sum(binned.training.values for binned in binned_sets)
        / MAX_VALUES_PER_TASK
        / slots
    )
    return min(waves * slots, sum(binned.training.partitions for binned in binned_sets))


def _update_margins(blocks: BoostingBlocks, active: dict[int, _FitState]) -> None:
    """Apply pending trees to the active models' margins and drop all other margins."""
    pending_trees = {model_id: state.settle() for model_id, state in active.items()}

    def update_partition(partition: Iterable[Block]) -> Iterator[Block]:
        for block in partition:
            margins = {
                i: add_leaf_values(block.margins[i], pending_trees[i], block.codes)
                for i in block.margins.keys() & pending_trees.keys()
            }
            if margins:
                yield block._replace(margins=margins)

    blocks.update(update_partition)
