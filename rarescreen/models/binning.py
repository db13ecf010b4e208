"""Quantile bin edges for encoding each training feature as one byte."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from rarescreen.models.ensembles import Tree
from rarescreen.models.training_set import Batch, TrainingSet
from rarescreen.operators.reshape import union_all

BINS = 32

# A quantile summary lists, per feature, representative values and the row count each represents.
_SUMMARY_SCHEMA = (
    "set_no int, piece bigint, values array<array<double>>, copies array<array<double>>"
)
_SUMMARY_RANKS = 512
_SUMMARIES_PER_MERGE = 64


class BinEdges(NamedTuple):
    """Bin edges: their ``counts`` per feature, and their ``values`` flattened in feature order."""

    counts: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first edge in ``values``."""
        return self.counts.cumsum() - self.counts

    @property
    def slots(self) -> np.ndarray:
        """The feature index of each edge."""
        return np.arange(len(self.counts)).repeat(self.counts)

    def encode(self, columns: np.ndarray) -> np.ndarray:
        """Map a (features, rows) matrix to bin indices: the number of edges each value exceeds."""
        feature_edges = np.split(self.values, self.starts[1:])
        exceeded = (
            column > edges[:, None]
            for column, edges in zip(columns, feature_edges, strict=True)
        )
        return np.array([mask.sum(axis=0, dtype=np.uint8) for mask in exceeded])

    def with_real_cuts(self, tree: Tree) -> Tree:
        """Return the tree with its thresholds converted from bin indices to feature values."""
        is_split = ~tree.is_leaf
        thresholds = tree.cut.copy()
        thresholds[is_split] = self.values[
            self.starts[tree.slot[is_split]] + thresholds[is_split].astype(int)
        ]
        return tree._replace(cut=thresholds)


def compute_quantile_edges(training_sets: Sequence[TrainingSet]) -> list[BinEdges]:
    """Compute approximately equal-frequency bin edges for the features of each training set.

    Rows are not sampled. Tasks summarise their rows and the summaries are merged in a fixed order.
    Summaries are exact for low-cardinality features, so even the rarest flag gets an edge.
    """
    summaries = union_all(
        training.batches.mapInArrow(
            partial(_summarise_partition, set_no, training.width), _SUMMARY_SCHEMA
        )
        for set_no, training in enumerate(training_sets)
    )
    num_groups = max(training.partitions for training in training_sets)
    while num_groups > 1:
        num_groups = -(-num_groups // _SUMMARIES_PER_MERGE)
        summaries = summaries.withColumn("piece", F.col("piece") % num_groups)
        summaries = summaries.groupBy("set_no", "piece").applyInArrow(
            lambda group: _merge_summaries(group), _SUMMARY_SCHEMA
        )
    edges_by_set = [
        [
            _compute_feature_edges(*map(np.array, feature))
            for feature in zip(summary["values"], summary["copies"])
        ]
        for summary in summaries.toArrow().sort_by("set_no").to_pylist()
    ]
    return [
        BinEdges(
            np.array([len(edges) for edges in set_edges]), np.concatenate(set_edges)
        )
        for set_edges in edges_by_set
    ]


def _summarise_partition(
    set_no: int, width: int, records: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = []
    for batch in Batch.read(records, width):
        source = pa.table(
            {"set_no": pa.array([set_no], pa.int32()), "piece": [batch.partition]}
        )
        value_counts = (
            np.unique(column[np.isfinite(column)], return_counts=True)
            for column in batch.slots
        )
        summaries.append(_build_summary(source, value_counts))
    if summaries:
        yield from _merge_summaries(pa.concat_tables(summaries)).to_batches()


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    def merge_counts(feature_idx: int) -> tuple[np.ndarray, np.ndarray]:
        values, weights = (
            pc.list_flatten(pc.list_element(summaries[name], feature_idx)).to_numpy()
            for name in ("values", "copies")
        )
        distinct, inverse = np.unique(values, return_inverse=True)
        return distinct, np.bincount(inverse, weights)

    return _build_summary(
        summaries, map(merge_counts, range(len(summaries["values"][0])))
    )


def _build_summary(
    source: pa.Table, value_counts: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build a summary; high-cardinality features keep evenly spaced ranks and their successors."""
    values, weights = [], []
    for distinct, counts in value_counts:
        cumulative = counts.cumsum(dtype=float)
        selected = slice(None)
        if len(distinct) > 2 * _SUMMARY_RANKS:
            rank_indices = cumulative.searchsorted(
                np.linspace(0, cumulative[-1], _SUMMARY_RANKS)
            )
            selected = np.union1d(
                rank_indices, (rank_indices + 1).clip(max=len(distinct) - 1)
            )
        values.append(distinct[selected])
        weights.append(np.diff(cumulative[selected], prepend=0))
    arrays = (
        pa.array([column], pa.list_(pa.list_(pa.float64())))
        for column in (values, weights)
    )
    names = ["set_no", "piece", "values", "copies"]
    return pa.table([source["set_no"][:1], source["piece"][:1], *arrays], names)


def _compute_feature_edges(distinct: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent values, only at quantiles if there are over ``BINS`` values."""
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        quantiles = weights.cumsum().searchsorted(
            np.arange(1, BINS) * weights.sum() / BINS
        )
        lower_indices = np.unique(np.minimum(quantiles, lower_indices[-1]))
    return distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2
