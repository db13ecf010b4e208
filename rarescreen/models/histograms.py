"""Build per-leaf gradient histograms within a task."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# Maps a minimum number of rows per leaf to the maximum number of joint bins per bundle.
_JOINT_BINS_BY_MIN_ROWS = {2000: 1024, 400: 128, 100: 32, 0: 8}


class FeatureBundles:
    """A block's binned features, with low-cardinality features bundled to share a single scan.

    Rows are aggregated into a joint histogram over each bundle's bin combinations, which is then
    marginalized to get the per-feature histograms.
    """

    def __init__(self, codes: np.ndarray, cut_counts: np.ndarray):
        self._codes = codes
        self._bins = tuple((cut_counts + 1).tolist())
        self._starts = cut_counts.cumsum() - cut_counts
        self._joint_codes = {}

    def add(
        self,
        histograms: np.ndarray,
        rows: np.ndarray | None,
        leaf_positions: np.ndarray | None,
        stats: np.ndarray,
        feature_mask: np.ndarray,
    ) -> None:
        """Add each row's gradient stats to its leaf's total and the selected features' bins.

        If ``rows`` is None, ``stats`` covers every row. If ``leaf_positions`` is None,
        ``histograms`` holds a single leaf.
        """
        offsets, is_selected = {}, feature_mask.tolist()
        if leaf_positions is None:
            histograms[0, 0] += stats.sum()
        else:
            np.add.at(histograms[:, 0], leaf_positions, stats)
        for bundle, size in _bundle_features(
            self._bins, _max_joint_bins(len(stats) // len(histograms))
        ):
            if not any(is_selected[feature] for feature in bundle):
                continue
            bin_indices = (
                self._joint(bundle) if rows is None else self._joint(bundle).take(rows)
            )
            if leaf_positions is not None:
                if size not in offsets:
                    offsets[size] = leaf_positions * size
                bin_indices = offsets[size] + bin_indices
            joint_histogram = np.zeros(len(histograms) * size, complex)
            np.add.at(joint_histogram, bin_indices.astype(np.intp, copy=False), stats)
            for feature in bundle[:-1]:
                joint_histogram = joint_histogram.reshape(
                    len(histograms), self._bins[feature], -1
                )
                if is_selected[feature]:
                    self._add_slot(histograms, feature, joint_histogram.sum(axis=2))
                joint_histogram = joint_histogram.sum(axis=1)
            if is_selected[bundle[-1]]:
                self._add_slot(
                    histograms, bundle[-1], joint_histogram.reshape(len(histograms), -1)
                )

    def _add_slot(
        self, histograms: np.ndarray, feature: int, marginal: np.ndarray
    ) -> None:
        start = self._starts[feature]
        histograms[:, start + 1 : start + self._bins[feature]] += marginal[:, 1:]

    def _joint(self, bundle: tuple[int, ...]) -> np.ndarray:
        if len(bundle) == 1:
            return self._codes[bundle[0]]
        if bundle not in self._joint_codes:
            joint = self._codes[bundle[0]].copy()
            size = self._bins[bundle[0]]
            for feature in bundle[1:]:
                size *= self._bins[feature]
                joint = joint.astype(np.uint16, copy=False) if size > 256 else joint
                joint *= self._bins[feature]
                joint += self._codes[feature]
            self._joint_codes[bundle] = joint
        return self._joint_codes[bundle]


def _max_joint_bins(rows_per_leaf: int) -> int:
    """Return the bin count above which a joint histogram costs more than the scans it saves."""
    return next(
        bins
        for min_rows, bins in _JOINT_BINS_BY_MIN_ROWS.items()
        if rows_per_leaf >= min_rows
    )


@lru_cache
def _bundle_features(
    bins: tuple[int, ...], most_bins: int
) -> list[tuple[tuple[int, ...], int]]:
    """Group splittable features by ascending bin count into (bundle, joint bin count) pairs."""
    bundles, size = [], math.inf
    for feature in sorted(
        (i for i, num_bins in enumerate(bins) if num_bins > 1), key=bins.__getitem__
    ):
        size *= bins[feature]
        if size > most_bins:
            bundles, size = [*bundles, ()], bins[feature]
        bundles[-1] += (feature,)
    return [
        (bundle, math.prod(bins[feature] for feature in bundle)) for bundle in bundles
    ]
