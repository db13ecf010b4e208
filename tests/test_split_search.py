"""Tests for how boosting histograms are stored and aggregated during split search."""

import numpy as np
import pytest

from rarescreen.models import boosting, split_search, training_set
from rarescreen.models.boosting import BoostingJob, boost
from rarescreen.models.histograms import FeatureBundles
from rarescreen.models.learners import BoostedTrees
from rarescreen.models.training_set import TrainingSet
from tests.support import make_vector_df
from tests.test_boosting import (
    brute_force_boosting,
    make_synthetic_data,
    predict_scores,
)


def test_large_histograms_stay_on_executors_and_survive_unpersist(spark, monkeypatch):
    features, labels = make_synthetic_data(400)
    df = make_vector_df(spark, features, labels)
    calls = []

    def sum_leaves_spy(blocks, requests):
        calls.append(requests)
        if len(calls) in (2, 11):
            blocks.kept.unpersist()
            blocks._cached.unpersist()
        levels = split_search.sum_leaves(blocks, requests)
        assert not blocks.collected
        assert all(
            levels[idx].sides.size <= 4 * len(requests[idx].leaves) for idx in requests
        )
        return levels

    monkeypatch.setattr(boosting, "sum_leaves", sum_leaves_spy)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 7)
    monkeypatch.setattr(split_search, "COLLECTED_BYTES", 0)
    monkeypatch.setattr(training_set, "FEWEST_ROWS_PER_TASK", 200)
    learners = [BoostedTrees(3, 4), BoostedTrees(2, 3)]
    train_set = TrainingSet.of(df)
    for learner, model in zip(
        learners, boost([BoostingJob(candidate, train_set) for candidate in learners])
    ):
        expected = brute_force_boosting(features, labels, np.ones(len(labels)), learner)
        np.testing.assert_allclose(predict_scores(model, df), expected, rtol=1e-9)
    assert len(calls) == 12


@pytest.mark.parametrize("leaves", [1, 3, 200])
def test_bundled_histograms_match_per_feature_histograms(leaves):
    rng = np.random.default_rng(0)
    cut_counts = np.array([1, 31, 0, 1, 4, 31, 31] + [1] * 12)
    bin_codes = rng.integers(
        0, cut_counts[:, None] + 1, (len(cut_counts), 9000)
    ).astype(np.uint8)
    row_ids = np.arange(0, 9000, 2)
    feature_mask = np.arange(len(cut_counts)) != 3
    leaf_ids = rng.integers(0, leaves, len(row_ids))
    row_stats = rng.random((len(row_ids), 2)) @ [1, 1j]
    histograms = np.zeros((leaves, 1 + cut_counts.sum()), complex)
    FeatureBundles(bin_codes, cut_counts).add(
        histograms, row_ids, leaf_ids, row_stats, feature_mask
    )
    bins = [
        (feature, idx + 1)
        for feature, count in enumerate(cut_counts)
        for idx in range(count)
    ]
    bin_masks = [row_ids >= 0] + [
        (bin_codes[feature, row_ids] == idx) & feature_mask[feature]
        for feature, idx in bins
    ]
    expected = ((leaf_ids == np.arange(leaves)[:, None]) * row_stats) @ np.transpose(
        bin_masks
    )
    np.testing.assert_allclose(histograms, expected, atol=1e-9)


def test_jobs_on_same_training_set_share_binned_features(spark, monkeypatch):
    features, labels = make_synthetic_data(300)
    train_set = TrainingSet.of(make_vector_df(spark, features, labels))
    binned_sizes = []

    def sum_leaves_spy(blocks, requests):
        binned_sizes.append(blocks.rdd.map(lambda block: block.codes.size).sum())
        return split_search.sum_leaves(blocks, requests)

    monkeypatch.setattr(boosting, "sum_leaves", sum_leaves_spy)
    boost(
        [BoostingJob(BoostedTrees(1, 1, rate), train_set) for rate in (0.1, 0.2, 0.3)]
    )
    assert binned_sizes == [features.size]


def test_root_histogram_does_not_require_row_indices():
    rng = np.random.default_rng(0)
    cut_counts = np.array([31, 31, 0, 4] + [1] * 12)
    bin_codes = rng.integers(
        0, cut_counts[:, None] + 1, (len(cut_counts), 5000)
    ).astype(np.uint8)
    row_stats = rng.random((5000, 2)) @ [1, 1j]
    feature_mask = cut_counts != 4
    expected, actual = np.zeros((2, 1, 1 + cut_counts.sum()), complex)
    bundles = FeatureBundles(bin_codes, cut_counts)
    bundles.add(expected, np.arange(5000), np.zeros(5000, int), row_stats, feature_mask)
    bundles.add(actual, None, None, row_stats, feature_mask)
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_binary_features_stay_bundled_at_deep_tree_levels():
    bin_codes = np.random.default_rng(0).integers(0, 2, (30, 8000)).astype(np.uint8)
    row_ids = np.arange(8000)
    histograms = np.zeros((100, 31), complex)
    bundles = FeatureBundles(bin_codes, np.ones(30, int))
    bundles.add(
        histograms, row_ids, row_ids % 100, np.ones(8000, complex), np.ones(30, bool)
    )
    assert 0 < len(bundles._joint_codes) <= 10
    np.testing.assert_array_equal(
        histograms[:, 1:], bin_codes.reshape(30, 80, 100).sum(axis=1).T
    )
