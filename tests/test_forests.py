"""Tests for forests that share data passes and trees, and the AUC metrics used to rank them."""

import numpy as np
import pytest

from rarescreen.models import fitting, forests, training_set
from rarescreen.models.fitting import fit
from rarescreen.models.learners import Forest, decision_tree
from rarescreen.models.training_set import TrainingSet
from tests.support import roc_auc, to_pandas, make_vector_df
from tests.test_boosting import all_splits, make_synthetic_data, predict_scores


@pytest.fixture(scope="module")
def given(spark):
    points, labels = make_synthetic_data(600)
    return points, labels, make_vector_df(spark, points, labels)


def brute_force_tree(points, labels, weights, learner):
    def fraud_rate(mask):
        return np.average(labels[mask], weights=weights[mask])

    def impurity(mask):
        probabilities = np.array(
            [p for p in (fraud_rate(mask), 1 - fraud_rate(mask)) if p > 0]
        )
        loss = (
            1 - probabilities if learner.criterion == "gini" else -np.log(probabilities)
        )
        return weights[mask].sum() * (probabilities @ loss)

    def grow(mask, depth):
        best_impurity, best_children = impurity(mask), None
        for right in all_splits(points) if depth else ():
            children = mask & ~right, mask & right
            meets_min_size = all(
                child.sum() >= learner.min_leaf_rows for child in children
            )
            if meets_min_size and sum(map(impurity, children)) < best_impurity - 1e-9:
                best_impurity, best_children = sum(map(impurity, children)), children
        return (
            sum(grow(child, depth - 1) for child in best_children)
            if best_children
            else mask * fraud_rate(mask)
        )

    return grow(labels >= 0, learner.max_depth)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_tree_matches_exhaustive_greedy_search(given, criterion):
    points, labels, df = given
    learner = decision_tree(
        criterion=criterion, max_depth=6, min_leaf_rows=7, classify=True
    )
    model = fit(learner, TrainingSet.of(df, fraud_weight=2.5))
    expected = brute_force_tree(points, labels, 1 + 1.5 * labels, learner)
    np.testing.assert_allclose(predict_scores(model, df), expected, atol=1e-12)


def test_forests_with_shared_trees_match_separate_fits(given, monkeypatch):
    df = given[2]
    learners = [
        Forest(num_trees, max_depth=depth, classify=True)
        for num_trees, depth in ((6, 2), (3, 5))
    ]
    training = TrainingSet.of(df)
    separate_scores = [
        predict_scores(fit(learner, training), df) for learner in learners
    ]
    monkeypatch.setattr(training_set, "FEWEST_ROWS_PER_TASK", 200)
    monkeypatch.setattr(forests, "_FEWEST_WALKS_PER_TASK", 1)
    estimators = [
        learner.estimator() for learner in (*learners, Forest(8, classify=True))
    ]
    scored_df = df.withColumn(
        "score", forests.fit_and_score_forests(estimators, TrainingSet.of(df))
    )
    joint_scores = np.stack(to_pandas(scored_df).sort_values("transaction_id").score)
    np.testing.assert_allclose(joint_scores.T[:2], separate_scores, atol=1e-12)


def test_bootstrap_sample_has_expected_size_and_out_of_bag_fraction():
    keys = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    sampled_rows, counts = forests.TreeConfig("gini", "sqrt", 1, True, 0).sample(
        keys, np.uint32(987654321)
    )
    assert counts.sum() / len(keys) == pytest.approx(1, abs=0.01)
    assert len(sampled_rows) / len(keys) == pytest.approx(1 - 1 / np.e, abs=0.01)


def test_large_training_set_fits_full_forest_on_binned_features(given, monkeypatch):
    _, labels, df = given
    learner = Forest(40, max_depth=4)
    expected = roc_auc(labels, predict_scores(fit(learner, TrainingSet.of(df)), df))
    monkeypatch.setattr(fitting, "MOST_SPARK_ML_ROWS", len(labels) - 1)
    monkeypatch.delattr(TrainingSet, "as_vectors")
    model = fit(learner, TrainingSet.of(df))
    assert [depth for *_, depth in model.state["trees"]] == [4] * 40
    assert roc_auc(labels, predict_scores(model, df)) == pytest.approx(
        expected, abs=0.02
    )


def test_binned_feature_importances_match_spark_ml(given):
    training = TrainingSet.of(given[2])
    params = {"max_depth": 3, "min_leaf_rows": 20}
    expected = fit(decision_tree(**params), training).featureImportances.toArray()
    forest = Forest(3, max_features="all", bootstrap=False, classify=True, **params)
    importances = fit(forest, training).featureImportances.toArray()
    np.testing.assert_allclose(importances, expected, atol=1e-12)
