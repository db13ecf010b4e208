"""Tests that evaluate full-size models on held-out data.

``test_training_shapes`` provides faster checks of the slow queries' output.
"""

import numpy as np
import pytest

from rarescreen.layout import APPLICATION_FEATURES
from rarescreen.queries import streams, training
from tests.support import read, roc_auc, to_pandas, load_valid_vectors

slow = pytest.mark.slow


def query_name(value):
    return getattr(value, "__name__", None)


@pytest.fixture
def run(spark, medium_tables):
    return lambda query: to_pandas(query(spark, medium_tables))


@pytest.fixture(scope="module")
def history(medium_tables):
    return read(medium_tables, "applications").query("fraud_bool in (0, 1)")


def compute_auc(predictions, score_col="score"):
    assert predictions[score_col].between(0, 1).all()
    return roc_auc(predictions.fraud_bool, predictions[score_col])


def check_test_split(result, history):
    assert sorted(result.transaction_id) == sorted(history.transaction_id)
    for _, class_rows in result[result.split != "dropped"].groupby("fraud_bool"):
        assert abs((class_rows.split == "test").sum() - len(class_rows) / 4) <= 1
    return result[result.split == "test"]


def check_undersampled_split(result, history):
    class_counts = result[result.split != "dropped"].fraud_bool.value_counts()
    assert (
        class_counts[1] == history.fraud_bool.sum()
        and class_counts[0] == 10 * class_counts[1]
    )
    assert result[result.split != "test"].iloc[:, 3:].isna().all(axis=None)
    return check_test_split(result, history)


@pytest.mark.parametrize(
    "query, least",
    [
        (training.train_decision_tree, 0.6),
        (training.train_random_forest, 0.8),
        (training.train_adaboost, 0.8),
        (training.train_boosted_trees, 0.82),
        pytest.param(training.train_on_selected_features, 0.78, marks=slow),
    ],
    ids=query_name,
)
def test_model_meets_minimum_holdout_auc(run, history, query, least):
    result = run(query)
    assert compute_auc(check_test_split(result, history)) >= least
    assert (result.predicted == (result.score > 0.5)).all()


def test_class_weighted_model_meets_minimum_recall_at_default_threshold(run, history):
    result = run(training.train_class_weighted)
    class_counts = result[result.split == "train"].fraud_bool.value_counts()
    assert (result.fraud_weight == class_counts[0] / class_counts[1]).all()
    test_set = check_test_split(result, history)
    assert (
        compute_auc(test_set) >= 0.8
        and test_set[test_set.fraud_bool == 1].predicted.mean() >= 0.5
    )


def test_adasyn_boosting_generalises_to_unsampled_rows(run, medium_tables):
    result = run(training.adasyn_boosting_job)
    assert sorted(result.transaction_id) == list(load_valid_vectors(medium_tables)[0])
    assert result.sampled.mean() == pytest.approx(0.3, abs=0.03)
    assert (
        compute_auc(result[result.sampled]) >= 0.8
        and compute_auc(result[~result.sampled]) >= 0.75
    )


@slow
def test_continued_boosting_reduces_log_loss(run):
    result = run(training.continue_boosting_job)
    assert set(zip(result.rounds_before, result.rounds_after)) == {(100, 200)}
    train_set = result[result.sampled]
    score_cols = ("score_before", "score_after")
    loss_before, loss_after = (
        -np.log(1 - abs(train_set.fraud_bool - train_set[col])).mean()
        for col in score_cols
    )
    assert (
        loss_after < loss_before
        and min(compute_auc(result[~result.sampled], col) for col in score_cols) >= 0.75
    )


@slow
def test_csv_to_model_workflow_meets_minimum_auc(run):
    result = run(training.csv_to_model_workflow)
    assert compute_auc(result[~result.sampled]) >= 0.7


@slow
def test_training_without_ids_meets_minimum_auc_on_every_split(run):
    result = run(training.table_without_ids_job)
    assert (
        min(compute_auc(split_rows) for _, split_rows in result.groupby("split"))
        >= 0.78
    )


@slow
@pytest.mark.parametrize(
    "query",
    [
        training.saved_model_scoring,
        training.csv_to_verdict_workflow,
        streams.stream_score_applications,
    ],
    ids=query_name,
)
def test_saved_model_meets_minimum_auc_on_resubmitted_applications(
    run, history, medium_tables, query
):
    result = run(query)
    incoming = read(medium_tables, "incoming_applications")
    is_stream = query is streams.stream_score_applications
    expected_ids = (
        incoming.transaction_id.unique() if is_stream else incoming.transaction_id
    )
    assert sorted(result.transaction_id) == sorted(expected_ids)
    labels = incoming.merge(history[[*APPLICATION_FEATURES, "fraud_bool"]])[
        ["transaction_id", "fraud_bool"]
    ]
    assert compute_auc(result.merge(labels)) >= 0.8


@slow
def test_model_families_are_compared_on_same_undersampled_split(run, history):
    test_set = check_undersampled_split(
        run(training.tree_model_comparison_job), history
    )
    assert compute_auc(test_set, "tree_score") >= 0.58
    assert (
        min(
            compute_auc(test_set, "forest_score"),
            compute_auc(test_set, "boosted_score"),
        )
        >= 0.75
    )


@slow
def test_final_model_has_five_percent_false_positive_rate(run, history):
    test_set = check_undersampled_split(run(training.final_model_job), history)
    assert (
        compute_auc(test_set) >= 0.75
        and (test_set.flagged == (test_set.score >= test_set.threshold)).all()
    )
    assert test_set[test_set.fraud_bool == 0].flagged.mean() == pytest.approx(
        0.05, abs=0.02
    )


@slow
def test_every_sampler_and_model_combination_meets_minimum_auc(run):
    result = run(training.sampler_cross_validation)
    assert len(result) == 75
    assert result.groupby(["sampler", "model_name"]).roc_auc.mean().min() >= 0.75


@slow
@pytest.mark.parametrize(
    "query, candidates, least",
    [
        (training.grid_search_tree, 20, 0.62),
        (training.grid_search_forest, 100, 0.78),
        (training.random_search_boosted, 10, 0.76),
    ],
    ids=query_name,
)
def test_hyperparameter_search_meets_minimum_score(run, query, candidates, least):
    result = run(query).sort_values("rank_no")
    assert np.stack(result.fold_scores).shape == (candidates, 5)
    assert (
        result.mean_score.is_monotonic_decreasing and result.mean_score.max() >= least
    )


@slow
def test_full_study_exports_one_model_meeting_minimum_auc(run):
    result = run(training.full_study_run)
    (best,) = result[result.exported].itertuples()
    assert len(result) == 3 and best.test_auc >= 0.75
