import numpy as np
import pytest

from rarescreen.models import boosting, split_search, training_set
from rarescreen.models.binning import compute_quantile_edges
from rarescreen.models.boosting import BoostingJob, boost
from rarescreen.models.fitting import continue_boosting, fit
from rarescreen.models.learners import AdaBoost, BoostedTrees
from rarescreen.models.scoring import with_score
from rarescreen.models.training_set import TrainingSet
from tests.support import roc_auc, to_pandas, make_vector_df


def make_synthetic_data(num_rows, seed=0):
    """Generate labelled data with three integer features, a rare flag and a constant.

    Features have low cardinality so that binning preserves every candidate split.
    """
    rng = np.random.default_rng(seed)
    features = np.c_[
        rng.integers(-8, 9, (num_rows, 3)),
        rng.random(num_rows) < 0.1,
        np.ones(num_rows),
    ]
    logits = (
        0.3 * features[:, 0]
        + 0.05 * features[:, 1] * features[:, 2]
        + 2 * features[:, 3]
        - 2
    )
    return features, (rng.logistic(size=num_rows) < logits).astype(int)


@pytest.fixture(scope="module")
def given(spark):
    features, labels = make_synthetic_data(600)
    # A third of the rows share one feature vector, with a mix of both labels.
    features[::3] = features[0]
    return features, labels, make_vector_df(spark, features, labels)


def predict_scores(model, df):
    return (
        to_pandas(with_score(df, model)).sort_values("transaction_id").score.to_numpy()
    )


def all_splits(features):
    return [
        column > threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]


def brute_force_boosting(features, labels, weights, learner):
    def fit_predict_tree(node_mask, residuals, hessians, depth):
        def score_node(mask):
            return residuals[mask].sum() ** 2 / (hessians[mask].sum() + learner.penalty)

        best_score, best_split = score_node(node_mask), None
        for right_mask in all_splits(features) if depth else ():
            children = node_mask & ~right_mask, node_mask & right_mask
            meets_min_weight = all(
                hessians[mask].sum() >= learner.min_child_weight for mask in children
            )
            if meets_min_weight and sum(map(score_node, children)) > best_score * (
                1 + 1e-9
            ):
                best_score, best_split = sum(map(score_node, children)), children
        if best_split:
            return sum(
                fit_predict_tree(child, residuals, hessians, depth - 1)
                for child in best_split
            )
        return (
            node_mask
            * residuals[node_mask].sum()
            / (hessians[node_mask].sum() + learner.penalty)
        )

    odds = (weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)
    margins = np.full(len(labels), np.log(odds))
    for _ in range(learner.n_estimators):
        probs = 1 / (1 + np.exp(-margins))
        derivatives = weights * (labels - probs), weights * probs * (1 - probs)
        margins += learner.learning_rate * fit_predict_tree(
            labels >= 0, *derivatives, learner.max_depth
        )
    return 1 / (1 + np.exp(-margins))


def brute_force_adaboost(features, labels, num_stumps):
    weights, fraud_votes, total_alpha = np.ones(len(labels)), 0.0, 0.0
    for _ in range(num_stumps):

        def fraud_rate(mask):
            return np.average(labels[mask], weights=weights[mask])

        def gini(right_mask):
            children = ~right_mask, right_mask
            return sum(
                weights[c].sum() * fraud_rate(c) * (1 - fraud_rate(c)) for c in children
            )

        right_mask = min(all_splits(features), key=gini)
        predictions = (
            np.where(right_mask, fraud_rate(right_mask), fraud_rate(~right_mask)) > 0.5
        )
        error = np.average(predictions != labels, weights=weights)
        alpha = np.log((1 - error) / error)
        weights *= np.exp(alpha * (predictions != labels))
        fraud_votes = fraud_votes + alpha * predictions
        total_alpha = total_alpha + alpha
    return fraud_votes / total_alpha


def test_boosted_trees_match_exact_greedy_search(given):
    features, labels, df = given
    learner = BoostedTrees(30, 3, learning_rate=0.3, min_child_weight=2)
    model = fit(learner, TrainingSet.of(df, fraud_weight=2.5))
    expected = brute_force_boosting(features, labels, 1 + 1.5 * labels, learner)
    np.testing.assert_allclose(predict_scores(model, df), expected, rtol=1e-9)


def test_adaboost_matches_explicit_sample_reweighting(given):
    features, labels, df = given
    model = fit(AdaBoost(12), TrainingSet.of(df))
    expected = brute_force_adaboost(features, labels, 12)
    np.testing.assert_allclose(predict_scores(model, df), expected, atol=1e-9)


def test_deep_trees_stop_when_no_leaf_can_split_and_match_brute_force(
    given, monkeypatch
):
    features, labels, df = given
    recorded_requests = []

    def sum_leaves_spy(blocks, requests):
        recorded_requests.extend(requests)
        return split_search.sum_leaves(blocks, requests)

    monkeypatch.setattr(boosting, "sum_leaves", sum_leaves_spy)
    learner = BoostedTrees(3, 20, min_child_weight=3)
    model = fit(learner, TrainingSet.of(df))
    expected = brute_force_boosting(features, labels, np.ones(len(labels)), learner)
    np.testing.assert_allclose(predict_scores(model, df), expected, rtol=1e-9)
    assert len(recorded_requests) < 3 * 12


def test_bin_edges_use_all_rows_and_cover_rare_flags(spark):
    flag_exprs = ", ".join(f"double(id % 25000 = {flag})" for flag in range(10))
    df = spark.range(1_000_000).selectExpr(
        "0 as fraud_bool", f"array({flag_exprs}, id) as features"
    )
    (bin_edges,) = compute_quantile_edges([TrainingSet.of(df, width=11)])
    assert list(bin_edges.counts) == [1] * 10 + [31]
    np.testing.assert_allclose(
        bin_edges.values[10:], np.arange(1, 32) * 1e6 / 32, atol=5000
    )


def test_model_is_independent_of_job_batching_partitioning_and_caching(
    spark, given, monkeypatch
):
    df = given[2]
    learner = BoostedTrees(3, 7, min_child_weight=0.1, row_share=0.6, column_share=0.8)
    standalone_model = fit(learner, TrainingSet.of(df))

    def clear_cache_and_sum_leaves(blocks, requests):
        spark.catalog.clearCache()
        return split_search.sum_leaves(blocks, requests)

    monkeypatch.setattr(boosting, "sum_leaves", clear_cache_and_sum_leaves)
    monkeypatch.setattr(training_set, "FEWEST_ROWS_PER_TASK", 10)
    monkeypatch.setattr(split_search, "COLLECTED_BYTES", 0)
    monkeypatch.setattr(split_search, "FAN_IN", 3)
    other_job = BoostingJob(
        AdaBoost(2), TrainingSet.of(df.where("transaction_id < 200"))
    )
    _, batched_model = boost(
        [other_job, BoostingJob(learner, TrainingSet.of(df.repartition(5)))]
    )
    np.testing.assert_allclose(
        predict_scores(batched_model, df),
        predict_scores(standalone_model, df),
        rtol=1e-9,
    )


def test_subsamples_rows_and_columns_per_tree(given):
    train_set = TrainingSet.of(given[2])
    learners = [
        BoostedTrees(8, 3, column_share=0.4),
        BoostedTrees(1, 3, row_share=0.5, seed=1),
        BoostedTrees(1, 3, row_share=0.5, seed=2),
    ]
    column_sampled_model, *row_sampled_models = boost(
        [BoostingJob(learner, train_set) for learner in learners]
    )
    features_per_tree = [
        set(tree.slot[~tree.is_leaf]) for tree in column_sampled_model.trees
    ]
    assert max(map(len, features_per_tree)) == 2 < len(set.union(*features_per_tree))
    assert row_sampled_models[0].state["trees"] != row_sampled_models[1].state["trees"]


def test_warm_start_matches_training_from_scratch(spark, given):
    df = given[2]
    train_set = TrainingSet.of(df)
    learners = [BoostedTrees(num_trees, 2, row_share=0.8) for num_trees in (2, 5)]
    initial_model, full_model = boost(
        [BoostingJob(learner, train_set) for learner in learners]
    )
    resumed_model = continue_boosting(initial_model, train_set, 3)
    assert (
        resumed_model.rounds == 5
        and resumed_model.state["trees"][:2] == initial_model.state["trees"]
    )
    np.testing.assert_allclose(
        predict_scores(resumed_model, df), predict_scores(full_model, df), rtol=1e-9
    )
    with pytest.raises(ValueError, match="takes 5 slots, not 2"):
        continue_boosting(
            initial_model, TrainingSet.of(make_vector_df(spark, [[0, 1]], [1])), 1
        )


def test_edge_case_training_sets_produce_valid_scores(spark):
    cases = {
        "one class": ([[0], [1], [2]], [0, 0, 0]),
        "no signal": ([[7]] * 4, [0, 1, 0, 1]),
        "separable": (
            [[np.nan], [-np.inf], [0], [1], [np.inf]] * 9,
            [0, 0, 0, 1, 1] * 9,
        ),
    }
    dfs = {name: make_vector_df(spark, *case) for name, case in cases.items()}
    train_sets = {name: TrainingSet.of(df) for name, df in dfs.items()}
    jobs = [
        (name, learner)
        for name in cases
        for learner in (AdaBoost(), BoostedTrees(2, 2))
    ]
    models = boost([BoostingJob(learner, train_sets[name]) for name, learner in jobs])
    for (name, learner), model in zip(jobs, models):
        scores = predict_scores(model, dfs[name])
        if name == "no signal":
            assert scores == pytest.approx(0.5)
        elif isinstance(learner, AdaBoost):
            assert list(scores) == cases[name][1]
        else:
            features, labels = map(np.array, cases[name])
            expected = brute_force_boosting(
                features, labels, np.ones(len(labels)), learner
            )
            np.testing.assert_allclose(scores, expected, rtol=1e-9)
        assert model.rounds == (1 if isinstance(learner, AdaBoost) else 2)


def test_rejects_invalid_arguments(given):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet.of(given[2].where("false"))
    with pytest.raises(ValueError, match="max_depth"):
        BoostedTrees(max_depth=0)
    with pytest.raises(ValueError, match="row_share"):
        BoostedTrees(row_share=0)
