import logging
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from rarescreen.errors import ResamplingError
from rarescreen.layout import CODED_FEATURES, CONTINUOUS_FEATURES, TEXT_FEATURES
from rarescreen.operators import oversampling
from rarescreen.queries import rebalancing
from rarescreen.runtime import create_small_table
from tests.support import (
    brute_force_neighbours,
    read,
    to_pandas,
    load_valid_vectors,
    make_vector_df,
)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_clusters_df(spark, non_fraud_count, fraud_count, separation=0.0):
    labels = np.r_[np.zeros(non_fraud_count), np.ones(fraud_count)]
    points = (
        np.random.default_rng(0).normal(size=(len(labels), 3))
        + separation * labels[:, None]
    )
    return make_vector_df(spark, points, labels)


def assert_valid_oversampling(original, synthetic, parent_ids, data_dir):
    """Assert originals are unchanged and synthetic rows lie between a parent and a fraud neighbour."""
    ids, labels, points = load_valid_vectors(data_dir)
    original = original.sort_values("transaction_id")
    assert list(original.transaction_id) == list(ids) and list(
        original.fraud_bool
    ) == list(labels)
    assert np.array_equal(np.stack(original.features), points)
    assert original.gap.isna().all() and original.neighbour_id.isna().all()

    fraud = points[labels == 1], ids[labels == 1]
    nearest = brute_force_neighbours(*fraud, *fraud, 5)
    neighbour_ranks = [
        [candidate_id for _, candidate_id in nearest[parent_id]].index(neighbour_id)
        for parent_id, neighbour_id in zip(parent_ids, synthetic.neighbour_id)
    ]
    assert np.abs(
        np.bincount(neighbour_ranks) - len(neighbour_ranks) / 5
    ).max() < 2 * np.sqrt(len(neighbour_ranks))
    gap = synthetic.gap.to_numpy()[:, None]
    assert (
        0 <= gap.min()
        and gap.max() < 1
        and abs(gap.mean() - 0.5) < 1.5 / np.sqrt(len(gap))
    )
    start, end = (
        points[ids.searchsorted(endpoint_ids)]
        for endpoint_ids in (parent_ids, synthetic.neighbour_id)
    )
    assert np.array_equal(np.stack(synthetic.features), start + gap * (end - start))
    assert (synthetic.fraud_bool == 1).all()


def test_smote(spark, data_dir):
    resampled = to_pandas(rebalancing.smote(spark, data_dir))
    synthetic = resampled[resampled.synthetic]
    assert_valid_oversampling(
        resampled[~resampled.synthetic], synthetic, synthetic.parent_id, data_dir
    )
    assert resampled.fraud_bool.sum() == 7 * (resampled.fraud_bool == 0).sum() // 10
    assert synthetic.transaction_id.isna().all()


def test_adasyn(spark, data_dir):
    resampled = to_pandas(rebalancing.adasyn(spark, data_dir))
    synthetic = resampled[resampled.child_no > 0]
    assert_valid_oversampling(
        resampled[resampled.child_no == 0],
        synthetic,
        synthetic.transaction_id,
        data_dir,
    )

    ids, labels, points = load_valid_vectors(data_dir)
    non_fraud_ids = set(ids[labels == 0])
    nearest = brute_force_neighbours(
        points[labels == 1], ids[labels == 1], points, ids, 5
    )
    weights = {
        parent_id: sum(neighbour_id in non_fraud_ids for _, neighbour_id in neighbours)
        for parent_id, neighbours in nearest.items()
    }
    target_count = 3 * len(non_fraud_ids) // 10 - len(nearest)
    total_weight = sum(weights.values())
    assert sorted(zip(synthetic.transaction_id, synthetic.child_no)) == [
        (parent_id, i + 1)
        for parent_id, weight in weights.items()
        for i in range(round(Fraction(weight * target_count, total_weight)))
    ]


def test_adasyn_handles_extreme_skew_to_one_parent(spark):
    non_fraud_points = np.random.default_rng(0).normal(size=(9000, 1))
    points = np.r_[non_fraud_points, 100 + np.arange(6)[:, None], [[0.0]]]
    resampled_df = oversampling.adasyn(
        make_vector_df(spark, points, np.arange(9007) >= 9000)
    )
    synthetic = to_pandas(resampled_df.where("child_no > 0"))
    assert set(synthetic.transaction_id) == {9006}
    assert sorted(synthetic.child_no) == list(range(1, 2700 - 7 + 1))


def test_smote_nc(spark, medium_tables):
    continuous_cols = list(CONTINUOUS_FEATURES)
    nominal_cols = [*TEXT_FEATURES, *CODED_FEATURES]
    table = read(medium_tables, "applications").set_index("transaction_id").sort_index()
    table = table.dropna(subset=["fraud_bool", *continuous_cols, *nominal_cols])
    fraud = table[table.fraud_bool == 1]
    synthetic = to_pandas(rebalancing.smote_nc(spark, medium_tables))
    assert len(synthetic) == len(table) - 2 * len(fraud)

    numeric = fraud[continuous_cols].to_numpy(float)
    categorical = fraud[nominal_cols].to_numpy()
    mismatch_counts = (categorical[:, None] != categorical).sum(axis=2)
    squared_distances = np.square(numeric[:, None] - numeric).sum(axis=2)
    squared_distances += np.median(
        numeric.std(axis=0)
    ) ** 2 * mismatch_counts + np.diag([np.inf] * len(fraud))
    nearest = squared_distances.argsort(axis=1, kind="stable")[:, :5]

    parent_idx, neighbour_idx = map(
        fraud.index.get_indexer, (synthetic.parent_id, synthetic.neighbour_id)
    )
    assert (nearest[parent_idx] == neighbour_idx[:, None]).any(axis=1).all()
    gap = synthetic.gap.to_numpy()[:, None]
    interpolated = numeric[parent_idx] + gap * (
        numeric[neighbour_idx] - numeric[parent_idx]
    )
    assert np.array_equal(synthetic[continuous_cols], interpolated)
    for neighbours, values in zip(
        nearest[parent_idx], synthetic[nominal_cols].to_numpy()
    ):
        for votes, value in zip(map(Counter, categorical[neighbours].T), values):
            assert votes[value] == max(votes.values())


def test_smote_nc_treats_null_as_category_and_keeps_original_rows(spark):
    rows = [(i, int(i < 8), None if i < 7 else "a", i * i) for i in range(20)]
    df = create_small_table(
        spark, rows, "transaction_id bigint, fraud_bool int, kind string, size int"
    )
    resampled = to_pandas(oversampling.smote_nc(df, ["size"], ["kind"]))
    assert (~resampled.synthetic).sum() == 20 and resampled.fraud_bool.mean() == 0.5
    assert resampled[resampled.synthetic].kind.isna().all()


def test_approximate_near_miss_closely_matches_exact(spark, medium_tables):
    exact = to_pandas(rebalancing.near_miss(spark, medium_tables))
    approx = to_pandas(rebalancing.near_miss_approx(spark, medium_tables))
    assert sorted(approx.transaction_id) == list(load_valid_vectors(medium_tables)[0])
    assert approx.kept.sum() == len(exact) and approx[approx.fraud_bool == 1].kept.all()
    selected_non_fraud = approx[approx.kept & (approx.fraud_bool == 0)]
    assert selected_non_fraud.transaction_id.isin(exact.transaction_id).mean() >= 0.97


@pytest.mark.parametrize(
    "sampler, others, frauds, apart, message",
    [
        (oversampling.smote, 100, 5, 0, "at least 6 fraud rows"),
        (oversampling.smote, 100, 71, 0, "already exceed"),
        (oversampling.adasyn, 100, 5, 0, "at least 6 fraud rows"),
        (oversampling.adasyn, 100, 30, 0, "already at 0.3"),
        (oversampling.adasyn, 100, 10, 50, "nothing to go by"),
    ],
)
def test_infeasible_oversampling_raises_descriptive_error(
    spark, sampler, others, frauds, apart, message
):
    with pytest.raises(ResamplingError, match=message):
        sampler(make_clusters_df(spark, others, frauds, apart))


@pytest.mark.parametrize("frauds, message", [(5, "at least 6"), (11, "already exceed")])
def test_smote_nc_rejects_too_few_or_too_many_fraud_rows(spark, frauds, message):
    df = make_clusters_df(spark, 10, frauds).selectExpr(
        "transaction_id", "fraud_bool", "features[0] as x"
    )
    with pytest.raises(ResamplingError, match=message):
        oversampling.smote_nc(df, ["x"], [])
