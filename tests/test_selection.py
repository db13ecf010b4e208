import logging

import numpy as np
import pandas as pd
import pytest
from rarescreen.queries import selection, selection_sql
from rarescreen.runtime import create_small_table
from tests.support import read, run_sql, to_pandas


def reference_mutual_info(values, labels, draws):
    """Compute a reference k-NN mutual information estimate, averaged over random noise draws."""
    rng = np.random.default_rng(0)
    digamma = (
        np.r_[np.nan, 0, np.cumsum(1 / np.arange(1, len(values)))] - np.euler_gamma
    )
    values = values - np.median(values)
    min_gap = np.diff(np.unique(values)).min()
    estimates = []
    for _ in range(draws):
        jittered = values + rng.normal(size=len(values)) * min_gap * 1e-3
        all_values, total = np.sort(jittered), 0.0
        for label in (0, 1):
            class_values = np.sort(jittered[labels == label])
            padded = np.pad(class_values, 3, constant_values=np.inf)
            distances = np.abs(
                np.lib.stride_tricks.sliding_window_view(padded, 7)
                - class_values[:, None]
            )
            radius = np.sort(distances, axis=1)[:, 3]
            radius += 2 * np.spacing(np.abs(class_values) + radius)
            start_idx = all_values.searchsorted(class_values - radius)
            counts_in_radius = (
                all_values.searchsorted(class_values + radius, "right") - start_idx
            )
            total += (digamma[len(class_values)] + digamma[counts_in_radius - 1]).sum()
        estimates.append(digamma[len(values)] + digamma[3] - total / len(values))
    return max(np.mean(estimates), 0)


@pytest.fixture(scope="module")
def features():
    rng = np.random.default_rng(1)
    labels = (rng.random(3000) < 0.05).astype(np.int32)
    continuous = rng.normal(size=3000) + 1.5 * labels
    return pd.DataFrame(
        {
            "fraud_bool": labels,
            "smooth": continuous,
            "separated": rng.random(3000) + 5 * labels * (rng.random(3000) < 0.98),
            "tenths": continuous.round(1),
            "hundredths": continuous.round(2),
            "mostly_zero": np.where(rng.random(3000) < 0.6, 0, continuous),
            "rarely_known": np.where(
                (labels == 0) | (labels.cumsum() <= 3), continuous, np.nan
            ),
            "unknown": np.nan,
        }
    )


def test_knn_mutual_info_matches_reference(spark, medium_tables):
    applications = read(medium_tables, "applications")
    scores = to_pandas(selection.mutual_info_knn(spark, medium_tables)).sort_values(
        "rank_no"
    )
    assert list(scores.selected) == [True] * 15 + [False] * 2
    assert scores.mutual_info.is_monotonic_decreasing
    for row in scores.itertuples():
        values, labels = (
            applications[[row.feature, "fraud_bool"]].dropna().to_numpy(float).T
        )
        assert row.value_count == len(values)
        expected = reference_mutual_info(values, labels, draws=10)
        assert abs(row.mutual_info - expected) <= 0.2 / np.sqrt(len(values))


def test_tree_importances_identify_informative_features(spark, medium_tables):
    result = to_pandas(selection.tree_importances(spark, medium_tables)).set_index(
        "feature"
    )
    importance = result.sort_values("rank_no").importance
    assert importance.sum() == pytest.approx(1) and importance.is_monotonic_decreasing
    assert importance["device_fraud_count"] == importance.min() == 0
    assert (result.selected == (result.importance >= importance.mean())).all()
    signal = importance[["name_email_match", "email_age_days", "requested_limit"]]
    noise = importance[["velocity_4w", "branch_count_8w", "days_since_request"]]
    assert signal.sum() > noise.sum()


def test_feature_selection_reports_all_criteria_per_feature(
    spark, awkward_tables, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "rarescreen"):
        result = to_pandas(selection.feature_selection_job(spark, awkward_tables))
    assert all(
        f"features by {s}" in caplog.text for s in ("chi2", "mutual_info", "importance")
    )

    labelled = run_sql(
        "SELECT * FROM applications WHERE fraud_bool IN (0, 1)", awkward_tables
    )
    labelled.to_pandas(types_mapper=pd.ArrowDtype).to_parquet(
        tmp_path / "applications.parquet"
    )
    variances, correlated_pairs, chi2 = (
        run_sql(statement, tmp_path).to_pandas()
        for statement in (
            selection_sql.VARIANCES,
            selection_sql.HIGHLY_CORRELATED_PAIRS,
            selection_sql.CHI2_FEATURE_SCORES,
        )
    )

    def get_features(mask):
        return set(result.feature[mask])

    assert sorted(result.feature) == sorted(variances.feature) and result.notna().all(
        axis=None
    )
    assert get_features(result.kind == "constant") == set(
        variances.feature[variances.is_constant]
    )
    assert get_features(result.correlated) == {
        *correlated_pairs.feature_a,
        *correlated_pairs.feature_b,
    }
    assert get_features(result.by_chi2) == set(chi2.feature[chi2.selected])
    assert get_features(result.by_mutual_info) == get_features(
        result.kind == "continuous"
    )
    assert result.importance.sum() == pytest.approx(1)
    assert not result.importance[result.kind == "constant"].any()
