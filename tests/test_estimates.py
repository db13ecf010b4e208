"""Check that approximate queries match the exact values within their error bounds."""

import numpy as np
import pytest

from rarescreen.operators.roc_estimate import estimate_ranking_metrics
from rarescreen.queries import evaluation, profiling, profiling_sql
from tests.support import read, roc_auc, run_sql, to_pandas


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sorted_class_values(table, feature, label):
    values = table.loc[table.fraud_bool == label, feature].to_numpy(float)
    return np.sort(values[np.isfinite(values)])


def rank_error(sorted_values, value, quantile):
    min_rank = sorted_values.searchsorted(value) + 1
    max_rank = sorted_values.searchsorted(value, "right")
    assert min_rank <= max_rank
    target_rank = quantile * len(sorted_values)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_distinct_estimates(spark, data_dir):
    exact = (
        run_sql(profiling_sql.COLUMN_OVERVIEW, data_dir)
        .to_pandas()
        .set_index("column_name")
    )
    estimates = profiling.distinct_counts_approx(spark, data_dir).collect()
    assert {row.column_name for row in estimates} == set(exact.index) - {"id_documents"}
    for name, present_count, estimate in estimates:
        distinct_count = exact.distinct_count[name]
        assert present_count == exact.present_count[name]
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_quartile_estimates(scattered_spark, data_dir):
    table = read(data_dir, "applications")
    estimates = to_pandas(profiling.class_quartiles_approx(scattered_spark, data_dir))
    for key, group in estimates.sort_values("percent").groupby(
        ["feature", "fraud_bool"]
    ):
        values = sorted_class_values(table, *key)
        assert list(group.percent) == [25, 50, 75] and set(group.value_count) == {
            len(values)
        }
        assert group.estimate.is_monotonic_increasing
        for row in group.itertuples():
            assert (
                rank_error(values, row.estimate, row.percent / 100)
                <= 0.001 * len(values) + 1
            )


def test_density_curves(spark, data_dir):
    table = read(data_dir, "applications")
    curves = to_pandas(profiling.class_density(spark, data_dir)).sort_values("point_no")
    assert curves.feature.nunique() >= 15
    for key, curve in curves.groupby(["feature", "fraud_bool"]):
        values = sorted_class_values(table, *key)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values[0] - 3 * bandwidth, values[-1] + 3 * bandwidth, 200)
        kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2)
        density = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        assert np.allclose(curve.bandwidth, bandwidth) and np.allclose(curve.x, x)
        assert np.abs(curve.density - density).max() <= 0.002 * density.max()


def assert_ranking_estimates(estimates, scores):
    scores = scores[scores.fraud_bool.isin([0, 1]) & np.isfinite(scores.score)]
    scores_by_model = {
        name: group
        for name, group in scores.groupby("model_name")
        if group.fraud_bool.nunique() == 2
    }
    assert {row.model_name for row in estimates} == set(scores_by_model)
    for row in estimates:
        group = scores_by_model[row.model_name]
        non_fraud, fraud = (
            sorted_class_values(group, "score", label) for label in (0, 1)
        )
        assert (row.fraud_count, row.other_count) == (len(fraud), len(non_fraud))
        assert abs(row.roc_auc - roc_auc(group.fraud_bool, group.score)) <= 0.002
        assert rank_error(non_fraud, row.cutoff, 0.95) <= 0.001 * len(non_fraud) + 1
        assert (row.fpr, row.recall) == (
            (non_fraud >= row.cutoff).mean(),
            (fraud >= row.cutoff).mean(),
        )


def test_ranking_estimates(spark, data_dir):
    estimates = evaluation.ranking_metrics_approx(spark, data_dir).collect()
    assert_ranking_estimates(estimates, read(data_dir, "model_scores"))


def test_ranking_estimates_with_all_fraud_scores_in_one_narrow_bin(spark):
    scores_df = spark.range(60_000).selectExpr(
        "'model' as model_name",
        "int(id % 20 = 0) as fraud_bool",
        "0.5D + 1e-12 * if(id % 20 = 0, 41000.5D, id) as score",
    )
    estimates = estimate_ranking_metrics(scores_df, ["model_name"]).collect()
    assert_ranking_estimates(estimates, to_pandas(scores_df))
