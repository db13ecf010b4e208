"""Feature selection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarescreen.models.importance import rank_by_importance
from rarescreen.operators import selection
from rarescreen.operators.correlation import correlations, strong_pairs
from rarescreen.operators.mutual_information import (
    binned_information,
    neighbour_information,
)
from rarescreen.operators.reshape import is_not_sentinel
from rarescreen.operators.roles import (
    find_continuous_features,
    infer_numeric_roles,
    infer_type_roles,
)
from rarescreen.plans.feature_selection import select_features
from rarescreen.queries import tables
from rarescreen.runtime import new_scratch_path


def feature_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five feature selection methods and return their results for each encoded feature."""
    return select_features(
        tables.read_applications(spark, data_dir), new_scratch_path(spark, "selection")
    )


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encoded feature's variance; zero-variance features carry no information."""
    return selection.feature_variances(tables.read_applications(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of continuous features."""
    df = tables.read_applications(spark, data_dir)
    return correlations(df, find_continuous_features(df))


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated, potentially redundant feature pairs, strongest first."""
    return strong_pairs(correlation_matrix(spark, data_dir))


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by chi-squared score against the label and select the top 15."""
    df = tables.read_applications(spark, data_dir)
    roles = infer_type_roles(df)
    coded_cols = [
        c
        for c, role in infer_numeric_roles(df, roles.numbers).items()
        if role == "categorical"
    ]
    scores = selection.chi2_feature_scores(
        df, coded_cols, roles.text, use=is_not_sentinel()
    )
    return selection.select_top_k(scores, "chi2")


def chi2_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of independence between each string column and the label."""
    df = tables.read_applications(spark, data_dir)
    return selection.chi2_independence_test(df, infer_type_roles(df).text)


def mutual_info_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continuous features by mutual information with the label, using a k-NN estimator."""
    df = tables.read_applications(spark, data_dir)
    scores = neighbour_information(df, find_continuous_features(df))
    return selection.select_top_k(scores, "mutual_info")


def mutual_info_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continuous features by mutual information with the label, using decile bins."""
    df = tables.read_applications(spark, data_dir)
    return selection.select_top_k(
        binned_information(df, find_continuous_features(df)), "mutual_info"
    )


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all encoded features by their importance in a randomised tree ensemble."""
    return rank_by_importance(tables.read_applications(spark, data_dir))
