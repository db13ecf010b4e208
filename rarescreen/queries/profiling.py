"""Data profiling of the applications, overall and by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, IntegralType

from rarescreen.operators import distributions, summaries
from rarescreen.operators.roles import (
    find_continuous_features,
    infer_numeric_roles,
    build_role_table,
    infer_type_roles,
)
from rarescreen.plans.exploration import (
    described_categories,
    described_numbers,
    explore,
)
from rarescreen.queries import tables
from rarescreen.runtime import new_scratch_path


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis; return each column's type, missing and distinct counts."""
    df = tables.read_applications(spark, data_dir)
    return explore(df, new_scratch_path(spark, "exploration"))["columns"]


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five applications with the lowest IDs."""
    return summaries.preview(tables.scan_applications(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's role from its data type and cardinality."""
    return build_role_table(tables.read_applications(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and proportion of each fraud label value."""
    return summaries.class_distribution(tables.scan_applications(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical feature values by frequency to expose sentinel values and misspellings."""
    df = tables.read_applications(spark, data_dir)
    roles = infer_type_roles(df)
    integer_cols = [
        c for c in roles.numbers if isinstance(df.schema[c].dataType, IntegralType)
    ]
    coded_cols = [
        name
        for name, role in infer_numeric_roles(df, integer_cols).items()
        if role != "continuous"
    ]
    return summaries.rank_values_by_frequency(df, roles.text + coded_cols)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    df = tables.read_applications(spark, data_dir)
    return summaries.describe_numbers(df, described_numbers(df))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each string and boolean column."""
    df = tables.read_applications(spark, data_dir)
    return summaries.describe_text(df, described_categories(df))


def missing_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's missing (null or NaN) and negative values per class."""
    df = tables.read_applications(spark, data_dir)
    return summaries.missing_values_by_class(df, infer_type_roles(df).features)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous feature's histogram per class, using 50 shared bins."""
    df = tables.read_applications(spark, data_dir)
    return distributions.histograms(df, find_continuous_features(df))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each continuous feature's smoothed density per class at 200 points."""
    df = tables.read_applications(spark, data_dir)
    return distributions.density_curves(df, find_continuous_features(df))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each continuous feature per class.

    Outliers are counted, not removed.
    """
    df = tables.read_applications(spark, data_dir)
    return distributions.box_plots(df, find_continuous_features(df))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scalar column's distinct count in a single scan."""
    df = tables.read_applications(spark, data_dir)
    nested_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    return summaries.estimate_distinct_counts(df.drop(*nested_cols))


def class_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's quartiles per class in a single scan."""
    df = tables.read_applications(spark, data_dir)
    return distributions.estimate_percentiles(df, infer_type_roles(df).numbers)
