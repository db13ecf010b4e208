"""Sampling, train/test splits, cross-validation folds and random class rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarescreen.layout import ID, LABEL
from rarescreen.operators import sampling
from rarescreen.operators.oversampling import oversample_at_random
from rarescreen.operators.reshape import filter_labelled
from rarescreen.operators.undersampling import mark_undersample
from rarescreen.plans.deployment import draw_test_rows, store_test_rows
from rarescreen.queries import tables
from rarescreen.runtime import new_scratch_path
from rarescreen.sources.tables import read_table


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% sample of the applications, stratified by class."""
    return sampling.sample_by_class(tables.scan_applications(spark, data_dir), 0.1)


def uniform_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30% sample of the stored feature vectors used as training input."""
    return sampling.sample_rows(read_table(spark, data_dir, "feature_vectors"), 0.3)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled applications, holding out exactly 25% for testing."""
    labelled_df = filter_labelled(tables.scan_applications(spark, data_dir))
    return sampling.split_at_random(labelled_df).select(ID, LABEL, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the applications into training and test sets with the same fraud rate."""
    df = tables.scan_applications(spark, data_dir)
    return sampling.split_by_class(df).select(ID, LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the applications to five shuffled folds, stratified by class."""
    df = tables.scan_applications(spark, data_dir)
    return sampling.deal_folds(df).select(ID, LABEL, "fold_no")


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows kept by randomly undersampling the majority class to the minority class size."""
    return mark_undersample(tables.scan_applications(spark, data_dir)).select(
        ID, LABEL, "kept"
    )


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the labelled applications by randomly duplicating minority class rows."""
    oversampled_df = oversample_at_random(tables.scan_applications(spark, data_dir))
    return oversampled_df.selectExpr(ID, LABEL, "copy_no > 0 as added")


def stored_test_rows_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the test set as a named table, overwrite it to simulate a rerun and sample 100 rows."""
    split_df = sampling.split_by_class(tables.scan_applications(spark, data_dir))
    test_df = split_df.filter("split = 'test'").drop("split")
    table_name = tables.unique_table_name()
    location = new_scratch_path(spark, "test-rows")
    store_test_rows(test_df, table_name, location)
    store_test_rows(test_df, table_name, location)
    return draw_test_rows(spark, table_name, count=100)
