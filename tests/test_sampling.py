import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarescreen.errors import ResamplingError
from rarescreen.operators import oversampling, sampling
from rarescreen.operators.summaries import class_sizes
from rarescreen.queries import sampling as queries
from tests.support import assert_same_rows, read, to_pandas


def make_labelled_df(spark, non_fraud_count, fraud_count):
    df = spark.range(non_fraud_count + fraud_count)
    return df.selectExpr(
        "id as transaction_id", f"int(id < {fraud_count}) as fraud_bool", "-id as x"
    )


def test_samples_are_subsets_with_expected_fraction_per_class(spark, medium_tables):
    for query, table_name, fraction in [
        (queries.stratified_sample, "applications", 0.1),
        (queries.uniform_sample, "feature_vectors", 0.3),
    ]:
        source_df = spark.read.parquet(f"{medium_tables}/{table_name}.parquet")
        sample_df = query(spark, medium_tables)
        assert sample_df.exceptAll(source_df).isEmpty()
        sample_counts = dict(sample_df.groupBy("fraud_bool").count().collect())
        for label, size in source_df.groupBy("fraud_bool").count().collect():
            assert (
                abs(sample_counts.get(label, 0) - fraction * size)
                <= 1.5 * math.sqrt(size) + 1
            )


def test_sample_by_class_supports_per_class_fractions(spark):
    df = make_labelled_df(spark, 4000, 100).withColumn(
        "fraud_bool", F.expr("nullif(fraud_bool, 1)")
    )
    sample_df = sampling.sample_by_class(df, {0: 0.25, None: 1.0})
    sample_counts = dict(sample_df.groupBy("fraud_bool").count().collect())
    assert sample_counts[None] == 100 and abs(sample_counts[0] - 1000) < 100


def test_rejects_invalid_arguments(applications):
    with pytest.raises(ValueError, match="label column"):
        sampling.sample_by_class(applications.drop("fraud_bool"))
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(applications, 1.5)
    with pytest.raises(ValueError, match="at least 2 folds"):
        sampling.deal_folds(applications, 1)


@pytest.mark.parametrize(
    "others, frauds", [(0, 0), (1, 0), (3, 2), (998, 43), (60_003, 2_501)]
)
def test_splits_and_folds_have_exact_sizes(spark, others, frauds):
    df = make_labelled_df(spark, others, frauds)
    test_size = math.ceil((others + frauds) / 4)
    assert sampling.split_at_random(df).where("split = 'test'").count() == test_size

    sizes = class_sizes(sampling.split_by_class(df).where("split = 'test'"))
    assert sizes[0] + sizes[1] == test_size
    assert abs(sizes[1] - test_size * frauds / max(others + frauds, 1)) <= 0.5

    folds = to_pandas(sampling.deal_folds(df))
    for subset in (folds, folds[folds.fraud_bool == 0], folds[folds.fraud_bool == 1]):
        counts = np.bincount(subset.fold_no, minlength=5)
        assert len(counts) == 5 and np.ptp(counts) <= 1


def test_multi_pass_cutoff_search_produces_same_folds(spark, monkeypatch):
    df = make_labelled_df(spark, 5000, 300)
    expected_df = sampling.deal_folds(df)
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "_LISTED_DRAWS", 2)
    assert_same_rows(sampling.deal_folds(df), expected_df)


@pytest.mark.parametrize(
    "query, column, share",
    [
        (queries.train_test_split, "split = 'test'", 0.25),
        (queries.stratified_split, "split = 'test'", 0.25),
        (queries.stratified_folds, "fold_no = 3", 0.2),
        (queries.random_undersample, "kept", 0.08),
    ],
)
def test_assignments_cover_labelled_rows_and_are_independent_of_id_order(
    spark, medium_tables, query, column, share
):
    result = to_pandas(
        query(spark, medium_tables).selectExpr("transaction_id", f"{column} as hit")
    )
    labelled = read(medium_tables, "applications").dropna(subset="fraud_bool")
    assert sorted(result.transaction_id) == sorted(labelled.transaction_id)
    for chunk in np.array_split(result.sort_values("transaction_id").hit.to_numpy(), 5):
        assert abs(chunk.mean() - share) < 0.035


@pytest.mark.parametrize(
    "operator",
    [
        sampling.sample_by_class,
        sampling.split_at_random,
        sampling.split_by_class,
        sampling.deal_folds,
        oversampling.oversample_at_random,
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, operator):
    df = make_labelled_df(spark, 900, 60)
    result_df = operator(df)
    assert_same_rows(operator(df.orderBy("x").repartition(7)), result_df)
    assert not operator(df, seed=7).exceptAll(result_df).isEmpty()


def test_random_oversample_samples_with_replacement(spark, medium_tables):
    result = to_pandas(queries.random_oversample(spark, medium_tables))
    assert result.fraud_bool.mean() == 0.5
    duplicate_counts = result[result.added].transaction_id.value_counts()
    assert 0.7 < duplicate_counts.var() / duplicate_counts.mean() < 1.3


@pytest.mark.parametrize("sampler", [oversampling.oversample_at_random])
def test_missing_class_raises_resampling_error(spark, sampler):
    with pytest.raises(ResamplingError, match="no row has fraud_bool 1"):
        sampler(make_labelled_df(spark, 10, 0))


def test_sampling_stored_test_rows_preserves_feature_values(
    spark, small_tables, applications
):
    sample_df = queries.stored_test_rows_draw(spark, small_tables)
    result = to_pandas(sample_df)
    assert (
        sorted(result.draw_no) == list(range(1, 101))
        and result.transaction_id.is_unique
    )
    assert set(result.stored_rows) == {
        math.ceil(sum(class_sizes(applications).values()) / 4)
    }
    features_df = sample_df.drop("draw_no", "stored_rows")
    assert len(features_df.columns) == 30 and "fraud_bool" not in features_df.columns
    assert features_df.exceptAll(applications.select(features_df.columns)).isEmpty()
