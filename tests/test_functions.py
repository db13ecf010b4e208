import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from rarescreen.functions.columns import finite_or_null
from rarescreen.functions.draws import random_int_below, random_uniform
from rarescreen.functions.vectors import category_index, one_hot
from rarescreen.operators.reshape import (
    drop_incomplete_rows,
    unpack_vectors,
    filter_valid_vectors,
)
from rarescreen.runtime import create_small_table
from tests.support import to_pandas


def test_nan_and_infinity_are_treated_as_null_with_special_column_names(spark):
    values = [1.5, -2.0, None, math.nan, math.inf, -math.inf]
    df = create_small_table(spark, ([value] for value in values), "x double").toDF(
        "a.b `c`"
    )
    assert [row[0] for row in df.select(finite_or_null("a.b `c`")).collect()] == [
        1.5,
        -2.0,
    ] + [None] * 4
    assert drop_incomplete_rows(df, df.columns).count() == 2


def test_random_draws_are_uniform_and_independent_across_salts_and_seeds(spark):
    draws = to_pandas(
        spark.range(20_000).select(
            "id",
            random_uniform(42, "a", "id").alias("first"),
            random_uniform(42, "b", "id").alias("other_purpose"),
            random_uniform(43, "a", "id").alias("other_seed"),
            random_int_below(5, 42, "c", "id").alias("die"),
        )
    )
    assert 0 <= draws["first"].min() and draws["first"].max() < 1
    assert np.abs(np.sort(draws["first"]) - np.linspace(0, 1, len(draws))).max() < 0.015
    assert np.abs(draws.corr().to_numpy() - np.eye(5)).max() < 0.03
    assert np.abs(np.bincount(draws.die) - 4000).max() < 250


def test_one_hot_returns_zeros_for_null_and_unseen_values(spark):
    df = create_small_table(spark, [["b"], [""], ["B"], [None]], "x string")
    encoded = df.select(
        one_hot(category_index(F.col("x"), ["", "a", "b"]), 3)
    ).collect()
    assert [row[0] for row in encoded] == [[0, 0, 1], [1, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_ml_vectors_are_handled_like_arrays(spark):
    vectors = [Vectors.dense(1, 2), Vectors.sparse(2, {1: 3}), Vectors.dense(4), None]
    df = spark.createDataFrame(
        [(1, vector) for vector in vectors], ["fraud_bool", "features"]
    )
    assert [row.features for row in filter_valid_vectors(df).collect()] == [
        [1, 2],
        [0, 3],
    ]
    assert [tuple(row)[1:] for row in unpack_vectors(df, 2).collect()] == [
        (2, 1, 2),
        (2, 0, 3),
        (1, 4, None),
        (None, None, None),
    ]
