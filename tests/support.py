"""Shared test helpers: table assertions, SQL execution and brute-force reference implementations."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from rarescreen.runtime import create_small_table


def read(data_dir, table_name) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(query, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and rounding errors in doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    approx_cols = [field.name for field in actual.schema if "double" in str(field.type)]
    exact_cols = [name for name in actual.column_names if name not in approx_cols]

    def sort_key(row):
        return [str(_normalise_value(row[name])) for name in exact_cols + approx_cols]

    for left, right in zip(
        *(sorted(t.to_pylist(), key=sort_key) for t in (actual, expected))
    ):
        assert [left[name] for name in exact_cols] == [
            right[name] for name in exact_cols
        ]
        for name in approx_cols:
            if not _is_close(left[name], right[name]):
                pytest.fail(f"{name} differs:\n{left}\n{right}")


def _normalise_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.6e}"
    if isinstance(value, list):
        return [_normalise_value(item) for item in value]
    return value.timestamp() if hasattr(value, "timestamp") else value


def _is_close(left, right):
    if left is None or right is None:
        return left is right
    if isinstance(left, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)


def make_vector_df(spark, features, labels, ids=None) -> DataFrame:
    ids = range(len(features)) if ids is None else ids
    rows = zip(map(int, ids), map(int, labels), np.asarray(features, float).tolist())
    schema = "transaction_id bigint, fraud_bool int, features array<double>"
    return create_small_table(spark, rows, schema)


def load_valid_vectors(data_dir):
    """Return the IDs, labels and features of complete, labelled vectors, sorted by ID."""
    pdf = read(data_dir, "feature_vectors").sort_values("transaction_id")
    is_complete = pdf.features.map(
        lambda v: v is not None and np.isfinite(v).sum() == len(v) == 20
    )
    pdf = pdf[is_complete & pdf.fraud_bool.isin([0, 1])]
    return (
        pdf.transaction_id.to_numpy(),
        pdf.fraud_bool.to_numpy(int),
        np.stack(pdf.features),
    )


def brute_force_neighbours(query_points, query_ids, base_points, base_ids, k):
    """Map each query ID to its k nearest neighbours as (distance, ID) pairs, excluding itself."""
    neighbours = {}
    for point, query_id in zip(query_points, query_ids):
        distances = np.sqrt(np.square(base_points - point).cumsum(axis=1)[:, -1])
        nearest = [
            i
            for i in np.lexsort((base_ids, distances))[: k + 1]
            if base_ids[i] != query_id
        ]
        neighbours[query_id] = [(distances[i], base_ids[i]) for i in nearest[:k]]
    return neighbours


def roc_auc(labels, scores):
    is_positive = np.asarray(labels) == 1
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )
