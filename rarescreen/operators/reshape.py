"""Row filters and reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import finite_or_null, named, quoted, text_sql
from rarescreen.functions.vectors import as_array, is_valid_vector
from rarescreen.layout import FEATURES, LABEL, MARKER_COLUMN
from rarescreen.runtime import create_small_table


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.filter(named(label).isin(0, 1))


def is_not_sentinel(column: str = MARKER_COLUMN) -> Column:
    """Return true for null or non-negative values; negative values are sentinels for "unknown"."""
    return named(column).isNull() | (named(column) >= 0)


def drop_marked_rows(df: DataFrame, column: str = MARKER_COLUMN) -> DataFrame:
    """Drop entire rows (features and label) where ``column`` holds a negative sentinel."""
    return df.filter(is_not_sentinel(column))


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns``."""
    dtypes = dict(df.dtypes)
    values = (
        finite_or_null(c) if dtypes[c] in ("float", "double") else named(c)
        for c in columns
    )
    return df.filter(reduce(and_, (value.isNotNull() for value in values), F.lit(True)))


def filter_valid_vectors(
    df: DataFrame, vector_size: int | None = None, label: str = LABEL
) -> DataFrame:
    """Keep labelled rows whose vector has ``vector_size`` finite elements.

    Vectors are returned as arrays. ``vector_size`` defaults to the most common size.
    """
    vectors_df = filter_labelled(df, label).withColumns(
        {label: named(label).cast("int"), FEATURES: as_array(df.schema[FEATURES])}
    )
    if vector_size is None:
        vector_size = (
            vectors_df.agg(F.mode(F.array_size(FEATURES), deterministic=True)).first()[
                0
            ]
            or 0
        )
    return vectors_df.filter(is_valid_vector(FEATURES, vector_size))


def unpack_vectors(df: DataFrame, vector_size: int) -> DataFrame:
    """Replace the vector with ``slot_count`` and columns ``f00``, ``f01``, ...; keep all rows."""
    vector = as_array(df.schema[FEATURES])
    other_cols = [named(name) for name in df.columns if name != FEATURES]
    feature_cols = [F.get(vector, i).alias(f"f{i:02d}") for i in range(vector_size)]
    return df.select(
        *other_cols, F.array_size(vector).alias("slot_count"), *feature_cols
    )


def melt(
    df: DataFrame,
    value_exprs: Iterable[str],
    value_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot SQL expressions to (``feature_no``, ``value``) rows for use in a single aggregation.

    Indices are much cheaper grouping and join keys than names; ``name_features`` restores the names.
    """
    array_sql = f"cast(array({', '.join(value_exprs)}) as array<{value_type}>)"
    return df.selectExpr(
        *map(quoted, id_cols), f"posexplode({array_sql}) as (feature_no, value)"
    )


def melt_numeric(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns with ``melt``, replacing non-finite values with null."""
    melted_df = melt(
        df, (f"double({quoted(name)})" for name in columns), "double", id_cols
    )
    return melted_df.withColumn("value", finite_or_null("value"))


def melt_text(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns with ``melt``, casting the values to strings."""
    return melt(df, (f"string({quoted(name)})" for name in columns), "string", id_cols)


def melt_by_class(
    df: DataFrame, columns: Iterable[str], label: str = LABEL
) -> DataFrame:
    """Unpivot labelled rows to label, ``feature_no`` and ``value``, keeping only finite values."""
    return melt_numeric(filter_labelled(df, label), columns, [label]).filter(
        "value is not null"
    )


def name_features(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``feature_no`` with a ``feature`` column holding the original column name."""
    names_sql = f"cast(array({', '.join(map(text_sql, columns))}) as array<string>)"
    feature_sql = f"get({names_sql}, feature_no) as feature"
    select_exprs = [
        feature_sql if name == "feature_no" else quoted(name)
        for name in results.columns
    ]
    return results.selectExpr(*select_exprs)


def fill_missing_features(
    results: DataFrame, columns: Sequence[str], zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``name_features``, adding missing features with 0 in ``zero_fill_cols``, else null."""
    indices_df = create_small_table(
        results.sparkSession, zip(range(len(columns))), "feature_no int"
    )
    joined_df = indices_df.join(results, "feature_no", "left")
    return name_features(
        joined_df.withColumns({c: F.zeroifnull(c) for c in zero_fill_cols}), columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
