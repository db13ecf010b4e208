"""Column profiling: table shape, missing values, distinct counts, frequencies and moments."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rarescreen.functions.columns import named, present_sql, quoted
from rarescreen.layout import ID, LABEL
from rarescreen.operators.ordering import with_rank
from rarescreen.operators.quantiles import QUARTILES, BinnedValues
from rarescreen.operators.reshape import (
    fill_missing_features,
    melt,
    melt_numeric,
    melt_text,
    name_features,
)
from rarescreen.operators.roles import distinct_counts
from rarescreen.runtime import materialize, create_small_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


class NumericStats(NamedTuple):
    """Summary statistics of a column's finite values; all but ``count`` are None if it has none."""

    count: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    std_dev: float | None = None

    @property
    def varies(self) -> bool:
        return self.low != self.high


def number_stats(rows: DataFrame, columns: Sequence[str]) -> dict[str, NumericStats]:
    """Compute each column's count, min, max, mean and sample standard deviation in one pass."""
    aggregates = [
        agg_fn("value") for agg_fn in (F.count, F.min, F.max, F.avg, F.stddev_samp)
    ]
    summary_df = melt_numeric(rows, columns).groupBy("feature_no").agg(*aggregates)
    stats_by_column = {
        columns[idx]: NumericStats(*stats) for idx, *stats in summary_df.collect()
    }
    return {name: stats_by_column.get(name, NumericStats()) for name in columns}


def class_sizes(rows: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return dict(
        enumerate(rows.agg(*(F.count_if(named(label) == c) for c in (0, 1))).first())
    )


def preview(rows: DataFrame, num_rows: int = 5, id_col: str = ID) -> DataFrame:
    """Return the first rows ordered by id, or by row hash if there is no id column."""
    row_hash = F.xxhash64(F.to_json(F.struct(*map(named, rows.columns))))
    return rows.orderBy(named(id_col) if id_col in rows.columns else row_hash).limit(
        num_rows
    )


def column_overview(rows: DataFrame) -> DataFrame:
    """Return each column's position, type, missing and exact distinct counts, and table shape."""
    schema_df = create_small_table(
        rows.sparkSession,
        (
            (name, position, dtype)
            for position, (name, dtype) in enumerate(rows.dtypes, start=1)
        ),
        "feature string, column_no int, data_type string",
    )
    counts_df = schema_df.join(distinct_counts(rows), "feature", "left").fillna(0)
    return counts_df.select(
        F.col("feature").alias("column_name"),
        "column_no",
        "data_type",
        "row_count",
        F.lit(len(rows.columns)).alias("column_count"),
        "present_count",
        (F.col("row_count") - F.col("present_count")).alias("missing_count"),
        "distinct_count",
    )


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``present_count`` and HyperLogLog ``distinct_estimate``."""
    hash_exprs = (
        f"nvl2({expr}, xxhash64({expr}), null)"
        for expr in map(present_sql, rows.schema)
    )
    sketch = F.hll_sketch_agg("value", _SKETCH_BITS)
    estimates_df = (
        melt(rows, hash_exprs, "bigint")
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("present_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )
    filled_df = fill_missing_features(
        estimates_df, rows.columns, ["present_count", "distinct_estimate"]
    )
    return filled_df.withColumnRenamed("feature", "column_name")


def class_distribution(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the ``row_count`` and ``share`` of each label value, including null."""
    counts_df = materialize(rows.groupBy(label).agg(F.count("*").alias("row_count")))
    total = counts_df.agg(F.sum("row_count")).scalar()
    return counts_df.withColumn("share", F.col("row_count") / total)


def value_frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``feature`` and ``value`` (as a string), including nulls."""
    return name_features(_frequencies_by_feature_no(rows, columns), columns)


def rank_values_by_frequency(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's non-null values by descending ``row_count``, adding ``rank_no``."""
    counts_df = value_frequencies(rows, columns).filter("value is not null")
    return with_rank(counts_df, [F.desc("row_count"), "value"], ["feature"]).select(
        "feature",
        F.col("value").alias("value_text"),
        "row_count",
        F.col("rank_no").cast("int"),
    )


def describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count, mode and mode frequency."""
    most_frequent = F.min(F.struct(-F.col("row_count"), "value"))
    summary_df = (
        _frequencies_by_feature_no(rows, columns)
        .filter("value is not null")
        .groupBy("feature_no")
        .agg(
            F.sum("row_count").alias("value_count"),
            F.count("*").alias("distinct_count"),
            most_frequent["value"].alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    filled_df = fill_missing_features(
        summary_df, columns, ["value_count", "distinct_count"]
    )
    return filled_df.withColumnRenamed("feature", "column_name")


def describe_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise finite values per column: count, mean, sample stddev, min, max, exact quartiles."""
    binned = BinnedValues(
        melt_numeric(rows, columns).filter("value is not null"), ["feature_no"]
    )
    summary_df = binned.moments().join(
        binned.quantiles(QUARTILES), ["feature_no", "value_count"]
    )
    return fill_missing_features(summary_df, columns, ["value_count"]).select(
        F.col("feature").alias("column_name"),
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def missing_values_by_class(
    rows: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return counts and rates of missing (null or NaN) and negative values by feature and label."""
    value_exprs = (
        (
            f"nanvl(double({quoted(name)}), null)"
            if isinstance(rows.schema[name].dataType, NumericType)
            else f"nvl2({quoted(name)}, 0D, null)"
        )
        for name in columns
    )
    counts_df = (
        melt(rows, value_exprs, "double", [label])
        .groupBy("feature_no", label)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("missing_count"),
            F.count_if(F.col("value") < 0).alias("negative_count"),
        )
    )
    return name_features(counts_df, columns).withColumns(
        {
            "missing_rate": F.col("missing_count") / F.col("row_count"),
            "negative_rate": F.col("negative_count") / F.col("row_count"),
        }
    )


def _frequencies_by_feature_no(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    melted_df = melt_text(rows, columns)
    return melted_df.groupBy("feature_no", "value").agg(F.count("*").alias("row_count"))
