"""Column role inference based on data type and cardinality."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from rarescreen.functions.columns import finite_or_null_sql, present_sql, quoted
from rarescreen.layout import LABEL, NON_FEATURE_COLUMNS
from rarescreen.operators.reshape import melt, name_features, union_all
from rarescreen.runtime import create_small_table

# A column with at least this many distinct values is treated as continuous.
MIN_CONTINUOUS_CARDINALITY = 10
_PROBE_ROWS = 512


@dataclass(frozen=True)
class ColumnRoles:
    """Non-label columns grouped by role; each list is in schema order."""

    text: list[str]
    numbers: list[str]
    excluded: list[str]
    skipped: list[str]

    @property
    def features(self) -> list[str]:
        return self.text + self.numbers


def infer_type_roles(
    df: DataFrame, label: str = LABEL, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> ColumnRoles:
    """Classify strings as categorical and integers and floats as numeric; skip other types."""
    roles = ColumnRoles([], [], [], [])
    for field in df.schema:
        if field.name == label:
            continue
        if field.name in exclude:
            roles.excluded.append(field.name)
        elif isinstance(field.dataType, StringType):
            roles.text.append(field.name)
        elif isinstance(field.dataType, (IntegralType, FloatType, DoubleType)):
            roles.numbers.append(field.name)
        else:
            roles.skipped.append(field.name)
    return roles


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count``, ``present_count`` and ``distinct_count`` per ``feature``.

    Columns of the same type are aggregated together, so values are compared in their native type
    and each column is read only once.
    """
    fields_by_type = defaultdict(list)
    for field in df.schema:
        fields_by_type[field.dataType.simpleString()].append(field)

    def count_values(value_type: str, fields: list[StructField]) -> DataFrame:
        grouped = melt(df, map(present_sql, fields), value_type).groupBy(
            "feature_no", "value"
        )
        counts_df = grouped.count().selectExpr(
            "feature_no", "isnotnull(value) as is_present", "count"
        )
        return name_features(counts_df, [field.name for field in fields])

    value_counts_df = union_all(starmap(count_values, fields_by_type.items()))
    return value_counts_df.groupBy("feature").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("is_present"), F.col("count")).otherwise(0)).alias(
            "present_count"
        ),
        F.count_if("is_present").alias("distinct_count"),
    )


def infer_cardinality_roles(df: DataFrame) -> dict[str, str]:
    """Classify each column as empty, constant, categorical or continuous by exact distinct count.

    The first rows are enough to identify most continuous columns. The remaining columns are
    counted with a full scan, which is cheap because they have low cardinality.
    """
    if not df.columns:
        return {}
    probe_rows = df.selectExpr(*map(present_sql, df.schema)).take(_PROBE_ROWS)
    cardinalities = {
        name: len({row[i] for row in probe_rows} - {None})
        for i, name in enumerate(df.columns)
    }
    cols_to_scan = [
        quoted(name)
        for name, count in cardinalities.items()
        if count < MIN_CONTINUOUS_CARDINALITY
    ]
    if cols_to_scan:
        exact_counts_df = distinct_counts(df.select(*cols_to_scan)).select(
            "feature", "distinct_count"
        )
        cardinalities.update(exact_counts_df.collect())
    return {name: _cardinality_role(count) for name, count in cardinalities.items()}


def infer_numeric_roles(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, str]:
    """Apply ``infer_cardinality_roles`` to numeric columns, counting only finite values."""
    return infer_cardinality_roles(
        df.selectExpr([f"{finite_or_null_sql(c)} as {quoted(c)}" for c in numeric_cols])
    )


def find_continuous_features(df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the numeric features with at least ten distinct finite values."""
    roles = infer_numeric_roles(df, infer_type_roles(df, label).numbers)
    return [name for name, role in roles.items() if role == "continuous"]


def build_role_table(
    df: DataFrame, label: str = LABEL, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Return a row per column with its ``type_role`` and, for features, ``cardinality_role``."""
    roles = infer_type_roles(df, label, exclude)
    type_roles = (
        {label: "label"}
        | dict.fromkeys(roles.excluded, "excluded")
        | dict.fromkeys(roles.text, "categorical")
        | dict.fromkeys(roles.numbers, "numeric")
        | dict.fromkeys(roles.skipped, "skipped")
    )
    cardinality_roles = infer_cardinality_roles(df.select(*map(quoted, roles.features)))
    return create_small_table(
        df.sparkSession,
        ((name, type_roles[name], cardinality_roles.get(name)) for name in df.columns),
        "column_name string, type_role string, cardinality_role string",
    )


def _cardinality_role(distinct_count: int) -> str:
    if distinct_count >= MIN_CONTINUOUS_CARDINALITY:
        return "continuous"
    return {0: "empty", 1: "constant"}.get(distinct_count, "categorical")
