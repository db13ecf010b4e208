"""Categorical encoding: category indexes, dummy columns and the feature vector encoder."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rarescreen.functions.columns import (
    double_literal_sql,
    finite_or_null_sql,
    named,
    quoted,
    text_sql,
)
from rarescreen.functions.vectors import category_index, one_hot
from rarescreen.layout import FEATURES, LABEL, NON_FEATURE_COLUMNS
from rarescreen.operators.ordering import with_rank
from rarescreen.operators.roles import infer_type_roles
from rarescreen.operators.scaling import Scale, get_scaler
from rarescreen.operators.summaries import NumericStats, number_stats, value_frequencies
from rarescreen.runtime import run_concurrently, create_small_table
from rarescreen.sources.model_store import PlainModel

# Each category adds a vector slot to every row, so higher cardinality is rejected by default.
MAX_CATEGORIES = 10_000
# Use one comparison per category up to this total; the generated code grows with each category.
FEW_CATEGORIES = 64


def indicator_name(column: str, value: str) -> str:
    return f"{column}_{value}"


def index_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's values from 0, most frequent first, reserving the last index for null."""
    null_categories_df = create_small_table(
        rows.sparkSession,
        ((name, None, 0) for name in columns),
        "feature string, value string, row_count bigint",
    )
    counts_df = (
        value_frequencies(rows, columns)
        .unionByName(null_categories_df)
        .groupBy("feature", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )
    order = [F.isnull("value"), F.desc("row_count"), "value"]
    return with_rank(counts_df, order, ["feature"]).select(
        "feature",
        (F.col("rank_no") - 1).cast("int").alias("index_no"),
        F.col("value").alias("category"),
        "row_count",
    )


def collect_categories(
    rows: DataFrame, columns: Sequence[str], most: int = MAX_CATEGORIES
) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values as strings, most frequent first.

    Ties are broken in code point order.
    """
    counts_df = value_frequencies(rows, columns).filter("value is not null")
    top_values = counts_df.orderBy(F.desc("row_count"), "value").take(most + 1)
    categories = {name: [] for name in columns}
    for feature, value, _ in top_values:
        categories[feature].append(value)
    if len(top_values) > most:
        max_cardinality_col = max(columns, key=lambda name: len(categories[name]))
        hint = f"allow more or exclude columns such as {max_cardinality_col!r}"
        raise ValueError(f"over {most} categories; {hint}")
    return categories


def dummy_categories(
    rows: DataFrame, columns: Sequence[str], most: int = MAX_CATEGORIES
) -> dict[str, list[str]]:
    """Return each column's distinct non-null values in code point order."""
    return {
        name: sorted(vals)
        for name, vals in collect_categories(rows, columns, most).items()
    }


def with_dummies(rows: DataFrame, categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop the categorical columns and append one 0/1 column ``<column>_<value>`` per category.

    Dummies whose names differ only in case are separate columns. To select them by name or write
    them out, set ``spark.sql.caseSensitive``, or use ``pack_dummies`` instead.
    """
    passthrough_cols = [quoted(name) for name in rows.columns if name not in categories]
    dummies = [
        named(column).eqNullSafe(value).cast("int").alias(indicator_name(column, value))
        for column, values in categories.items()
        for value in values
    ]
    return rows.select(*passthrough_cols, *dummies)


def pack_dummies(rows: DataFrame, categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """Encode like ``with_dummies``, but as one array plus the names of the dummies set to 1."""
    active_names = [
        F.when(named(column).isin(values), F.concat(F.lit(f"{column}_"), named(column)))
        for column, values in categories.items()
    ]
    packed_cols = {
        "dummies": indicator_vector(categories).cast("array<int>"),
        "set_names": F.array_compact(F.array(*active_names)).cast("array<string>"),
    }
    return rows.withColumns(packed_cols).drop(*categories)


def indicator_vector(
    categories: Mapping[str, Sequence[str]], exprs: Sequence[str] = ()
) -> Column:
    """Build an array of one-hot encoded categories, followed by the SQL expressions in ``exprs``.

    Null and unseen categories are encoded as all zeros.
    """
    cols = {
        f"string({quoted(name)})": values
        for name, values in categories.items()
        if values
    }
    one_hot_arrays, slots = [], []
    if sum(map(len, cols.values())) <= FEW_CATEGORIES:
        slots = [
            f"double({col_sql} <=> {text_sql(v)})"
            for col_sql in cols
            for v in cols[col_sql]
        ]
    else:
        one_hot_arrays = [
            one_hot(category_index(F.expr(col_sql), values), len(values))
            for col_sql, values in cols.items()
        ]
    inline_array = F.expr(
        f"cast(array({', '.join([*slots, *exprs])}) as array<double>)"
    )
    return F.concat(*one_hot_arrays, inline_array) if one_hot_arrays else inline_array


class FeatureEncoder(Estimator):
    """Estimator that encodes rows as vectors: one-hot categories, then numeric features.

    ``scaler`` is 'minmax', 'standard' or None, and applies to the columns in ``scale_only``, or to
    all numeric columns by default. With ``fill_gaps``, missing numeric values are imputed with the
    column mean instead of becoming NaN. More than ``most_categories`` categories in total suggests
    free text and raises an error; categories are never truncated.

    Unlike a pipeline of built-in Spark ML stages, this fits all columns in two concurrent scans,
    treats the empty string as a category, and prevents a NaN from corrupting a column's scale.
    """

    def __init__(
        self,
        scaler: str | None = "minmax",
        label: str = LABEL,
        exclude: Collection[str] = NON_FEATURE_COLUMNS,
        fill_gaps: bool = False,
        scale_only: Collection[str] | None = None,
        most_categories: int = MAX_CATEGORIES,
    ):
        super().__init__()
        self._most = most_categories
        self._scaler = None if scaler is None else get_scaler(scaler)
        self._label, self._exclude = label, exclude
        self._fill_gaps = fill_gaps
        self._scale_only = scale_only

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        roles = infer_type_roles(dataset, self._label, self._exclude)
        if not roles.features:
            raise ValueError(
                "no string or numeric column is left to serve as a feature"
            )
        results = run_concurrently(
            dataset.sparkSession,
            {
                "categories": partial(
                    collect_categories, dataset, roles.text, self._most
                ),
                "stats": partial(number_stats, dataset, roles.numbers),
            },
        )
        stats = results["stats"]
        scale_cols = roles.numbers if self._scale_only is None else self._scale_only
        return FeatureEncoderModel(
            categories=results["categories"],
            numbers=roles.numbers,
            scales=(
                {name: self._scaler(stats[name]) for name in scale_cols}
                if self._scaler
                else {}
            ),
            fills=(
                {name: _rounded_mean(stats[name]) for name in stats}
                if self._fill_gaps
                else {}
            ),
        )


class FeatureEncoderModel(PlainModel):
    """Fitted encoder; ``transform`` adds the ``features`` array to batch or streaming data."""

    @property
    def slot_names(self) -> list[str]:
        """The feature name of each vector slot."""
        state = self.state
        pairs = (
            (c, value) for c, values in state["categories"].items() for value in values
        )
        return [indicator_name(*pair) for pair in pairs] + state["numbers"]

    @property
    def width(self) -> int:
        return len(self.slot_names)

    @property
    def input_columns(self) -> list[str]:
        """The columns that the vector is built from."""
        return [*self.state["categories"], *self.state["numbers"]]

    @property
    def digest(self) -> str:
        """A hash of the fitted state that ignores floating-point noise in the last digits."""
        rounded = json.loads(
            json.dumps(self.state), parse_float=lambda x: f"{float(x):.9g}"
        )
        return hashlib.sha256(json.dumps(rounded).encode()).hexdigest()

    def restricted_to(self, slot_names: Collection[str]) -> FeatureEncoderModel:
        """Return an encoder that outputs only the named slots."""
        state = dict(self.state)
        state["numbers"] = [name for name in state["numbers"] if name in slot_names]
        state["categories"] = {
            column: [
                value for value in values if indicator_name(column, value) in slot_names
            ]
            for column, values in state["categories"].items()
        }
        return FeatureEncoderModel(**state)

    def fill_gaps(self, rows: DataFrame) -> DataFrame:
        """Cast numeric columns to double and impute missing values as in the feature vector."""
        fills = self.state["fills"]
        exprs = {
            name: _imputed_value_sql(rows.schema[name], fill)
            for name, fill in fills.items()
        }
        return rows.withColumns({name: F.expr(sql) for name, sql in exprs.items()})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        numeric_exprs = []
        for name in state["numbers"]:
            fill = state["fills"].get(name)
            scale = state["scales"].get(name)
            expr = _imputed_value_sql(dataset.schema[name], fill)
            if scale:
                expr = Scale(*scale).sql(expr)
            if fill is None:
                expr = f"coalesce({expr}, {double_literal_sql(math.nan)})"
            elif scale and Scale(*scale) == Scale():
                # The column was empty during fitting, so it has no scale and carries no signal.
                expr = double_literal_sql(fill)
            numeric_exprs.append(expr)
        return dataset.withColumn(
            FEATURES, indicator_vector(state["categories"], numeric_exprs)
        )


def _imputed_value_sql(field: StructField, fill: float | None) -> str:
    expr = finite_or_null_sql(field.name, field.dataType)
    return expr if fill is None else f"coalesce({expr}, {double_literal_sql(fill)})"


def _rounded_mean(stats: NumericStats) -> float:
    """Return the mean, rounded to drop the digits that depend on summation order."""
    return float(f"{stats.mean:.10g}") if stats.varies else stats.low or 0.0
