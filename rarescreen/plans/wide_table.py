"""Build the wide table used for exploratory analysis, with one named column per feature."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import finite_or_null, finite_or_null_sql, named
from rarescreen.layout import ID, LABEL
from rarescreen.operators.encoding import (
    MAX_CATEGORIES,
    dummy_categories,
    indicator_name,
)
from rarescreen.operators.roles import infer_numeric_roles, infer_type_roles
from rarescreen.operators.scaling import SCALED_PREFIX, fit_scales, zero_based_scale
from rarescreen.reporting import log
from rarescreen.sources.tables import write_parquet


@dataclass(frozen=True)
class WideTable:
    """The written table (``rows``) and its column names: ``keys``, ``numbers`` and ``dummies``."""

    rows: DataFrame
    keys: list[str]
    numbers: list[str]
    dummies: list[str]

    def packed(self) -> DataFrame:
        """Return each row's keys, ordered ``feature_values`` and the names of dummies set to 1."""
        feature_cols = [*self.numbers, *self.dummies]
        aliases = {name: f"feature_{idx}" for idx, name in enumerate(feature_cols)}
        feature_values = F.array(
            *(F.col(name).cast("double") for name in aliases.values())
        )
        active_names = F.array(
            *(F.when(F.col(aliases[name]) == 1, name) for name in self.dummies)
        )
        return self.rows.toDF(*self.keys, *aliases.values()).select(
            *self.keys,
            feature_values.cast("array<double>").alias("feature_values"),
            F.array_compact(active_names.cast("array<string>")).alias("set_names"),
        )


def write_wide_table(
    applications: DataFrame,
    output_path: str,
    replace: bool = False,
    most_categories: int = MAX_CATEGORIES,
) -> WideTable:
    """Write the id, label, numeric features and one-hot encoded string features.

    Continuous features are scaled to 0..1, constant features are dropped and non-finite values
    become null. Names that collide case-insensitively get a suffix (``__2`` or higher), so columns
    are unambiguous for any reader. The output path must not exist unless ``replace`` is set.
    """
    roles = infer_type_roles(applications)
    numeric_roles = infer_numeric_roles(applications, roles.numbers)
    continuous_cols = [
        name for name, role in numeric_roles.items() if role == "continuous"
    ]
    scales = fit_scales(applications, continuous_cols, zero_based_scale)
    numeric_exprs = [
        (SCALED_PREFIX + c, F.expr(scale.sql(finite_or_null_sql(c))))
        for c, scale in scales.items()
    ]
    numeric_exprs += [
        (name, F.when(finite_or_null(name).isNotNull(), named(name)))
        for name, role in numeric_roles.items()
        if role == "categorical"
    ]
    constant_cols = [
        name for name, role in numeric_roles.items() if role in ("empty", "constant")
    ]

    row_count, *non_null_counts = applications.agg(
        F.count("*"), *map(F.count, map(named, roles.text))
    ).first()
    categories, dummy_exprs = (
        dummy_categories(applications, roles.text, most_categories),
        [],
    )
    for (column, values), non_null_count in zip(
        categories.items(), non_null_counts, strict=True
    ):
        if len(values) == 1 and non_null_count == row_count:
            constant_cols.append(indicator_name(column, values[0]))
        else:
            equals = named(column).eqNullSafe
            dummy_exprs += [
                (indicator_name(column, v), equals(v).cast("int")) for v in values
            ]

    key_cols = [name for name in (ID, LABEL) if name in applications.columns]
    names = _disambiguate_names(
        [*key_cols, *(name for name, _ in numeric_exprs + dummy_exprs)]
    )[len(key_cols) :]
    feature_exprs = (
        expr.alias(name)
        for name, (_, expr) in zip(names, numeric_exprs + dummy_exprs, strict=True)
    )
    wide_df = write_parquet(
        applications.select(*key_cols, *feature_exprs), output_path, replace
    )
    log.info("features: %s\ndropped as constant: %s", names, constant_cols)
    return WideTable(
        wide_df, key_cols, names[: len(numeric_exprs)], names[len(numeric_exprs) :]
    )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    used_names = {}
    for name in names:
        candidates = chain([name], (f"{name}__{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
