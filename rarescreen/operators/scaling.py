"""Feature scaling for numeric columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rarescreen.functions.columns import double_literal_sql, finite_or_null_sql, quoted
from rarescreen.operators.summaries import NumericStats, number_stats

SCALED_PREFIX = "scaled__"


class Scale(NamedTuple):
    """Parameters for ``(x - offset) / spread``; a zero or missing spread yields ``constant``."""

    offset: float | None = None
    spread: float | None = None
    constant: float | None = None

    def sql(self, value_sql: str) -> str:
        """Return a SQL expression that scales ``value_sql``, preserving nulls."""
        if self.spread:
            return f"({value_sql} - {double_literal_sql(self.offset)}) / {double_literal_sql(self.spread)}"
        return f"nvl2({value_sql}, {double_literal_sql(self.constant)}, null)"


def min_max_scale(stats: NumericStats, constant: float = 0.5) -> Scale:
    """Return a scale that maps the minimum to 0 and the maximum to 1."""
    if stats.varies:
        return Scale(stats.low, stats.high - stats.low)
    return Scale(constant=constant if stats.count else None)


def zero_based_scale(stats: NumericStats) -> Scale:
    """Return a ``min_max_scale`` that maps a constant column to 0 instead of 0.5."""
    return min_max_scale(stats, constant=0.0)


def standard_scale(stats: NumericStats) -> Scale:
    """Return a scale that standardizes to mean 0 and sample standard deviation 1."""
    if stats.varies:
        return Scale(stats.mean, stats.std_dev, 0.0)
    return Scale(constant=0.0 if stats.count else None)


SCALERS = {"minmax": min_max_scale, "standard": standard_scale}


def get_scaler(name: str) -> Callable[[NumericStats], Scale]:
    """Look up a scaler by name (case-insensitive)."""
    if name.lower() not in SCALERS:
        raise ValueError(f"unknown scaler {name!r}; choose from {', '.join(SCALERS)}")
    return SCALERS[name.lower()]


def fit_scales(
    df: DataFrame, columns: Sequence[str], scaler: Callable[[NumericStats], Scale]
) -> dict[str, Scale]:
    """Fit scaling parameters for each column using only its finite values."""
    return {name: scaler(stats) for name, stats in number_stats(df, columns).items()}


def scale_columns(
    df: DataFrame, scales: Mapping[str, Scale], prefix: str = SCALED_PREFIX
) -> DataFrame:
    """Return the scaled columns with prefixed names, followed by the other columns unchanged.

    Missing and non-finite values in the scaled columns become null.
    """
    scaled_exprs = [
        f"{scale.sql(finite_or_null_sql(name, df.schema[name].dataType))} as {quoted(prefix + name)}"
        for name, scale in scales.items()
    ]
    return df.selectExpr(
        *scaled_exprs, *(quoted(name) for name in df.columns if name not in scales)
    )
