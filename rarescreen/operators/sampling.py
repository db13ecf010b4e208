"""Deterministic samples, splits and folds that depend only on the seed and row ids.

None of these operations requires a shuffle. Exact-size splits compare each row's random draw with
a cutoff, found by iteratively refining a histogram of the draws. For splits and folds, a DataFrame
without ids is first assigned row numbers, which does require a shuffle, and keeps them as its ids.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarescreen.functions.columns import named, quoted
from rarescreen.functions.draws import random_int64, random_uniform
from rarescreen.layout import ID, LABEL, SEED
from rarescreen.operators.ordering import ensure_id_column
from rarescreen.operators.reshape import filter_labelled

ClassSizes = dict[int, int]

# Each pass splits a bin into 2^10 sub-bins, or into individual draws once it has at most 2^12 rows.
# This bounds the data collected to the driver per cutoff.
_BITS_PER_PASS = 10
_LISTED_DRAWS = 1 << 12


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float to a fraction via its decimal string, so that 0.7 of 10 is exactly 7."""
    return Fraction(str(value))


def bernoulli_mask(
    fraction: float, seed: int = SEED, key: Sequence[str] = (ID,)
) -> Column:
    """Return a mask that is true with probability ``fraction``; equal keys get the same result."""
    _validate_fraction(fraction)
    return random_uniform(seed, "sample", *map(quoted, key)) < fraction


def sample_rows(
    rows: DataFrame, fraction: float, seed: int = SEED, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Keep each row with probability ``fraction``, regardless of its class."""
    return rows.filter(bernoulli_mask(fraction, seed, key))


def sample_by_class(
    rows: DataFrame,
    fraction: float | dict[object, float] = 0.1,
    label: str = LABEL,
    seed: int = SEED,
    key: Sequence[str] = (ID,),
) -> DataFrame:
    """Return a sample stratified by label, treating null as its own stratum.

    A single fraction preserves class proportions. A dictionary sets the fraction per label value;
    values missing from it are dropped.
    """
    require_label(rows, label)
    if isinstance(fraction, dict):
        probability = F.lit(0.0)
        for value, class_fraction in fraction.items():
            probability = F.when(
                named(label).eqNullSafe(value), _validate_fraction(class_fraction)
            ).otherwise(probability)
    else:
        probability = F.lit(_validate_fraction(fraction))
    return rows.filter(
        random_uniform(seed, "class sample", *map(quoted, key)) < probability
    )


def require_label(rows: DataFrame, label: str) -> None:
    """Raise ``ValueError`` if the label column is missing."""
    if label not in rows.columns:
        raise ValueError(f"the label column {label!r} is not among {rows.columns}")


def sample_without_replacement(
    rows: DataFrame, count: int, seed: int = SEED, id_col: str = ID
) -> DataFrame:
    """Sample ``count`` rows uniformly without replacement, adding a 1-based ``draw_no``."""
    draw = random_int64(seed, "draw", named(id_col))
    draw_no = F.row_number().over(Window.orderBy(draw))
    return rows.orderBy(draw).limit(count).select(draw_no.alias("draw_no"), "*")


def split_at_random(
    rows: DataFrame, test_share: float = 0.25, seed: int = SEED, id_col: str = ID
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_share * n)`` rows and 'train' for the rest."""
    test_fraction = to_exact_fraction(_validate_fraction(test_share))
    rows = ensure_id_column(rows, id_col)
    split_idx = assign_stratified_splits(
        rows,
        F.lit(0),
        random_int64(seed, "split", named(id_col)),
        lambda counts: {0: [math.ceil(test_fraction * counts[0])]},
    )
    return rows.withColumn("split", F.when(split_idx == 0, "test").otherwise("train"))


def split_by_class(
    rows: DataFrame,
    test_share: float = 0.25,
    seed: int = SEED,
    id_col: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Split labelled rows like ``split_at_random``, stratified to preserve the fraud rate."""
    test_fraction = to_exact_fraction(_validate_fraction(test_share))

    def compute_test_sizes(class_counts: ClassSizes) -> dict[int, list[int]]:
        total = sum(class_counts.values())
        test_count = math.ceil(test_fraction * total)
        test_fraud_count = round(Fraction(test_count * class_counts[1], total or 1))
        return {0: [test_count - test_fraud_count], 1: [test_fraud_count]}

    rows = ensure_id_column(filter_labelled(rows, label), id_col)
    split_idx = assign_stratified_splits(
        rows,
        named(label),
        random_int64(seed, "split", named(id_col)),
        compute_test_sizes,
    )
    return rows.withColumn("split", F.when(split_idx == 0, "test").otherwise("train"))


def deal_folds(
    rows: DataFrame,
    folds: int = 5,
    seed: int = SEED,
    id_col: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Add ``fold_no`` to labelled rows; fold sizes differ by at most one, overall and per class."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")

    def compute_fold_sizes(class_counts: ClassSizes) -> dict[int, list[int]]:
        # Allocate round-robin, starting fraud rows at the fold after the last non-fraud row.
        non_fraud_sizes = [
            len(range(fold, class_counts[0], folds)) for fold in range(folds - 1)
        ]
        total_sizes = [
            len(range(fold, class_counts[0] + class_counts[1], folds))
            for fold in range(folds - 1)
        ]
        return {
            0: non_fraud_sizes,
            1: [
                total - non_fraud
                for total, non_fraud in zip(total_sizes, non_fraud_sizes)
            ],
        }

    rows = ensure_id_column(filter_labelled(rows, label), id_col)
    fold_no = assign_stratified_splits(
        rows,
        named(label),
        random_int64(seed, "fold", named(id_col)),
        compute_fold_sizes,
    )
    return rows.withColumn("fold_no", fold_no)


def assign_stratified_splits(
    rows: DataFrame,
    stratum: Column,
    draw: Column,
    compute_split_sizes: Callable[[ClassSizes], dict[int, list[int]]],
) -> Column:
    """Return each row's split index, assigned in ``draw`` order within its stratum.

    ``stratum`` must be 0 or 1. ``compute_split_sizes`` takes the row counts of both strata and
    returns, per stratum, the sizes of all splits but the last, which takes the remaining rows.
    """
    draws = rows.select(stratum.cast("int").alias("stratum"), draw.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    bins = _count_rows_per_bin(draws, shift)
    split_sizes = compute_split_sizes(
        {s: sum(size for _, size in bins[s]) for s in bins}
    )
    boundaries = [
        _locate_boundary(s, bins[s], rank)
        for s, sizes in split_sizes.items()
        for rank in accumulate(sizes)
    ]
    boundary_indicators = []
    while boundaries:
        resolved = [
            boundary for boundary in boundaries if boundary.is_settled or shift == 0
        ]
        for boundary in resolved:
            is_above = (
                F.lit(True)
                if boundary.rank == 0
                else F.shiftright(draw, shift) > boundary.prefix
            )
            boundary_indicators.append(
                ((stratum == boundary.stratum) & is_above).cast("int")
            )
        boundaries = [boundary for boundary in boundaries if boundary not in resolved]
        if boundaries:
            boundaries, shift = _refine_boundaries(draws, boundaries, shift)
    return sum(boundary_indicators, F.lit(0))


class _SplitBoundary(NamedTuple):
    """A split boundary located after the first ``rank`` of the ``size`` draws in bin ``prefix``."""

    stratum: int
    prefix: int
    rank: int
    size: int

    @property
    def is_settled(self) -> bool:
        return self.rank in (0, self.size)


def _count_rows_per_bin(
    draws: DataFrame, shift: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each stratum's non-empty bins as (prefix, row count) pairs in ascending order."""
    bins = {0: [], 1: []}
    counts_df = draws.groupBy("stratum", F.shiftright("draw", shift)).count()
    for stratum, prefix, size in sorted(counts_df.collect()):
        bins[stratum].append((prefix, size))
    return bins


def _locate_boundary(
    stratum: int, bins: list[tuple[int, int]], rank: int
) -> _SplitBoundary:
    if rank == 0:
        return _SplitBoundary(stratum, 0, 0, 0)
    cumulative_counts = list(accumulate(size for _, size in bins))
    bin_idx = bisect_left(cumulative_counts, rank)
    prefix, size = bins[bin_idx]
    return _SplitBoundary(
        stratum, prefix, rank - (cumulative_counts[bin_idx] - size), size
    )


def _refine_boundaries(
    draws: DataFrame, boundaries: list[_SplitBoundary], shift: int
) -> tuple[list[_SplitBoundary], int]:
    """Subdivide each boundary's bin and locate the boundary among the sub-bins."""
    can_collect_draws = max(boundary.size for boundary in boundaries) <= _LISTED_DRAWS
    next_shift = 0 if can_collect_draws else max(shift - _BITS_PER_PASS, 0)
    prefixes = [boundary.prefix for boundary in boundaries]
    bins = _count_rows_per_bin(
        draws.filter(F.shiftright("draw", shift).isin(prefixes)), next_shift
    )
    refined = []
    for boundary in boundaries:
        sub_bins = [
            b
            for b in bins[boundary.stratum]
            if b[0] >> (shift - next_shift) == boundary.prefix
        ]
        refined.append(_locate_boundary(boundary.stratum, sub_bins, boundary.rank))
    return refined, next_shift


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not at {fraction}")
    return fraction
