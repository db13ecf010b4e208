"""Minority class oversampling: random oversampling, SMOTE, SMOTE-NC and ADASYN.

Each sampler returns the original rows unchanged along with the generated ones. Randomness depends
only on the sample number and the seed, and generated rows are distributed evenly across tasks even
with few parent rows. ``slack`` enables approximate neighbour search; see ``neighbours``.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.errors import (
    NoHardExamplesError,
    MinorityClassSizeError,
    ResamplingError,
)
from rarescreen.functions.columns import named, quoted
from rarescreen.functions.draws import random_int_below, random_uniform
from rarescreen.functions.vectors import interpolate
from rarescreen.layout import FEATURES, ID, LABEL, SEED
from rarescreen.operators.encoding import collect_categories, indicator_vector
from rarescreen.operators.neighbours import NEIGHBOURS, NeighbourIndex
from rarescreen.operators.ordering import ensure_id_column, with_rank
from rarescreen.operators.reshape import filter_labelled, union_all
from rarescreen.operators.sampling import to_exact_fraction
from rarescreen.operators.summaries import class_sizes, number_stats
from rarescreen.reporting import report_resampling
from rarescreen.runtime import materialize, task_slots

NEIGHBOUR_COUNT = 5
_ROWS_PER_TASK = 200_000
_MAX_SAMPLES_PER_BATCH = 1_000


def oversample_at_random(
    rows: DataFrame,
    ratio: float = 1.0,
    seed: int = SEED,
    id_col: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Oversample the minority class with replacement, up to ``ratio`` of the majority class.

    ``copy_no`` is 0 for the original rows and numbers the copies from 1.
    """
    rows = ensure_id_column(filter_labelled(rows, label), id_col)
    class_counts = class_sizes(rows, label)
    minority = min(class_counts, key=class_counts.get)
    if not class_counts[minority]:
        raise ResamplingError(f"cannot oversample: no row has {label} {minority}")
    num_samples = _count_samples_needed(class_counts, ratio, minority)
    parents_df = with_rank(
        rows.filter(named(label) == minority), [id_col], name="_parent_no"
    )
    copies_df = _sample_parents(parents_df, class_counts[minority], num_samples, seed)
    report_resampling(
        "random oversampling",
        class_counts,
        class_counts | {minority: class_counts[minority] + num_samples},
    )
    return union_all(
        [
            rows.withColumn("copy_no", F.lit(0)),
            copies_df.withColumnRenamed("_draw_no", "copy_no"),
        ]
    )


def smote(
    vectors: DataFrame,
    ratio: float = 0.7,
    k: int = NEIGHBOUR_COUNT,
    seed: int = SEED,
    slack: float = 0.0,
    id_col: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Oversample fraud to ``ratio`` of the non-fraud count using SMOTE (Chawla et al. 2002).

    Each synthetic row is interpolated between two fraud neighbours. It has a null id, a 1-based
    ``draw_no``, a ``parent_id``, a ``neighbour_id`` and the interpolation factor ``gap``.
    """
    vectors = ensure_id_column(vectors, id_col).select(id_col, label, FEATURES)
    class_counts = class_sizes(vectors, label)
    _require_neighbours(class_counts, k)
    num_samples = _count_samples_needed(class_counts, ratio)
    fraud_df = with_rank(vectors.filter(named(label) == 1), [id_col], name="_parent_no")
    parents_df = materialize(
        NeighbourIndex(fraud_df, k, [FEATURES], id_col).search(fraud_df, slack)
    )
    pairs_df = _sample_neighbours(
        _sample_parents(parents_df, class_counts[1], num_samples, seed),
        k,
        seed,
        "_draw_no",
    )
    synthetic_df = pairs_df.select(
        label,
        F.col("_draw_no").alias("draw_no"),
        F.col(id_col).alias("parent_id"),
        *_interpolate_vectors(id_col),
    )
    report_resampling(
        "SMOTE", class_counts, class_counts | {1: class_counts[1] + num_samples}
    )
    return union_all([vectors, synthetic_df]).withColumn(
        "synthetic", F.isnotnull("draw_no")
    )


def smote_nc(
    rows: DataFrame,
    continuous_cols: Sequence[str],
    nominal_cols: Sequence[str],
    ratio: float = 1.0,
    k: int = NEIGHBOUR_COUNT,
    seed: int = SEED,
    slack: float = 0.0,
    id_col: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Apply SMOTE to a mix of continuous and nominal columns (Chawla et al. 2002, section 6.1).

    Continuous columns must be finite; they are interpolated and returned as doubles. Nominal
    columns take the mode of the parent's neighbours, with null treated as its own category.
    """
    if not continuous_cols:
        raise ResamplingError("SMOTE-NC needs at least one continuous column")
    double_cols = [
        F.expr(f"double({quoted(name)})").alias(name) for name in continuous_cols
    ]
    rows = ensure_id_column(filter_labelled(rows, label), id_col)
    rows = rows.select(id_col, label, *map(quoted, nominal_cols), *double_cols)
    class_counts = class_sizes(rows, label)
    _require_neighbours(class_counts, k)
    num_samples = _count_samples_needed(class_counts, ratio)

    fraud_df = with_rank(rows.filter(named(label) == 1), [id_col], name="_parent_no")
    fraud_df = materialize(
        fraud_df.withColumn(
            FEATURES, _encode_mixed_features(fraud_df, continuous_cols, nominal_cols)
        )
    )
    neighbours_df = NeighbourIndex(
        fraud_df, k, [*nominal_cols, *continuous_cols], id_col
    ).search(fraud_df, slack)
    modes = {name: _array_mode(f"{NEIGHBOURS}.{quoted(name)}") for name in nominal_cols}
    parents_df = materialize(neighbours_df.withColumns(modes).drop(FEATURES))

    pairs_df = _sample_neighbours(
        _sample_parents(parents_df, class_counts[1], num_samples, seed),
        k,
        seed,
        "_draw_no",
    )
    synthetic_df = pairs_df.select(
        label,
        F.col(id_col).alias("parent_id"),
        F.col("_partner")[id_col].alias("neighbour_id"),
        "gap",
        *map(quoted, nominal_cols),
        *(
            F.expr(f"{c} + gap * (_partner.{c} - {c}) as {c}")
            for c in map(quoted, continuous_cols)
        ),
    )
    report_resampling(
        "SMOTE-NC", class_counts, class_counts | {1: class_counts[1] + num_samples}
    )
    return union_all([rows, synthetic_df]).withColumn("synthetic", F.isnotnull("gap"))


def adasyn(
    vectors: DataFrame,
    ratio: float = 0.3,
    k: int = NEIGHBOUR_COUNT,
    seed: int = SEED,
    slack: float = 0.0,
    id_col: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Oversample fraud to about ``ratio`` of the non-fraud count using ADASYN (He et al. 2008).

    Hard examples are favoured: each fraud row generates samples in proportion to the non-fraud rows
    among its ``k`` nearest neighbours. Synthetic rows keep their parent's id and have a 1-based
    ``child_no``; original rows have ``child_no`` 0.
    """
    vectors = ensure_id_column(vectors, id_col).select(id_col, label, FEATURES)
    class_counts = class_sizes(vectors, label)
    _require_neighbours(class_counts, k)
    samples_needed = _count_samples_needed(class_counts, ratio)
    if not samples_needed:
        raise MinorityClassSizeError(f"fraud is already at {ratio} of the other class")

    fraud_df = materialize(
        NeighbourIndex(vectors, k, [label], id_col)
        .search(vectors.filter(named(label) == 1), slack)
        .withColumn("_hardness", F.size(F.array_remove(F.col(NEIGHBOURS)[label], 1)))
        .drop(NEIGHBOURS)
    )
    hardness_counts = dict(fraud_df.groupBy("_hardness").count().collect())
    total_hardness = sum(
        hardness * count for hardness, count in hardness_counts.items()
    )
    if not total_hardness:
        raise NoHardExamplesError(
            "ADASYN has nothing to go by: no fraud row lies near another class"
        )
    samples_per_parent = [
        round(Fraction(hardness * samples_needed, total_hardness))
        for hardness in range(k + 1)
    ]
    num_samples = sum(
        samples_per_parent[hardness] * count
        for hardness, count in hardness_counts.items()
    )

    eligible_df = fraud_df.withColumn(
        "_children", F.get(F.lit(samples_per_parent), "_hardness")
    ).filter("_children > 0")
    parents_df = materialize(
        NeighbourIndex(fraud_df, k, [FEATURES], id_col).search(eligible_df, slack)
    )
    pairs_df = _sample_neighbours(
        _explode_parents(parents_df, num_samples, id_col), k, seed, id_col, "child_no"
    )
    synthetic_df = pairs_df.select(
        id_col, "child_no", label, *_interpolate_vectors(id_col)
    )
    report_resampling(
        "ADASYN", class_counts, class_counts | {1: class_counts[1] + num_samples}
    )
    return union_all([synthetic_df, vectors.withColumn("child_no", F.lit(0))])


def _require_neighbours(class_counts: dict[int, int], k: int) -> None:
    if class_counts[1] <= k:
        raise MinorityClassSizeError(
            f"synthetic rows need at least {k + 1} fraud rows, not {class_counts[1]}"
        )


def _count_samples_needed(
    class_counts: dict[int, int], ratio: float, minority: int = 1
) -> int:
    """Return the number of extra minority rows needed to reach ``ratio`` of the majority class."""
    num_samples = (
        math.floor(to_exact_fraction(ratio) * class_counts[1 - minority])
        - class_counts[minority]
    )
    if num_samples < 0:
        raise MinorityClassSizeError(
            f"{class_counts[minority]} rows against {class_counts[1 - minority]} already exceed the ratio {ratio}"
        )
    return num_samples


def _compute_task_count(parents_df: DataFrame, num_samples: int) -> int:
    target_parallelism = min(
        task_slots(parents_df.sparkSession), math.ceil(num_samples / 5_000)
    )
    return max(math.ceil(num_samples / _ROWS_PER_TASK), target_parallelism, 1)


def _sample_parents(
    parents_df: DataFrame, num_parents: int, num_samples: int, seed: int
) -> DataFrame:
    """Sample parents uniformly with replacement by ``_parent_no``, adding a ``_draw_no`` index."""
    num_partitions = _compute_task_count(parents_df, num_samples)
    # Salt the join key to avoid skew when many samples come from only a few parents.
    num_salts = math.ceil(num_samples / num_parents / _MAX_SAMPLES_PER_BATCH) or 1
    draws_df = parents_df.sparkSession.range(
        1, num_samples + 1, numPartitions=num_partitions
    ).select(
        F.col("id").alias("_draw_no"),
        (random_int_below(num_parents, seed, "parent", "id") + 1).alias("_parent_no"),
        (F.col("id") % num_salts).cast("int").alias("_brood"),
    )
    salted_df = parents_df.withColumn(
        "_brood", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    join_keys = ["_parent_no", "_brood"]
    return (
        draws_df.repartition(num_partitions, *join_keys)
        .join(salted_df.hint("merge"), join_keys)
        .drop(*join_keys)
    )


def _explode_parents(parents_df: DataFrame, num_samples: int, id_col: str) -> DataFrame:
    """Explode each parent into ``_children`` rows, batched across tasks to avoid skew."""
    batch_starts = F.expr(f"sequence(1, _children, {_MAX_SAMPLES_PER_BATCH})")
    child_numbers = F.expr(
        f"sequence(_first, least(_first + {_MAX_SAMPLES_PER_BATCH - 1}, _children))"
    )
    return (
        parents_df.withColumn("_first", F.explode(batch_starts))
        .repartition(_compute_task_count(parents_df, num_samples), id_col, "_first")
        .withColumn("child_no", F.explode(child_numbers))
    )


def _sample_neighbours(
    samples_df: DataFrame, k: int, seed: int, *key_cols: str
) -> DataFrame:
    neighbour_idx = random_int_below(k, seed, "neighbour", *key_cols).cast("int")
    return samples_df.withColumns(
        {
            "_partner": F.get(NEIGHBOURS, neighbour_idx),
            "gap": random_uniform(seed, "gap", *key_cols),
        }
    )


def _interpolate_vectors(id_col: str) -> list[Column]:
    neighbour, gap = F.col("_partner"), F.col("gap")
    features = interpolate(F.col(FEATURES), neighbour[FEATURES], gap)
    return [neighbour[id_col].alias("neighbour_id"), gap, features.alias(FEATURES)]


def _encode_mixed_features(
    fraud_df: DataFrame, continuous_cols: Sequence[str], nominal_cols: Sequence[str]
) -> Column:
    """Build a vector in which each nominal mismatch adds a fixed penalty to the squared distance.

    The penalty is the squared median of the continuous columns' population standard deviations.
    """
    std_devs = [
        stats.std_dev * math.sqrt((stats.count - 1) / stats.count)
        for stats in number_stats(fraud_df, continuous_cols).values()
    ]
    # A category mismatch changes two one-hot indicators. Null gets its own indicator.
    indicator_weight = statistics.median(std_devs) / math.sqrt(2)
    null_indicators = [f"double(isnull({quoted(name)}))" for name in nominal_cols]
    indicators = indicator_vector(
        collect_categories(fraud_df, nominal_cols), null_indicators
    )
    continuous_values = F.expr(f"array({', '.join(map(quoted, continuous_cols))})")
    return F.concat(
        continuous_values,
        F.transform(indicators, lambda indicator: indicator * indicator_weight),
    )


def _array_mode(array_sql: str) -> Column:
    """Return the most frequent element of a short array, breaking ties by first occurrence."""
    frequency_sql = f"size(filter({array_sql}, rival -> rival <=> candidate))"
    candidates_sql = f"transform({array_sql}, (candidate, place) -> struct({frequency_sql}, -place, candidate))"
    return F.expr(f"array_max({candidates_sql}).candidate")
