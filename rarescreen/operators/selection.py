"""Feature tests that need only counts and sums, and the rules that turn scores into a selection.

A text column stands for one 0/1 indicator per value, named ``<column>_<value>``. Their statistics
follow from the value counts, so the indicators are never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import named
from rarescreen.functions.special import chi2_p_value
from rarescreen.layout import LABEL
from rarescreen.operators.encoding import dummy_categories, indicator_name, with_dummies
from rarescreen.operators.ordering import best_first, with_rank
from rarescreen.operators.reshape import (
    for_every_feature,
    labelled,
    melt_numbers,
    melt_text,
    name_features,
)
from rarescreen.operators.roles import roles_by_type
from rarescreen.runtime import materialize

BEST_FEATURES = 15


def select_best(scores: DataFrame, score: str, count: int = BEST_FEATURES) -> DataFrame:
    """Add ``rank_no``, best score first and ties by name, and ``selected`` for the top ranks."""
    ranked = with_rank(scores, [best_first(score), "feature"])
    rank_no = F.col("rank_no").cast("int")
    return ranked.withColumns({"rank_no": rank_no, "selected": rank_no <= count})


def select_above_mean(scores: DataFrame, score: str) -> DataFrame:
    """Add ``rank_no``, and ``selected`` for the features that score at least the mean."""
    ranked = with_rank(scores, [F.desc(score), "feature"])
    mean = ranked.agg(F.avg(score)).scalar()
    return ranked.withColumns(
        {"rank_no": F.col("rank_no").cast("int"), "selected": F.col(score) >= mean}
    )


def feature_variances(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Population ``variance`` and ``is_constant`` of every numeric feature and indicator."""
    roles = roles_by_type(rows, label)
    is_constant = F.min("value").eqNullSafe(F.max("value"))
    variance = F.when(F.min("value") == F.max("value"), 0.0).otherwise(
        F.var_pop("value")
    )
    numbers = (
        melt_numbers(rows, roles.numbers)
        .groupBy("feature_no")
        .agg(variance.alias("variance"), is_constant.alias("is_constant"))
    )
    share = F.expr("size / size_total")
    tallies = _value_tallies(melt_text(rows, roles.text), size=F.count("*"))
    indicators = name_features(tallies, roles.text).select(
        _indicator(),
        (share * (1 - share)).alias("variance"),
        F.expr("size = size_total").alias("is_constant"),
    )
    complete = for_every_feature(numbers, roles.numbers).fillna(True, "is_constant")
    return complete.unionByName(indicators)


def drop_constant_features(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """The table with its text as dummy columns, and without the features that never vary."""
    # A column gives at most one constant feature, so few names are collected.
    constant = feature_variances(rows, label).filter("is_constant").select("feature")
    dropped = {name for (name,) in constant.collect()}
    roles = roles_by_type(rows, label)
    varying = {
        column: [
            value for value in values if indicator_name(column, value) not in dropped
        ]
        for column, values in dummy_categories(rows, roles.text).items()
    }
    return with_dummies(rows.drop(*dropped.intersection(roles.numbers)), varying)


def chi2_of_sums(
    rows: DataFrame,
    numbers: Sequence[str],
    text: Sequence[str],
    use: Column | None = None,
    label: str = LABEL,
) -> DataFrame:
    """``chi2`` and ``p_value`` of how a feature's sum departs from the shares of the classes.

    Covers the given numeric columns and every indicator that varies in ``rows``. Only labelled rows
    that satisfy ``use`` are summed. A feature with a negative value there has no score.
    """
    used_class = named(label) if use is None else F.when(use, named(label))
    rows = rows.withColumn("_class", used_class)
    fraud = F.col("_class") == 1
    other = F.col("_class") == 0
    sums = (
        melt_numbers(rows.filter(fraud | other), numbers, ["_class"])
        .filter("value is not null")
        .groupBy("feature_no")
        .agg(
            F.sum(fraud.cast("int") * F.col("value")).alias("fraud"),
            F.sum(other.cast("int") * F.col("value")).alias("other"),
            F.count_if(fraud).alias("fraud_total"),
            F.count_if(other).alias("other_total"),
            F.min("value").alias("lowest"),
        )
        .filter("lowest >= 0")
        .drop("lowest")
    )
    indicators = (
        _value_tallies(
            melt_text(rows, text, ["_class"]),
            size=F.count("*"),
            fraud=F.count_if(fraud),
            other=F.count_if(other),
        )
        .filter("size < size_total")
        .transform(name_features, text)
        .select(_indicator(), "fraud", "other", "fraud_total", "other_total")
    )
    return (
        for_every_feature(sums, numbers)
        .unionByName(indicators)
        .select("feature", _departure().alias("chi2"))
        .withColumn("p_value", chi2_p_value(F.col("chi2"), F.lit(1)))
    )


def chi2_of_independence(
    rows: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Pearson's test of each whole column against the label, without continuity correction."""
    cells = melt_text(labelled(rows, label), columns, [label]).filter(
        "value is not null"
    )
    tallies = _value_tallies(
        cells, fraud=F.count_if(named(label) == 1), other=F.count_if(named(label) == 0)
    )
    tests = tallies.groupBy("feature_no").agg(
        F.expr("sum(fraud + other)").alias("row_count"),
        F.sum(_departure()).alias("chi2"),
        F.expr("int(if(sum(fraud) > 0 and sum(other) > 0, count(*) - 1, 0))").alias(
            "degrees"
        ),
    )
    return (
        for_every_feature(tests, columns, ["row_count", "degrees"])
        .withColumn("chi2", F.when(F.col("degrees") > 0, F.col("chi2")).otherwise(0.0))
        .withColumn("p_value", chi2_p_value(F.col("chi2"), F.col("degrees")))
    )


def _value_tallies(cells: DataFrame, **counts: Column) -> DataFrame:
    """The counts of every non-null value, each beside its ``_total`` over the whole column."""
    aggregates = [count.alias(name) for name, count in counts.items()]
    tallies = materialize(cells.groupBy("feature_no", "value").agg(*aggregates))
    # One row per column of the table.
    totals = tallies.groupBy("feature_no").agg(
        *(F.sum(c).alias(f"{c}_total") for c in counts)
    )
    return tallies.filter("value is not null").join(F.broadcast(totals), "feature_no")


def _indicator() -> Column:
    return F.concat_ws("_", "feature", "value").alias("feature")


def _departure() -> Column:
    """(observed - expected)^2 / expected over both classes; null if one expects nothing."""
    terms = []
    for side in ("fraud", "other"):
        expected = F.expr(
            f"(fraud + other) * ({side}_total / (fraud_total + other_total))"
        )
        terms.append(F.try_divide((F.col(side) - expected) ** 2, expected))
    return F.when(F.expr("fraud_total + other_total > 0"), terms[0] + terms[1])
