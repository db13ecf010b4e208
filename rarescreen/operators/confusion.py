"""Classification metrics at a fixed threshold.

Metrics are computed from scored rows, grouped by the columns that identify a model, fold or split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import finite_or_null, named, divide_or_zero
from rarescreen.layout import LABEL, SCORE
from rarescreen.operators.reshape import filter_labelled

DEFAULT_THRESHOLD = 0.5
CLASS_NAMES = {0: "no_fraud", 1: "fraud"}
CLASS_METRICS = ("precision", "recall", "f1")


def filter_evaluable_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows that have a label and a finite score."""
    return filter_labelled(df, label).filter(finite_or_null(SCORE).isNotNull())


def default_prediction(score: Column) -> Column:
    """Return 1 where the score exceeds the default threshold, otherwise 0."""
    return (score > DEFAULT_THRESHOLD).cast("int")


def confusion_counts(
    df: DataFrame,
    groups: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    label: str = LABEL,
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, predicting fraud above the threshold.

    Also supports streaming DataFrames.
    """
    is_fraud = named(label) == 1
    is_flagged = F.col(SCORE) > threshold
    return (
        filter_evaluable_rows(df, label)
        .groupBy(*groups)
        .agg(
            F.count_if(~is_fraud & ~is_flagged).alias("tn"),
            F.count_if(~is_fraud & is_flagged).alias("fp"),
            F.count_if(is_fraud & ~is_flagged).alias("fn"),
            F.count_if(is_fraud & is_flagged).alias("tp"),
        )
    )


def total_count() -> Column:
    """Return the sum of the four confusion counts."""
    return F.expr("tn + fp + fn + tp")


def accuracy() -> Column:
    """Compute the fraction of correct predictions from confusion counts."""
    return divide_or_zero(F.expr("tn + tp"), total_count())


def false_positive_rate() -> Column:
    """Compute the fraction of legitimate applications flagged as fraud; null if there are none."""
    return F.expr("try_divide(fp, fp + tn)")


def class_metrics(label_value: int) -> dict[str, Column]:
    """Compute counts, precision, recall and F1 for one class from confusion counts."""
    tp, fn, fp = map(F.col, ("tp", "fn", "fp") if label_value else ("tn", "fp", "fn"))
    return {
        "support": tp + fn,
        "predicted_count": tp + fp,
        "correct_count": tp,
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fn + fp),
    }


def classification_report(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return four rows per confusion matrix: one per class, plus macro and weighted averages."""
    no_fraud = class_metrics(0)
    fraud = class_metrics(1)
    total = total_count()
    macro_avg = {m: (no_fraud[m] + fraud[m]) / 2 for m in CLASS_METRICS}
    weighted_avg = {
        m: divide_or_zero(
            no_fraud[m] * no_fraud["support"] + fraud[m] * fraud["support"], total
        )
        for m in CLASS_METRICS
    }
    report_lines = {
        CLASS_NAMES[0]: no_fraud,
        CLASS_NAMES[1]: fraud,
        "macro_avg": macro_avg | {"support": total},
        "weighted_avg": weighted_avg | {"support": total},
    }
    structs = [
        F.struct(
            F.lit(name).alias("report_line"),
            *(metrics[column].alias(column) for column in (*CLASS_METRICS, "support")),
        )
        for name, metrics in report_lines.items()
    ]
    return counts_df.select(
        *groups, F.inline(F.array(*structs)), accuracy().alias("accuracy")
    )
