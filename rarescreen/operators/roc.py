"""Score evaluation across all thresholds: ROC curves, AUC and operating points."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import finite_or_null, named, divide_or_zero
from rarescreen.layout import LABEL, SCORE
from rarescreen.operators.confusion import (
    CLASS_METRICS,
    DEFAULT_THRESHOLD,
    accuracy,
    class_metrics,
    default_prediction,
    false_positive_rate,
    filter_evaluable_rows,
    total_count,
)
from rarescreen.operators.lookup import join_lookup
from rarescreen.operators.ordering import (
    partition_by_range,
    with_running_totals,
    with_rank,
)
from rarescreen.operators.sampling import to_exact_fraction

# Fraction of legitimate applicants that the bank is willing to flag.
TARGET_FPR = 0.05


class ScoreCurves:
    """Confusion counts at each distinct score for every group in ``by``.

    To avoid skew from frequent scores or large groups, tied scores are aggregated before the
    shuffle and distinct scores are range-partitioned. The input is scanned once, regardless of how
    many methods are called. All results are exact.
    """

    def __init__(self, scores: DataFrame, by: Sequence[str], label: str = LABEL):
        self._by = list(by)
        self._label = label
        counts_df = (
            filter_evaluable_rows(scores, label)
            .groupBy(*by, F.col(SCORE).cast("double").alias("threshold"))
            .agg(
                F.count_if(named(label) == 1).alias("fraud"),
                F.count_if(named(label) == 0).alias("other"),
            )
        )
        partitioned_df = partition_by_range(counts_df, [*by, F.desc("threshold")])
        # An intermediate point is not a corner if its incoming and outgoing steps are identical.
        is_corner = F.expr(
            "fraud_so_far + other_so_far = fraud + other"
            " or not (fraud <=> fraud_next and other <=> other_next)"
        )
        # Count pairs where a fraud row outranks a non-fraud row at this score; ties count as half.
        concordant_pairs = F.expr("other * (fraud_so_far - fraud / 2)")
        self._points = with_running_totals(
            partitioned_df, by, ["fraud", "other"]
        ).withColumns({"is_corner": is_corner, "pairs_won": concordant_pairs})

    def metrics(self) -> DataFrame:
        """Return default-threshold counts and metrics, ROC AUC and average precision per group."""
        precision = F.expr("fraud_so_far / (fraud_so_far + other_so_far)")
        summary_df = self._per_group(
            F.sum("pairs_won").alias("pairs_won"),
            F.sum(F.col("fraud") * precision).alias("precision_sum"),
        )
        fraud_metrics = class_metrics(1)
        return summary_df.select(
            *self._by,
            total_count().alias("row_count"),
            F.col("fraud_total").alias("fraud_count"),
            "tp",
            "fp",
            "fn",
            "tn",
            accuracy().alias("accuracy"),
            *(fraud_metrics[metric].alias(metric) for metric in CLASS_METRICS),
            _pair_fraction("pairs_won").alias("roc_auc"),
            divide_or_zero(F.col("precision_sum"), F.col("fraud_total")).alias(
                "average_precision"
            ),
        )

    def roc_points(self) -> DataFrame:
        """Return the ROC corner points, starting at (0, 0), for each group with both classes."""
        corners_df = with_running_totals(
            self._points.withColumn("corners", F.col("is_corner").cast("int")),
            self._by,
            ["corners", "pairs_won"],
            again=True,
        ).filter("is_corner and fraud_total > 0 and other_total > 0")
        point = F.struct(
            F.col("corners_so_far").alias("point_no"), *_current_point_columns()
        )
        origin = F.struct(F.lit(0).alias("point_no"), *_origin_columns())
        points = F.when(F.col("corners_so_far") == 1, F.array(origin, point)).otherwise(
            F.array(point)
        )
        roc_auc = _pair_fraction("pairs_won_total").alias("roc_auc")
        return corners_df.select(
            *self._by, F.inline(points), "fraud_total", "other_total", roc_auc
        ).select(
            *self._by,
            "point_no",
            "threshold",
            "tp",
            "fp",
            F.expr("tp / fraud_total").alias("tpr"),
            F.expr("fp / other_total").alias("fpr"),
            "roc_auc",
        )

    def operating_points(self, target_fpr: float = TARGET_FPR) -> DataFrame:
        """Return confusion counts per ``threshold_kind`` for each group with both classes.

        'default' flags scores above 0.5. 'target' flags scores at or above the ROC corner whose
        false-positive rate is closest to ``target_fpr``; ties go to the highest threshold.
        """
        target = to_exact_fraction(target_fpr).limit_denominator(1_000_000)

        def build_candidate(threshold: Column, tp: Column, fp: Column) -> Column:
            # Use integer arithmetic so that rounding errors cannot affect tie-breaking.
            distance = F.abs(
                fp * target.denominator - F.col("other_total") * target.numerator
            )
            return F.struct(
                distance.alias("miss"), fp.alias("fp"), tp.alias("tp"), threshold
            )

        corner = F.when(F.col("is_corner"), build_candidate(*_current_point_columns()))
        closest = F.least("corner", build_candidate(*_origin_columns()))
        points = F.array(
            _kind("default", F.lit(DEFAULT_THRESHOLD), F.col("tp"), F.col("fp")),
            _kind("target", closest["threshold"], closest["tp"], closest["fp"]),
        )
        return (
            self._per_group(F.min(corner).alias("corner"))
            .filter("fraud_total > 0 and other_total > 0")
            .select(*self._by, F.inline(points))
        )

    def target_points(self, target_fpr: float = TARGET_FPR) -> DataFrame:
        """Return each group's target ``threshold`` with its TP and FP counts, FPR and recall."""
        return (
            self.operating_points(target_fpr)
            .filter("threshold_kind = 'target'")
            .withColumns(
                {"fpr": false_positive_rate(), "recall": class_metrics(1)["recall"]}
            )
            .select(*self._by, "threshold", "tp", "fp", "fpr", "recall")
        )

    def threshold_report(self, target_fpr: float = TARGET_FPR) -> DataFrame:
        """Return counts, precision, recall, F1 and ``fpr`` per group, threshold kind and class."""
        class_structs = [
            F.struct(
                F.lit(label_value).alias(self._label),
                "threshold",
                *(
                    metric.alias(name)
                    for name, metric in class_metrics(label_value).items()
                ),
                false_positive_rate().alias("fpr"),
            )
            for label_value in (0, 1)
        ]
        points_df = self.operating_points(target_fpr)
        return points_df.select(
            *self._by, "threshold_kind", F.inline(F.array(*class_structs))
        )

    def recall_ranking(self, target_fpr: float = TARGET_FPR) -> DataFrame:
        """Return fraud recall at both thresholds in long format, ranked by ``target_recall``."""
        recall_df = (
            self.operating_points(target_fpr)
            .withColumn("metric", F.concat("threshold_kind", F.lit("_recall")))
            .groupBy(*self._by)
            .pivot("metric", ["default_recall", "target_recall"])
            .agg(F.max(class_metrics(1)["recall"]))
        )
        return (
            with_rank(recall_df, [F.desc("target_recall"), *self._by])
            .unpivot([*self._by, "rank_no"], None, "metric", "recall")
            .select(*self._by, "metric", "recall", F.col("rank_no").cast("int"))
        )

    def _per_group(self, *aggregates: Column) -> DataFrame:
        """Compute class sizes, default-threshold confusion counts and ``aggregates`` per group."""
        prediction = default_prediction(F.col("threshold"))
        return (
            self._points.groupBy(*self._by, "fraud_total", "other_total")
            .agg(
                F.sum(prediction * F.col("fraud")).alias("tp"),
                F.sum(prediction * F.col("other")).alias("fp"),
                *aggregates,
            )
            .withColumns(
                {"fn": F.expr("fraud_total - tp"), "tn": F.expr("other_total - fp")}
            )
        )


def apply_thresholds(
    scores: DataFrame, thresholds: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each group's ``threshold`` and the predictions ``flag_default`` and ``flag_target``."""
    score = finite_or_null(SCORE)
    return join_lookup(
        scores, thresholds.select(*by, "threshold"), by, "left"
    ).withColumns(
        {
            "flag_default": default_prediction(score),
            "flag_target": (score >= F.col("threshold")).cast("int"),
        }
    )


def _current_point_columns() -> list[Column]:
    return [
        F.col("threshold"),
        F.expr("fraud_so_far as tp"),
        F.expr("other_so_far as fp"),
    ]


def _origin_columns() -> list[Column]:
    """Return the columns for the ROC origin, where no row is predicted positive."""
    return [
        F.lit(math.inf).alias("threshold"),
        F.lit(0).alias("tp"),
        F.lit(0).alias("fp"),
    ]


def _kind(name: str, threshold: Column, tp: Column, fp: Column) -> Column:
    return F.struct(
        F.lit(name).alias("threshold_kind"),
        threshold.alias("threshold"),
        (F.col("other_total") - fp).alias("tn"),
        fp.alias("fp"),
        (F.col("fraud_total") - tp).alias("fn"),
        tp.alias("tp"),
    )


def _pair_fraction(pair_count_col: str) -> Column:
    return F.expr(f"try_divide({pair_count_col}, double(fraud_total) * other_total)")
