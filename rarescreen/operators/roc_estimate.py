"""Approximate ROC AUC and target-FPR threshold, computed in two scans without sorting scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarescreen.functions.columns import named
from rarescreen.layout import LABEL, SCORE
from rarescreen.operators.confusion import filter_evaluable_rows
from rarescreen.operators.lookup import join_lookup
from rarescreen.operators.roc import TARGET_FPR

_SEARCH_STEPS = 9
_SKETCH_ACCURACY = 5000


def estimate_ranking_metrics(
    scores: DataFrame,
    by: Sequence[str],
    target_fpr: float = TARGET_FPR,
    label: str = LABEL,
) -> DataFrame:
    """Estimate ``roc_auc`` and a ``cutoff`` for each group with both classes.

    A quantile sketch splits the non-fraud scores into 512 bins, and scores equal to a bin edge get
    their own bin. Only pairs within a bin are approximated, as ties worth half, so the AUC error is
    at most 0.0012. The cutoff is a non-fraud score within 0.02% of the target rank; the ``fpr`` and
    ``recall`` reported at that cutoff are exact.
    """
    df = filter_evaluable_rows(scores, label).select(
        *by, named(label).alias("is_fraud"), SCORE
    )
    num_bins = 1 << _SEARCH_STEPS
    quantiles = [i / num_bins for i in range(1, num_bins)] + [1 - target_fpr]
    quantile_array = F.expr(f"array({', '.join(f'{q}D' for q in quantiles)})")
    sketches_df = (
        df.filter("is_fraud = 0")
        .groupBy(*by)
        .agg(F.percentile_approx(SCORE, quantile_array, _SKETCH_ACCURACY).alias("cuts"))
        .select(
            *by,
            F.slice("cuts", 1, num_bins - 1).alias("cuts"),
            F.element_at("cuts", -1).alias("cutoff"),
        )
    )

    # Count the bin edges below each score with a binary search, one projection per step.
    binned_df = join_lookup(df, sketches_df, by).withColumn("below", F.lit(0))
    for power in reversed(range(_SEARCH_STEPS)):
        step = 1 << power
        search_step_sql = (
            f"if(cuts[below + {step - 1}] < {SCORE}, below + {step}, below)"
        )
        binned_df = binned_df.withColumn("below", F.expr(search_step_sql))
    bin_no = F.expr(f"2 * below + int(get(cuts, below) <=> {SCORE})")

    is_fraud = F.col("is_fraud") == 1
    is_flagged = F.col(SCORE) >= F.col("cutoff")
    counts_df = binned_df.groupBy(*by, "cutoff", bin_no.alias("bin_no")).agg(
        F.count_if(is_fraud).alias("fraud"),
        F.count_if(~is_fraud).alias("other"),
        F.count_if(is_fraud & is_flagged).alias("tp"),
        F.count_if(~is_fraud & is_flagged).alias("fp"),
    )
    negatives_below = (
        F.sum("other").over(Window.partitionBy(*by).orderBy("bin_no"))
        - F.col("other") / 2
    )
    totals_df = (
        counts_df.withColumn("pairs_won", F.col("fraud") * negatives_below)
        .groupBy(*by, "cutoff")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("fraud", "other", "tp", "fp", "pairs_won")
            )
        )
    )
    return totals_df.filter("fraud > 0").select(
        *by,
        F.col("fraud").alias("fraud_count"),
        F.col("other").alias("other_count"),
        F.expr("pairs_won / fraud / other").alias("roc_auc"),
        "cutoff",
        F.expr("fp / other").alias("fpr"),
        F.expr("tp / fraud").alias("recall"),
    )
