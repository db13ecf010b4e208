"""Evaluation metrics for logged model scores and cross-validation trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarescreen.layout import ID, SCORE
from rarescreen.operators import confusion
from rarescreen.operators.roc import ScoreCurves, apply_thresholds
from rarescreen.operators.roc_estimate import estimate_ranking_metrics
from rarescreen.operators.trials import FOLD_METRICS, rank_trials, summarise_trials
from rarescreen.queries import tables
from rarescreen.sources.tables import read_table

_BY_MODEL = ["model_name"]


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class metrics at the default and 5% FPR thresholds."""
    return _build_score_curves(spark, data_dir).threshold_report()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix and false positive rate at the default threshold."""
    counts = confusion.confusion_counts(tables.model_scores(spark, data_dir), _BY_MODEL)
    return counts.withColumn("fpr", confusion.false_positive_rate())


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus averages and accuracy."""
    return confusion.classification_report(confusion_matrix(spark, data_dir), _BY_MODEL)


def basic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, precision, recall, F1 and exact ROC AUC."""
    return (
        _build_score_curves(spark, data_dir)
        .metrics()
        .select(*_BY_MODEL, "row_count", *FOLD_METRICS)
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve points and AUC for plotting on a single chart."""
    return _build_score_curves(spark, data_dir).roc_points()


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's average precision (PR AUC), a metric suited to imbalanced classes."""
    metrics = _build_score_curves(spark, data_dir).metrics()
    return metrics.select(*_BY_MODEL, "row_count", "fraud_count", "average_precision")


def recall_at_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's fraud recall at a 5% false positive rate, the primary metric."""
    return _build_score_curves(spark, data_dir).target_points()


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged score at the default threshold and at its model's target threshold."""
    scores = tables.model_scores(spark, data_dir).select(ID, *_BY_MODEL, SCORE)
    return apply_thresholds(scores, recall_at_fpr(spark, data_dir), _BY_MODEL)


def compare_model_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by recall at 5% FPR, also reporting recall at the default threshold."""
    return _build_score_curves(spark, data_dir).recall_ranking()


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and 5% FPR threshold without sorting the scores."""
    return estimate_ranking_metrics(tables.model_scores(spark, data_dir), _BY_MODEL)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of five metrics across each logged trial's folds."""
    return summarise_trials(*_read_trial_logs(spark, data_dir))


def rank_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trials of each logged hyperparameter search by mean validation score."""
    return rank_trials(*_read_trial_logs(spark, data_dir))


def _build_score_curves(spark: SparkSession, data_dir: str) -> ScoreCurves:
    return ScoreCurves(tables.model_scores(spark, data_dir), _BY_MODEL)


def _read_trial_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fold_predictions"), read_table(
        spark, data_dir, "trials"
    )
