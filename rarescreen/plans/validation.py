"""Initial evaluation of a labelled table: exploration, cross-validation and a holdout test."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import quoted
from rarescreen.layout import SCORE, SEED
from rarescreen.models.fitting import fit_models
from rarescreen.models.learners import BoostedTrees, Learner
from rarescreen.models.scoring import build_screening_model
from rarescreen.models.training_set import TrainingSet
from rarescreen.operators.encoding import FeatureEncoder, FeatureEncoderModel
from rarescreen.operators.reshape import union_all
from rarescreen.operators.roc import ScoreCurves
from rarescreen.operators.sampling import deal_folds, split_by_class
from rarescreen.operators.trials import FOLD_METRICS
from rarescreen.operators.undersampling import mark_undersample, undersample_at_random
from rarescreen.plans.exploration import explore
from rarescreen.reporting import report_table
from rarescreen.runtime import map_concurrently, materialize, run_concurrently
from rarescreen.sources.tables import write_parquet


def validate_table(
    applications: DataFrame,
    output_path: str,
    folds: int = 5,
    learner: Learner = BoostedTrees(),
    seed: int = SEED,
) -> DataFrame:
    """Explore, split, cross-validate and test; the input needs no ids and may contain duplicates.

    Writes ``exploration``, ``metrics`` and ``scores`` under ``output_path`` and returns the scores:
    every labelled row with its ``split``, its ``fold_no`` (training rows only), a ``kept`` flag for
    rows used to train the model that scores the test set, and its out-of-sample ``score``.
    Each model's training rows are undersampled to balanced classes after fold assignment.
    """

    def write_scores() -> DataFrame:
        scored_df = _score_out_of_fold(
            split_by_class(applications, seed=seed), folds, learner, seed
        )
        added_cols = ("split", "fold_no", "kept", SCORE)
        input_cols = (
            quoted(name) for name in applications.columns if name not in added_cols
        )
        return write_parquet(
            scored_df.select(*input_cols, *added_cols), f"{output_path}/scores"
        )

    steps = {
        "look": lambda: explore(applications, f"{output_path}/exploration"),
        "scores": write_scores,
    }
    scores_df = run_concurrently(applications.sparkSession, steps)["scores"]
    group_cols = ["split", "fold_no"]
    metrics_df = write_parquet(
        ScoreCurves(scores_df, group_cols).metrics(), f"{output_path}/metrics"
    )
    report_table(
        "folds and test rows",
        metrics_df.select(*group_cols, *FOLD_METRICS).orderBy(*group_cols),
    )
    return scores_df


def _score_out_of_fold(
    df: DataFrame, folds: int, learner: Learner, seed: int
) -> DataFrame:
    folds_df = deal_folds(df.filter("split = 'train'"), folds, seed)
    train_df = materialize(mark_undersample(folds_df, seed=seed))
    test_df = df.filter("split = 'test'").withColumn("kept", F.lit(False))
    holdout_dfs = {
        fold: train_df.filter(F.col("fold_no") == fold) for fold in range(folds)
    } | {None: test_df}

    def prepare_fold(fold: int | None) -> tuple[FeatureEncoderModel, TrainingSet]:
        if fold is None:
            balanced_df = train_df.filter("kept")
        else:
            balanced_df = undersample_at_random(
                train_df.filter(F.col("fold_no") != fold), seed=seed
            )
        balanced_df = balanced_df.drop("split", "fold_no", "kept")
        encoder = FeatureEncoder(scaler=None, fill_gaps=True).fit(balanced_df)
        return encoder, TrainingSet.of(
            encoder.transform(balanced_df), width=encoder.width
        )

    def score_fold(fold: int | None, classifier: Model) -> DataFrame:
        return build_screening_model(fold_inputs[fold][0], classifier).transform(
            holdout_dfs[fold]
        )

    fold_inputs = dict(
        zip(holdout_dfs, map_concurrently(df.sparkSession, prepare_fold, holdout_dfs))
    )
    jobs = {
        fold: (learner, training_set) for fold, (_, training_set) in fold_inputs.items()
    }
    return union_all(fit_models(jobs, score_fold).values())
