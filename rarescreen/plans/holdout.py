"""Train a single model and evaluate it on a holdout set."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from rarescreen.layout import ID, LABEL, SCORE, SEED
from rarescreen.models.fitting import fit
from rarescreen.models.importance import rank_by_importance
from rarescreen.models.learners import (
    AdaBoost,
    BoostedTrees,
    Forest,
    Learner,
    decision_tree,
)
from rarescreen.models.scoring import build_screening_model
from rarescreen.models.training_set import TrainingSet
from rarescreen.operators.encoding import FeatureEncoder
from rarescreen.operators.reshape import filter_labelled
from rarescreen.operators.sampling import split_by_class
from rarescreen.operators.summaries import class_sizes
from rarescreen.plans.assessment import report_quality
from rarescreen.reporting import log
from rarescreen.sources.model_store import save_model

# Baseline hyperparameters for each model family, before any tuning.
BASELINES = {
    "decision_tree": decision_tree(max_depth=6, min_leaf_rows=20),
    "random_forest": Forest(),
    "adaboost": AdaBoost(),
    "boosted_trees": BoostedTrees(),
}


@dataclass(frozen=True)
class TrainingResult:
    """A fitted screening model, its input features and the fraud class weight used in training."""

    model: PipelineModel
    features: Collection[str]
    fraud_weight: float


def train_model(
    applications: DataFrame,
    learner: Learner,
    weighted: bool = False,
    select: bool = False,
) -> TrainingResult:
    """Fit an encoder and a classifier on the labelled rows, mean-imputing missing numeric values.

    ``weighted`` gives both classes the same total weight, which avoids a neighbour search and
    oversampling. ``select`` keeps only features with importance at or above the mean.
    """
    labelled_df = filter_labelled(applications)
    encoder = FeatureEncoder(scaler=None, fill_gaps=True).fit(labelled_df)
    if select:
        selected_df = (
            rank_by_importance(labelled_df, encoder)
            .filter("selected")
            .select("feature")
        )
        encoder = encoder.restricted_to({name for (name,) in selected_df.collect()})
        log.info("selected features: %s", encoder.slot_names)
    fraud_weight = 1.0
    if weighted:
        class_counts = class_sizes(labelled_df)
        if not all(class_counts.values()):
            raise ValueError("class weights need rows of both classes")
        fraud_weight = class_counts[0] / class_counts[1]
    vectors_df = encoder.transform(labelled_df)
    training_set = TrainingSet.of(
        vectors_df, fraud_weight, width=encoder.width, stored=False
    )
    classifier = fit(learner, training_set)
    return TrainingResult(
        build_screening_model(encoder, classifier), encoder.slot_names, fraud_weight
    )


def train_and_test(
    applications: DataFrame,
    learner: Learner,
    weighted: bool = False,
    select: bool = False,
    test_share: float = 0.25,
    seed: int = SEED,
) -> tuple[TrainingResult, DataFrame]:
    """Run ``train_model`` on a stratified split; also return predictions for all labelled rows."""
    split_df = split_by_class(applications, test_share, seed)
    result = train_model(
        split_df.filter("split = 'train'").drop("split"), learner, weighted, select
    )
    return result, result.model.transform(split_df).select(
        ID, LABEL, "split", SCORE, "predicted"
    )


def build_baseline(
    applications: DataFrame,
    model_path: str,
    family: str = "boosted_trees",
    weighted: bool = False,
    select: bool = False,
) -> DataFrame:
    """Train an untuned model on a 75/25 split, save it and report train and test metrics."""
    result, scored_df = train_and_test(
        applications, BASELINES[family], weighted, select
    )
    save_model(result.model, model_path)
    return report_quality(scored_df, ["split"])
