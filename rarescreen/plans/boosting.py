"""Train the fraud model on stored feature vectors, from scratch or from a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.errors import NoHardExamplesError, MinorityClassSizeError
from rarescreen.layout import ENCODER_DIGEST, FEATURES, ID, LABEL, SCORE, SEED
from rarescreen.models.ensembles import BoostedTreesModel
from rarescreen.models.fitting import continue_boosting, fit
from rarescreen.models.learners import BoostedTrees
from rarescreen.models.scoring import with_score
from rarescreen.models.training_set import TrainingSet
from rarescreen.operators.confusion import default_prediction
from rarescreen.operators.neighbours import APPROXIMATE_SLACK
from rarescreen.operators.ordering import with_row_number
from rarescreen.operators.oversampling import adasyn, smote
from rarescreen.operators.reshape import filter_labelled, filter_valid_vectors
from rarescreen.operators.sampling import bernoulli_mask
from rarescreen.plans.assessment import report_quality
from rarescreen.reporting import log
from rarescreen.runtime import materialize
from rarescreen.sources.model_store import load_model, save_model
from rarescreen.sources.tables import read_spread

_ROW_NO = "_row_no"


@dataclass(frozen=True)
class BoostingRun:
    """The saved model, all valid vectors with their scores, and metrics grouped by ``sampled``."""

    model: BoostedTreesModel
    scored: DataFrame
    metrics: DataFrame


def train_from_vectors(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    ratio: float = 0.3,
    resume: bool = False,
    fraction: float = 0.3,
    width: int | None = None,
    unique_ids: bool = True,
    learner: BoostedTrees = BoostedTrees(),
    seed: int = SEED,
) -> BoostingRun:
    """Sample the vectors, oversample fraud with ADASYN, then train, save and evaluate the model.

    ``ratio`` is the target ratio of fraud to non-fraud rows. With ``resume``, the model at
    ``model_path`` gains ``learner.n_estimators`` trees and keeps its other hyperparameters. If
    ``unique_ids`` is false, row numbers serve as the sampling key, so duplicates and rows without
    an id are sampled independently. Rows outside the sample never influence the model, so their
    metrics give an unbiased estimate of its performance.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"the ratio must lie above 0 and at most at 1, not at {ratio}")
    base_model = load_model(spark, model_path, BoostedTreesModel) if resume else None
    df, key_col = read_spread(spark, input_path), ID
    digest = df.schema[FEATURES].metadata.get(ENCODER_DIGEST)
    if not unique_ids or ID not in df.columns:
        df = with_row_number(df, _ROW_NO, last=[LABEL])
        key_col = _ROW_NO
    is_sampled = bernoulli_mask(fraction, seed, [key_col])
    vectors_df = filter_valid_vectors(df, width).withColumn("sampled", is_sampled)

    sample_df = materialize(
        vectors_df.filter("sampled").select(key_col, LABEL, FEATURES)
    )
    training_set = TrainingSet.of(_oversample(sample_df, ratio, seed, key_col))
    if base_model is None:
        model = fit(learner, training_set)
    else:
        model = continue_boosting(base_model, training_set, learner.n_estimators)
    save_model(BoostedTreesModel(**model.state, **{ENCODER_DIGEST: digest}), model_path)

    model = load_model(spark, model_path, BoostedTreesModel)
    scored_df = with_score(vectors_df.drop(_ROW_NO), model)
    scored_df = materialize(
        scored_df.withColumn("predicted", default_prediction(F.col(SCORE)))
    )
    if skipped_count := filter_labelled(df).count() - scored_df.count():
        hint = "building the features with --fill-gaps keeps rows with gaps"
        log.warning(
            "ignored %d labelled rows without a complete vector; %s",
            skipped_count,
            hint,
        )
    return BoostingRun(model, scored_df, report_quality(scored_df, ["sampled"]))


def _oversample(
    sample_df: DataFrame, ratio: float, seed: int, key_col: str
) -> DataFrame:
    options = {"seed": seed, "slack": APPROXIMATE_SLACK, "id_col": key_col}
    try:
        return adasyn(sample_df, ratio, **options)
    except NoHardExamplesError as exc:
        log.warning("spreading the new rows evenly: %s", exc)
        return smote(sample_df, ratio, **options)
    except MinorityClassSizeError as exc:
        log.warning("training without oversampling: %s", exc)
        return sample_df
