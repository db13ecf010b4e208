"""Score data with a classifier, and package it with its encoders as a deployable pipeline."""

from __future__ import annotations

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.errors import EncoderMismatchError, WrongModelKind
from rarescreen.layout import ENCODER_DIGEST, FEATURES, SCORE
from rarescreen.models.ensembles import BoostedTreesModel, EnsembleModel
from rarescreen.operators.confusion import default_prediction
from rarescreen.operators.encoding import FeatureEncoderModel
from rarescreen.sources.model_store import PlainModel, load_model

_CLASSIFIER_COLUMNS = ("rawPrediction", "probability", "prediction")


class ArrayToVector(PlainModel):
    """Pipeline stage that converts the ``features`` array to a Spark ML vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(FEATURES, array_to_vector(F.col(FEATURES)))


class Verdict(PlainModel):
    """The final stage of a screening pipeline.

    Adds ``score`` and ``predicted``, plus ``flagged`` (score >= threshold) if a threshold is set.
    Drops the intermediate columns from earlier stages.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(SCORE, _fraud_probability(dataset))
        decision_cols = {"predicted": default_prediction(F.col(SCORE))}
        if (threshold := self.state["threshold"]) is not None:
            decision_cols["flagged"] = (F.col(SCORE) >= threshold).cast("int")
        return scored_df.withColumns(decision_cols).drop(FEATURES, *_CLASSIFIER_COLUMNS)


def with_score(df: DataFrame, classifier: Model, output_col: str = SCORE) -> DataFrame:
    """Add the classifier's fraud probability. The ``features`` arrays must be complete."""
    pipeline = PipelineModel(_classifier_stages(classifier))
    predictions_df = pipeline.transform(df.withColumn("_array", F.col(FEATURES)))
    columns = {
        FEATURES: F.col("_array"),
        output_col: _fraud_probability(predictions_df),
    }
    return predictions_df.withColumns(columns).drop("_array", *_CLASSIFIER_COLUMNS)


def build_screening_model(
    encoder: FeatureEncoderModel, classifier: Model
) -> PipelineModel:
    """Build a Spark ML pipeline that classifies raw applications in batch or streaming mode."""
    return PipelineModel(
        [encoder, *_classifier_stages(classifier), Verdict(threshold=None)]
    )


def with_threshold(model: PipelineModel, threshold: float | None) -> PipelineModel:
    """Return a copy of the screening model that flags scores at or above ``threshold``."""
    return PipelineModel([*model.stages[:-1], Verdict(threshold=threshold)])


def load_screening_model(
    spark: SparkSession, path: str, encoder_path: str | None = None
) -> PipelineModel:
    """Load a saved screening pipeline, or build one from saved boosted trees and their encoders."""
    if encoder_path:
        classifier = load_model(spark, path, BoostedTreesModel)
        encoder = load_model(spark, encoder_path, FeatureEncoderModel)
        digest_mismatch = classifier.state.get(ENCODER_DIGEST) not in (
            None,
            encoder.digest,
        )
        if digest_mismatch or classifier.state["width"] != encoder.width:
            raise EncoderMismatchError(
                f"{path} was not trained on vectors of {encoder_path}"
            )
        return build_screening_model(encoder, classifier)
    model = load_model(spark, path, PipelineModel)
    if not model.stages or not isinstance(model.stages[-1], Verdict):
        raise WrongModelKind(
            f"{path} holds a PipelineModel that gives no fraud verdict"
        )
    return model


def _classifier_stages(classifier: Model) -> list[Model]:
    return (
        [classifier]
        if isinstance(classifier, EnsembleModel)
        else [ArrayToVector(), classifier]
    )


def _fraud_probability(predictions_df: DataFrame) -> Column:
    if "probability" in predictions_df.columns:
        # A classifier trained without fraud examples has no positive-class probability.
        return F.zeroifnull(F.get(vector_to_array(F.col("probability")), 1))
    return F.expr("least(greatest(prediction, 0D), 1D)")
