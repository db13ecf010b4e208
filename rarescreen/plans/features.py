"""Build and save feature vectors and encoders from a table of applications."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from rarescreen.functions.columns import quoted
from rarescreen.layout import ENCODER_DIGEST, FEATURES, ID, LABEL, NON_FEATURE_COLUMNS
from rarescreen.operators.encoding import (
    MAX_CATEGORIES,
    FeatureEncoder,
    FeatureEncoderModel,
)
from rarescreen.operators.roles import infer_type_roles
from rarescreen.reporting import log
from rarescreen.sources.model_store import load_model, save_model
from rarescreen.sources.tables import read_spread, write_parquet


def build_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    encoder_path: str,
    exclude: Collection[str] = (),
    label: str = LABEL,
    scaler: str = "minmax",
    fill_gaps: bool = False,
    ml_vectors: bool = False,
    most_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Fit the encoder on all rows, then save it and the vectors, overwriting existing output.

    Ids, timestamps and the columns in ``exclude`` are never used as features. Vectors are written
    as arrays, or as Spark ML vectors with ``ml_vectors``. Their column metadata holds the encoder
    digest, so a model trained on them can later be matched to its encoder.
    """
    exclude = {*NON_FEATURE_COLUMNS, *exclude}
    estimator = FeatureEncoder(
        scaler, label, exclude, fill_gaps, most_categories=most_categories
    )
    df = read_spread(spark, input_path)
    roles = infer_type_roles(df, label, exclude)
    log.info("categories: %s\nnumbers: %s", roles.text, roles.numbers)
    log.info("excluded: %s\nskipped for their type: %s", roles.excluded, roles.skipped)

    encoder = estimator.fit(df)
    save_model(encoder, encoder_path)
    vectors_df = build_vector_table(df, encoder, label)
    metadata = {ENCODER_DIGEST: encoder.digest}
    if ml_vectors:
        vectors_df = vectors_df.withColumn(
            FEATURES, array_to_vector(vectors_df[FEATURES])
        )
        metadata["ml_attr"] = {"num_attrs": encoder.width}
    return write_parquet(
        vectors_df.withMetadata(FEATURES, metadata), output_path, replace=True
    )


def encode_with_saved_encoder(
    df: DataFrame, encoder_path: str, label: str = LABEL
) -> DataFrame:
    """Encode batch or streaming rows with the vector layout and scaling used in training."""
    encoder = load_model(df.sparkSession, encoder_path, FeatureEncoderModel)
    return build_vector_table(df, encoder, label)


def build_vector_table(
    df: DataFrame, encoder: FeatureEncoderModel, label: str = LABEL
) -> DataFrame:
    """Return the id and label columns, if present, followed by the feature vector."""
    passthrough_cols = [quoted(name) for name in (ID, label) if name in df.columns]
    return encoder.transform(df).select(*passthrough_cols, FEATURES)
