"""Streaming jobs that ingest, encode and score incoming applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarescreen.layout import APPLICATION_CSV_SCHEMA, ID, SCORE
from rarescreen.models.scoring import load_screening_model
from rarescreen.operators.encoding import FeatureEncoderModel
from rarescreen.plans.features import build_vector_table
from rarescreen.sources.csv_files import CSV_DIALECT, to_string_schema, cast_to_schema
from rarescreen.sources.model_store import load_model
from rarescreen.streaming.plumbing import (
    FILES_PER_BATCH,
    append_to_table,
    deduplicate_applications,
)


def ingest_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
    schema: str = APPLICATION_CSV_SCHEMA,
    files_per_batch: int = FILES_PER_BATCH,
    named_by_folder: bool = False,
) -> StreamingQuery:
    """Append each record of the incoming CSV files, with its ``file_name``, to a Parquet table.

    With ``named_by_folder``, each file is read as chunks under a ``file_name=<name>`` partition.
    A file whose header does not match ``schema`` fails the stream before its rows are written.
    """
    reader = spark.readStream.options(
        header=True,
        enforceSchema=False,
        maxFilesPerTrigger=files_per_batch,
        **CSV_DIALECT,
    )
    string_schema = to_string_schema(schema)
    if named_by_folder:
        raw_df = reader.csv(
            input_path, schema=f"{string_schema}, file_name string, piece int"
        ).drop("piece")
    else:
        # The file name is URI-encoded. Escape "+" so that url_decode does not turn it into a space.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        raw_df = reader.csv(input_path, schema=string_schema).withColumn(
            "file_name", file_name
        )
    return append_to_table(
        cast_to_schema(raw_df, schema), output_path, checkpoint_path, every
    )


def encode_feed(
    feed: DataFrame,
    encoder_path: str,
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Encode applications with saved encoders and append each vector to a table exactly once."""
    encoder = load_model(feed.sparkSession, encoder_path, FeatureEncoderModel)
    vectors_df = build_vector_table(
        deduplicate_applications(feed, encoder.input_columns), encoder
    )
    return append_to_table(vectors_df, output_path, checkpoint_path, every)


def score_feed(
    feed: DataFrame,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
    encoder_path: str | None = None,
) -> StreamingQuery:
    """Score applications with a saved model and append each prediction to a table exactly once.

    For a model trained on stored vectors, ``encoder_path`` must point to their encoders.
    """
    model = load_screening_model(feed.sparkSession, model_path, encoder_path)
    required_cols = ["submitted_at", *model.stages[0].input_columns]
    scored_df = model.transform(deduplicate_applications(feed, required_cols))
    prediction_cols = [
        name for name in (SCORE, "predicted", "flagged") if name in scored_df.columns
    ]
    predictions_df = scored_df.select(ID, "submitted_at", *prediction_cols)
    return append_to_table(predictions_df, output_path, checkpoint_path, every)
