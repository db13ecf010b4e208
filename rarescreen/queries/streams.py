"""Queries that run the streaming jobs until all available input is processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from rarescreen.queries import tables
from rarescreen.queries.preparation import save_encoders
from rarescreen.queries.training import save_screening_model
from rarescreen.runtime import new_scratch_path
from rarescreen.sources.tables import table_path
from rarescreen.sources.versions import read_current
from rarescreen.streaming import intake, monitoring
from rarescreen.streaming.plumbing import read_feed, read_score_log

_CSV_BATCHES = 3


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files in up to three micro-batches and return the resulting Parquet table."""
    csv_dir, (output, checkpoint) = tables.restore_csv_folder(
        spark, data_dir
    ), _stream_paths(spark)
    file_count = len(spark.read.text(csv_dir).inputFiles())
    files_per_batch = max(math.ceil(file_count / _CSV_BATCHES), 1)
    intake.ingest_csv(
        spark,
        csv_dir,
        output,
        checkpoint,
        files_per_batch=files_per_batch,
        named_by_folder=True,
    ).awaitTermination()
    return spark.read.parquet(output)


def stream_encode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and encode the application feed, and return the feature vectors."""
    encoder_path, (output, checkpoint) = save_encoders(spark, data_dir), _stream_paths(
        spark
    )
    intake.encode_feed(
        _read_incoming_stream(spark, data_dir), encoder_path, output, checkpoint
    ).awaitTermination()
    return spark.read.parquet(output)


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and score the application feed, and return the predictions."""
    model_path, (output, checkpoint) = save_screening_model(
        spark, data_dir
    ), _stream_paths(spark)
    intake.score_feed(
        _read_incoming_stream(spark, data_dir), model_path, output, checkpoint
    ).awaitTermination()
    return spark.read.parquet(output)


def stream_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's numeric features by day: missing and negative counts, range and mean."""
    output, checkpoint = _stream_paths(spark)
    monitoring.track_profile(
        _read_incoming_stream(spark, data_dir), output, checkpoint
    ).awaitTermination()
    return read_current(spark, output)


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily confusion matrix, recall and FPR from the score log."""
    output, checkpoint = _stream_paths(spark)
    scores_df = read_score_log(spark, _table_glob(data_dir, "model_scores"))
    monitoring.track_confusion(scores_df, output, checkpoint).awaitTermination()
    return read_current(spark, output)


def _read_incoming_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, _table_glob(data_dir, "incoming_applications"))


def _stream_paths(spark: SparkSession) -> tuple[str, str]:
    base_dir = new_scratch_path(spark, "stream")
    return f"{base_dir}/table", f"{base_dir}/checkpoint"


def _table_glob(data_dir: str, table_name: str) -> str:
    """Return the table path as a glob, so a stream can read either a single file or a directory."""
    return table_path(data_dir, "{" + table_name + "}")
