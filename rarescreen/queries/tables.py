"""Readers for the input tables used by the queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rarescreen.operators.reshape import filter_valid_vectors
from rarescreen.runtime import new_scratch_path
from rarescreen.sources.line_archive import restore_files
from rarescreen.sources.tables import read_spread, read_table, table_path

# The length of the vectors in feature_vectors.
STORED_VECTOR_SIZE = 20


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled applications for compute-heavy queries, repartitioning if configured."""
    return read_spread(spark, table_path(data_dir, "applications"))


def scan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled applications without repartitioning, for simple filters and counts."""
    return read_table(spark, data_dir, "applications")


def read_incoming_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled application feed, including redelivered duplicates."""
    return read_table(spark, data_dir, "incoming_applications")


def read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feature vectors that are labelled and complete."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "feature_vectors"), STORED_VECTOR_SIZE
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log of several models evaluated on the same test set."""
    return read_table(spark, data_dir, "model_scores")


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV files to a scratch directory and return its path."""
    csv_dir = new_scratch_path(spark, "csv")
    restore_files(read_table(spark, data_dir, "application_csv"), csv_dir)
    return csv_dir


def unique_table_name() -> str:
    """Generate a unique table name for a test set, so no existing table is overwritten."""
    return f"test_rows_{uuid.uuid4().hex}"
