"""Raw CSV ingestion: Parquet conversion, schema inference and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarescreen.layout import APPLICATION_CSV_SCHEMA
from rarescreen.plans.conversion import convert_csv
from rarescreen.queries import tables
from rarescreen.runtime import new_scratch_path, create_small_table
from rarescreen.sources.csv_files import (
    find_malformed_lines,
    infer_column_types,
    read_csv,
)
from rarescreen.sources.line_archive import drop_header_lines
from rarescreen.sources.tables import read_table


def csv_to_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw CSV files to typed Parquet, write a 10% sample and return the full copy."""
    csv_dir = tables.restore_csv_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "conversion")
    return convert_csv(spark, csv_dir, f"{output_dir}/copy", f"{output_dir}/sample")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer CSV column types from all lines, showing where malformed values force a string type."""
    column_types = infer_column_types(
        read_csv(spark, tables.restore_csv_folder(spark, data_dir))
    )
    schema = (
        "column_no int, column_name string, inferred_type string, filled_count bigint"
    )
    return create_small_table(spark, column_types, schema)


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV lines that lose values when parsed with the schema, and their invalid columns."""
    lines = drop_header_lines(read_table(spark, data_dir, "application_csv"))
    malformed_lines = find_malformed_lines(lines, APPLICATION_CSV_SCHEMA)
    return malformed_lines.select("file_name", "line_no", "field_count", "bad_columns")
