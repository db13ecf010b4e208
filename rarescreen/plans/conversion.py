"""Convert raw CSV files to a typed Parquet table and an optional stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarescreen.layout import APPLICATION_CSV_SCHEMA, LABEL, SEED
from rarescreen.operators.ordering import with_row_number
from rarescreen.operators.sampling import require_label, sample_by_class
from rarescreen.reporting import log
from rarescreen.sources.csv_files import infer_schema, read_csv
from rarescreen.sources.tables import write_parquet

SCHEMA_MODES = ("declared", "inferred", "text")


def convert_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sample_path: str | None = None,
    fraction: float = 0.1,
    label: str = LABEL,
    types: str = "declared",
    schema: str = APPLICATION_CSV_SCHEMA,
    seed: int = SEED,
) -> DataFrame:
    """Convert CSV files to Parquet, overwriting existing output, and return the written table.

    ``types`` is 'declared' (use ``schema``), 'inferred' (from all rows) or 'text' (all strings).
    If ``sample_path`` is set, ``fraction`` of each class is also written there. The sample is taken
    from the Parquet output to avoid parsing the CSV again. Raw rows have no reliable id, so they
    are numbered by content and duplicates are sampled independently. A file with a mismatched
    header fails the job before anything is written.
    """
    if types not in SCHEMA_MODES:
        raise ValueError(
            f"unknown typing {types!r}; choose from {', '.join(SCHEMA_MODES)}"
        )
    if types == "inferred":
        schema = infer_schema(spark, input_path)
    csv_df = read_csv(spark, input_path, None if types == "text" else schema)
    if sample_path:
        require_label(csv_df, label)

    parquet_df = write_parquet(csv_df, output_path, replace=True)
    log.info(
        "wrote %d rows to %s\n%s",
        parquet_df.count(),
        output_path,
        parquet_df.schema.treeString(),
    )
    if sample_path:
        sample_df = sample_by_class(
            with_row_number(parquet_df, "_row_no"), fraction, label, seed, ["_row_no"]
        )
        sample_count = write_parquet(
            sample_df.drop("_row_no"), sample_path, replace=True
        ).count()
        log.info("wrote %d sampled rows to %s", sample_count, sample_path)
    return parquet_df
