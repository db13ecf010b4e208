"""CSV files archived as a table with one row per line: ``file_name``, ``line_no``, ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_LINE_NO = 1
LINES_PER_CHUNK = 1_000_000


def drop_header_lines(archive_df: DataFrame) -> DataFrame:
    """Return the archive without its header lines."""
    return archive_df.filter(F.col("line_no") != HEADER_LINE_NO)


def restore_files(
    archive_df: DataFrame, output_dir: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write each archived file in line order to a ``file_name=<name>/`` partition.

    ``output_dir`` must not exist. Large files are split into chunks that each start with the
    header, so that no single task has to write the whole file.
    """
    lines_df = archive_df.withColumn(
        "piece", F.floor((F.col("line_no") - HEADER_LINE_NO) / lines_per_chunk)
    )
    extra_chunks_df = (
        lines_df.filter(F.col("piece") > 0).select("file_name", "piece").distinct()
    )
    headers_df = archive_df.filter(F.col("line_no") == HEADER_LINE_NO).join(
        extra_chunks_df, "file_name"
    )
    (
        lines_df.unionByName(headers_df)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "line_text")
        .write.partitionBy("file_name", "piece")
        .text(output_dir)
    )
