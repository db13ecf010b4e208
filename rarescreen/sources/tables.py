"""Read and write Parquet directories and catalog tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rarescreen.runtime import map_concurrently

SPREAD_TASKS_KEY = "spark.rarescreen.spreadTasks"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, optionally repartitioning it for compute-heavy jobs.

    The table is repartitioned only if ``SPREAD_TASKS_KEY`` is set to a partition count. This
    improves parallelism for files with a few large row groups, which cannot be split.
    """
    df = spark.read.parquet(path)
    num_partitions = int(spark.conf.get(SPREAD_TASKS_KEY, "0"))
    return (
        df.repartition(num_partitions, "_metadata.row_index") if num_partitions else df
    )


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Fails if ``path`` exists, unless ``replace``."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to a new subdirectory named after it, and return the written tables."""
    written_dfs = map_concurrently(
        spark, lambda name: write_parquet(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def replace_named_table(
    df: DataFrame, name: str, location: str | None = None
) -> DataFrame:
    """Create or overwrite the catalog table ``name`` with ``df``, and return the table.

    Without a ``location``, the files are written to the session's warehouse directory.
    """
    options = {"path": location} if location else {}
    df.write.saveAsTable(name, format="parquet", mode="overwrite", **options)
    return df.sparkSession.table(name)
