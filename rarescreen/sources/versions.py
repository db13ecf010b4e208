"""Versioned storage for atomically replacing a model or a small table.

Each version is written to a new directory and only then committed to the ``history`` log, whose
latest entry is the current version. Older versions are kept for rollback until the owner expires
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.runtime import create_small_table

_HISTORY_SCHEMA = "number bigint, folder string"


def publish_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a new directory under ``path``, then make it the current version."""
    version = _read_latest_entry(spark, path)[0] + 1
    version_dir = f"versions/{version}-{uuid.uuid4().hex}"
    write_fn(f"{path}/{version_dir}")
    create_small_table(spark, [(version, version_dir)], _HISTORY_SCHEMA).write.json(
        f"{path}/history", mode="append"
    )


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest published version, or ``path`` itself if it has no history."""
    version_dir = _read_latest_entry(spark, path)[1]
    return f"{path}/{version_dir}" if version_dir else path


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a Parquet table."""
    return spark.read.parquet(current_version_path(spark, path))


def _read_latest_entry(spark: SparkSession, path: str) -> tuple[int, str | None]:
    try:
        history_df = spark.read.json(f"{path}/history", schema=_HISTORY_SCHEMA)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return history_df.orderBy(F.desc("number"), "folder").first() or (0, None)
