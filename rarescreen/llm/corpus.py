"""Helpers for keying documents, joining results back and materializing intermediate tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.functions.columns import named
from rarescreen.runtime import new_scratch_path, session_setting

DOC_KEY = ["doc", "version"]
NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str) -> Column:
    """Cast a column, given as a Column or by name, to string and replace null with ``""``."""
    column = named(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return ``doc`` (the id, nulls last) and ``version`` (a text hash to disambiguate ids)."""
    return [
        F.coalesce(named(id_col).cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64(text_or_empty(text_col)).alias("version"),
    ]


def restore_id(column: str = "doc") -> Column:
    """Convert a ``doc`` key back to the original id, mapping the sentinel to null."""
    return F.nullif(F.col(column), F.lit(NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` as UTF-8 bytes."""
    text = text_or_empty(text_col).cast("binary").alias("text")
    return docs.select(*key_columns(id_col, text_col), text)


def nest_rows(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``DOC_KEY`` to avoid name collisions."""
    return docs.select(
        F.struct("*").alias("row"), *key_columns(id_col, text_col), *extra_cols
    )


def unnest_rows(
    df: DataFrame, output_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Output columns replace same-named fields or are appended."""
    field_names = df.schema["row"].dataType.names
    new_cols = {
        name.lower(): value.alias(name) for name, value in (output_cols or {}).items()
    }
    row_cols = [
        new_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in field_names
    ]
    return df.select(*row_cols, *new_cols.values())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in shared storage and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed, has accurate size statistics and carries no
    partitioning. Spark can therefore broadcast it if it is small, or split skewed join keys if not.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object via cloudpickle, so executors need not import its class."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sum_batch_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Apply ``count_fn`` to each Arrow batch and sum its ``num_bins`` counts element-wise."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_fn, batches), np.zeros(num_bins))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    sums_df = (
        df.mapInArrow(sum_partition, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
    )
    bin_indices, bin_counts = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    return np.bincount(bin_indices, bin_counts, num_bins)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition's Arrow batches as tuples."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def batch_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing each batch once it reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
