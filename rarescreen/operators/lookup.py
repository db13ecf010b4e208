"""Skew-tolerant join of a large table to a lookup table with one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.runtime import broadcast_if_small, materialize


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the lookup columns to ``df`` using a null-safe join on ``join_keys``.

    The lookup size is estimated first. A small lookup is broadcast to avoid shuffling ``df``. A
    large one uses a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    keyed_df = materialize(
        lookup_df.withColumn("_group", F.struct(*join_keys)).drop(*join_keys)
    )
    size_bytes = (
        keyed_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return (
        df.withColumn("_group", F.struct(*join_keys))
        .join(broadcast_if_small(keyed_df, size_bytes), "_group", how)
        .drop("_group")
    )
