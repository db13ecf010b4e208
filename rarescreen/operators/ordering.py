"""Ranks and running totals over groups of any size.

A window partitioned by model or class processes each group in a single task. This module
range-partitions and sorts the rows instead. Windows run within each range, and a small table of
offsets carries the totals across ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarescreen.functions.columns import quoted
from rarescreen.layout import ID
from rarescreen.runtime import materialize

RANGE_ID_COL = "_range"
RANGE_POSITION_COL = "_place"
# Limits memory use, since a window buffers all rows of its range.
ROWS_PER_RANGE = 1_000_000
# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def score_desc(score: Column | str) -> Column:
    """Sort descending with nulls last, rounding to nine decimals to ignore floating-point noise."""
    return F.round(score, 9).desc_nulls_last()


def partition_by_range(
    rows: DataFrame, order: Sequence[Column | str], ranges: int | None = None
) -> DataFrame:
    """Range-partition and sort ``rows``; add 0-based ``RANGE_ID_COL`` and ``RANGE_POSITION_COL``.

    Unless ``ranges`` is given, the partition count scales with the data: one per
    ``ROWS_PER_RANGE`` rows once that exceeds the session's shuffle partition count.

    Spark picks the range boundaries from a random sample, so the result is checkpointed to give
    all consumers the same boundaries, even after an executor is lost.
    """
    if ranges is None:
        # Materialize because the count, the boundary sampling and the shuffle each read the input.
        rows = materialize(rows)
        required_ranges = math.ceil(rows.count() / ROWS_PER_RANGE)
        # Spark coalesces small partitions only if no count is specified, so set one only if needed.
        if required_ranges > int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            ranges = required_ranges
    df = (
        rows.repartitionByRange(ranges, *order)
        if ranges
        else rows.repartitionByRange(*order)
    )
    range_cols = {
        RANGE_ID_COL: F.spark_partition_id(),
        RANGE_POSITION_COL: F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    df = materialize(df.sortWithinPartitions(*order).withColumns(range_cols))
    return df.withMetadata(
        RANGE_ID_COL, {"ranges": max(df.select().rdd.getNumPartitions(), 1)}
    )


def with_running_totals(
    df: DataFrame, groups: Sequence[str], value_cols: Sequence[str], again: bool = False
) -> DataFrame:
    """Add per-group ``a_so_far``, ``a_total`` and ``a_next`` for each value column ``a``.

    ``a_so_far`` includes the current row, and ``a_next`` is null in a group's last row. ``df`` must
    come from ``partition_by_range`` with an order that starts with ``groups``. Set ``again`` if it
    comes from an earlier call to this function, to reuse that call's shuffle.
    """
    window = Window.partitionBy(RANGE_ID_COL, *groups).orderBy(RANGE_POSITION_COL)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_cols, global_cols = {}, {}
    for column in value_cols:
        running_col = f"{column}_so_far"
        total_col = f"{column}_total"
        next_col = f"{column}_next"
        local_cols[running_col] = F.sum(column).over(running_window)
        local_cols[total_col] = F.sum(column).over(full_window)
        local_cols[next_col] = F.lead(column).over(window)
        global_cols[running_col] = F.col(running_col) + F.zeroifnull(
            f"_carry.{column}.before"
        )
        global_cols[total_col] = F.coalesce(f"_carry.{column}.total", total_col)
        global_cols[next_col] = F.coalesce(next_col, f"_carry.{column}.next")

    num_ranges = _range_count(df)
    if num_ranges == 1:
        # The data fits in a single range, so no shuffle or offsets are needed.
        return df.coalesce(num_ranges).withColumns(local_cols)

    # Only the first and last group of a range can span other ranges, so the broadcast table
    # holds at most two rows per range.
    offsets_df = F.broadcast(_compute_range_offsets(df, groups, value_cols))
    partitioned_df = df if again else df.repartitionById(num_ranges, RANGE_ID_COL)
    return (
        partitioned_df.withColumns(
            local_cols | {"_piece": F.struct(RANGE_ID_COL, *groups)}
        )
        .join(offsets_df, "_piece", "left")
        .withColumns(global_cols)
        .drop("_piece", "_carry")
    )


def with_rank(
    rows: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in the given order."""
    sorted_df = partition_by_range(rows, [*groups, *order])
    if groups:
        counts_df = with_running_totals(
            sorted_df.withColumn("_rows", F.lit(1)), groups, ["_rows"]
        )
        return counts_df.select(
            *map(quoted, rows.columns), F.col("_rows_so_far").alias(name)
        )

    # Only one count per range is collected to the driver.
    last_range_id = _range_count(sorted_df) - 1
    sizes = (
        dict(sorted_df.groupBy(RANGE_ID_COL).count().collect()) if last_range_id else {}
    )
    starts = accumulate(
        (sizes.get(range_id, 0) for range_id in range(last_range_id)), initial=1
    )
    rank_sql = (
        f"array({', '.join(map(str, starts))})[{RANGE_ID_COL}] + {RANGE_POSITION_COL}"
    )
    return sorted_df.withColumn(name, F.expr(rank_sql)).drop(
        RANGE_ID_COL, RANGE_POSITION_COL
    )


def with_row_number(rows: DataFrame, name: str, last: Sequence[str] = ()) -> DataFrame:
    """Add a row number ordered by content hash, independent of partitioning and input order.

    The columns in ``last`` are used only as tie-breakers between otherwise equal rows.
    """
    hash_cols = [
        quoted(c) for c, dtype in rows.dtypes if "map<" not in dtype and c not in last
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    content_hash = F.xxhash64(*hash_cols, *map(F.isnull, hash_cols))
    # Duplicates are interchangeable. A unique id lets a large group of them span several tasks.
    sort_keys = {"_content": content_hash, "_copy": F.monotonically_increasing_id()}
    ranked_df = with_rank(
        rows.withColumns(sort_keys), ["_content", *last, "_copy"], name=name
    )
    return ranked_df.drop(*sort_keys)


def ensure_id_column(rows: DataFrame, id_col: str = ID) -> DataFrame:
    """Add ``id_col`` using ``with_row_number`` unless the column already exists."""
    return rows if id_col in rows.columns else with_row_number(rows, id_col)


def _range_count(df: DataFrame) -> int:
    return df.schema[RANGE_ID_COL].metadata["ranges"]


def _compute_range_offsets(
    df: DataFrame, groups: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the per-range offset, group total and next value for groups that span ranges."""
    subtotals_df = df.groupBy(RANGE_ID_COL, *groups).agg(
        *(F.sum(column).alias(f"{column}_sum") for column in value_cols),
        *(
            F.min_by(column, RANGE_POSITION_COL).alias(f"{column}_first")
            for column in value_cols
        ),
    )
    window = Window.partitionBy(*groups).orderBy(RANGE_ID_COL)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = [
        F.struct(
            F.sum(f"{column}_sum").over(preceding_window).alias("before"),
            F.sum(f"{column}_sum").over(full_window).alias("total"),
            F.lead(f"{column}_first").over(window).alias("next"),
        ).alias(column)
        for column in value_cols
    ]
    return (
        subtotals_df.select(
            F.struct(RANGE_ID_COL, *groups).alias("_piece"),
            F.struct(*offset_cols).alias("_carry"),
            F.count("*").over(full_window).alias("pieces"),
        )
        .filter("pieces > 1")
        .drop("pieces")
    )
