"""Helpers for reporting job results through the ``rarescreen`` logger."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

log = logging.getLogger("rarescreen")

# Longer values are not truncated, but do not widen the rest of their column.
_MAX_COLUMN_PADDING = 40


def report_table(title: str, summary_df: DataFrame) -> None:
    """Collect a summary and log it as aligned text. Its size must not grow with the input data."""
    lines = [summary_df.columns] + [
        [_cell(value) for value in row] for row in summary_df.collect()
    ]
    widths = [min(max(map(len, column)), _MAX_COLUMN_PADDING) for column in zip(*lines)]
    log.info(
        "%s\n%s",
        title,
        "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines),
    )


def report_resampling(
    step: str, before: Mapping[int, int], after: Mapping[int, int]
) -> None:
    """Log the class counts before and after a resampling step."""
    log.info(
        "%s: %d fraud and %d other rows before, %d fraud and %d other rows after",
        step,
        before[1],
        before[0],
        after[1],
        after[0],
    )


def _cell(value: object) -> str:
    return f"{value:.6g}" if isinstance(value, float) else str(value)
