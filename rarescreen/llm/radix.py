"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

from __future__ import annotations

import numpy as np

from rarescreen.llm.arrays import mark_run_starts

DIGIT_BYTES = 8


def digit_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a view of the digit at each byte offset. Digits compare in lexicographic byte order."""
    return np.ndarray((max(len(data) - DIGIT_BYTES + 1, 0),), ">u8", data, strides=(1,))


def digit_offsets(depth: int) -> list[int]:
    """Return the offsets of the digits covering ``depth`` bytes. The last two digits may overlap."""
    return [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]


def group_by_prefix(
    data: np.ndarray, starts: np.ndarray, depth: int, keys: np.ndarray
) -> np.ndarray:
    """Group suffixes by their first ``depth`` bytes and return each one's group representative index.

    Suffixes are initially bucketed by ``keys``. Each pass sorts and splits every bucket by the next
    digit. Buckets with a single suffix are complete and are excluded from later passes.
    """
    digits = digit_view(data)
    order = np.argsort(keys)
    is_bucket_start = mark_run_starts(keys[order])
    for offset in digit_offsets(depth):
        is_tied = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        order = order[is_tied]
        is_bucket_start = is_bucket_start[is_tied]
        digit = digits[starts[order] + offset].astype(np.uint64)
        bucket = np.cumsum(is_bucket_start)
        unsorted_idx = np.flatnonzero(
            np.isin(
                bucket, bucket[mark_run_starts(digit) & ~is_bucket_start], kind="table"
            )
        )
        sorted_idx = unsorted_idx[
            np.lexsort((digit[unsorted_idx], bucket[unsorted_idx]))
        ]
        order[unsorted_idx], digit[unsorted_idx] = order[sorted_idx], digit[sorted_idx]
        is_bucket_start |= mark_run_starts(digit)
    representatives = np.arange(len(starts))
    representatives[order] = order[is_bucket_start][np.cumsum(is_bucket_start) - 1]
    return representatives
