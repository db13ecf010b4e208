"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2**64 / golden ratio), which mixes differences into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes(
    0 if code in _SEPARATORS else code for code in bytes(range(256)).lower()
)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its offset within the group."""
    counts = counts.astype(np.int64)
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize UTF-8 texts; return the vocabulary, each word's index in it and words per text.

    A word is a run of ASCII letters, digits and non-ASCII characters. A-Z are lower-cased.
    """
    joined = b" ".join([b"", *texts, b""])
    is_word_byte = np.frombuffer(joined.translate(_NORMALIZATION_TABLE), np.uint8) != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(_NORMALIZATION_TABLE, _SEPARATORS)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return words.dictionary, words.indices.to_numpy(), word_counts
