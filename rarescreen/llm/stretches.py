"""Compact representation of suffixes for shuffling between tasks.

Sorting a suffix to a depth of ``window`` bytes requires those bytes, but shuffling them for every
suffix would inflate the corpus by a factor of ``window``. Instead, each window is keyed by its
minimizer, the minimum hash of its shorter substrings. Identical windows share a key, as do about a
dozen adjacent windows, which are shuffled together as one contiguous "stretch" of text. Keys and
padding are not serialized, because the receiving task can reconstruct both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from rarescreen.llm.arrays import HASH_MULTIPLIER, mark_run_starts, expand_counts
from rarescreen.llm.radix import DIGIT_BYTES, digit_offsets, digit_view

_LOCATION_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("repeated", "?"),
    ]
)
_SERIALIZED_FIELDS = [name for name in _LOCATION_DTYPE.names if name != "key"]
_MINIMIZER_BYTES = 24
# Recompute keys in batches small enough to fit in the CPU cache.
_KEYS_PER_STEP = 1024

# (doc, version, offset, text), where text is at least one window of bytes starting at offset.
Piece = tuple[int, int, int, bytes]


@dataclass(frozen=True)
class Stretches:
    """A batch of stretches, each with a location and a row of zero-padded bytes plus a window count.

    A stretch whose location is flagged ``repeated`` is a known full duplicate; its bytes are zeroed.
    """

    places: np.ndarray
    rows: np.ndarray
    window: int

    def __len__(self) -> int:
        return len(self.places)

    @property
    def windows(self) -> np.ndarray:
        """The number of windows that start in each stretch."""
        return self.rows[:, -1]

    def take(self, indices: np.ndarray) -> Stretches:
        """Return the stretches at the given indices."""
        return Stretches(
            self.places.take(indices), self.rows.take(indices, axis=0), self.window
        )

    def compressed(self) -> tuple[bytes, bytes]:
        """Compress for a shuffle into an Arrow stream of locations (no keys) and unpadded text."""
        columns = {name: self.places[name] for name in _SERIALIZED_FIELDS} | {
            "windows": self.windows
        }
        locations = pa.record_batch(columns, metadata={"window": str(self.window)})
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, locations.schema, options=options) as writer:
            writer.write_batch(locations)
        text = self.rows[_text_mask(self.windows, self.window)]
        return stream.getvalue().to_pybytes(), zstandard.compress(text, 2)


def decompress_stretches(
    location_blocks: Sequence[bytes], text_blocks: Sequence[bytes]
) -> Stretches:
    """Decode and concatenate ``compressed`` blocks. Keys are 0; see ``compute_stretch_keys``."""
    return concatenated([*map(_decompress_block, location_blocks, text_blocks)])


def _decompress_block(stream: bytes, text: bytes) -> Stretches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(stream, options=options).read_next_batch()
    window_counts = batch["windows"].to_numpy()
    window = int(batch.schema.metadata[b"window"])
    locations = np.zeros(len(batch), _LOCATION_DTYPE)
    for name in _SERIALIZED_FIELDS:
        locations[name] = batch[name].to_numpy(zero_copy_only=False)
    is_text = _text_mask(window_counts, window)
    rows = np.zeros(is_text.shape, np.uint8)
    rows[is_text] = np.frombuffer(zstandard.decompress(text), np.uint8)
    rows[:, -1] = window_counts
    return Stretches(locations, rows, window)


def concatenated(parts: Sequence[Stretches]) -> Stretches:
    """Concatenate several batches of stretches."""
    return Stretches(
        np.concatenate([part.places for part in parts]),
        np.concatenate([part.rows for part in parts]),
        parts[0].window,
    )


def split_into_stretches(
    pieces: Sequence[Piece], window: int, hot_keys: np.ndarray, wave: int, waves: int
) -> Stretches:
    """Build the stretches for one wave. Across all waves, each window is in exactly one stretch.

    Windows whose key is in ``hot_keys``, which must be sorted, are rekeyed by hashing all their bytes.
    """
    docs, versions, offsets, texts = zip(*pieces)
    minimizer_bytes, max_windows = _stretch_dimensions(window)
    width = window + max_windows
    lengths = np.array([len(text) for text in texts])
    piece_starts = np.cumsum(lengths) - lengths
    start_limits = piece_starts + lengths - window + 1
    data = np.frombuffer(b"".join([*texts, bytes(width)]), np.uint8)

    keys = _window_keys(data, window, minimizer_bytes, hot_keys)
    is_run_start = mark_run_starts(keys)
    is_run_start[piece_starts] = is_run_start[start_limits] = True
    boundaries = np.flatnonzero(is_run_start)
    starts, ends = boundaries[:-1], boundaries[1:]
    piece_idx = np.searchsorted(piece_starts, starts, "right") - 1
    is_selected = (starts < start_limits[piece_idx]) & (keys[starts] % waves == wave)
    run_idx, part_idx = expand_counts(is_selected * -((starts - ends) // max_windows))
    starts = starts[run_idx] + part_idx * max_windows
    piece_idx = piece_idx[run_idx]
    window_counts = np.minimum(ends[run_idx] - starts, max_windows)

    rows = sliding_window_view(data, width)[starts]
    rows *= _text_mask(window_counts, window)
    rows[:, -1] = window_counts
    locations = np.zeros(len(starts), _LOCATION_DTYPE)
    locations["key"] = keys[starts]
    locations["doc"], locations["version"] = (
        np.array(docs)[piece_idx],
        np.array(versions)[piece_idx],
    )
    locations["start"] = starts + (offsets - piece_starts)[piece_idx]
    return Stretches(locations, rows, window)


def compute_stretch_keys(stretches: Stretches, hot_keys: np.ndarray) -> np.ndarray:
    """Recompute the keys assigned by ``split_into_stretches`` from each stretch's first window."""
    batches = np.split(
        stretches.rows, range(_KEYS_PER_STEP, len(stretches), _KEYS_PER_STEP)
    )
    return np.concatenate(
        [_first_window_keys(rows, stretches.window, hot_keys) for rows in batches]
    )


def _first_window_keys(
    rows: np.ndarray, window: int, hot_keys: np.ndarray
) -> np.ndarray:
    minimizer_bytes, _ = _stretch_dimensions(window)
    window_digits = sliding_window_view(
        digit_view(rows.ravel()), window - DIGIT_BYTES + 1
    )
    digits = window_digits[:: rows.shape[1]].T.astype(np.uint64, order="C")
    keys = _minimizer_hashes(digits, minimizer_bytes).min(axis=0) * HASH_MULTIPLIER
    if len(hot_keys):
        is_hot = _is_hot_key(keys, hot_keys)
        keys[is_hot] = (
            _hash_digits([digits[offset, is_hot] for offset in digit_offsets(window)])
            * HASH_MULTIPLIER
        )
    return keys


def _stretch_dimensions(window: int) -> tuple[int, int]:
    """Return the minimizer length in bytes and the maximum number of windows per stretch."""
    minimizer_bytes = max(DIGIT_BYTES, min(_MINIMIZER_BYTES, window // 2))
    return minimizer_bytes, min(window - minimizer_bytes + 1, 255)


def _text_mask(window_counts: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the text bytes in each stretch's row, given its window count."""
    _, max_windows = _stretch_dimensions(window)
    return np.tri(max_windows + 1, window + max_windows, window - 2, bool).take(
        window_counts, axis=0
    )


def _window_keys(
    data: np.ndarray, window: int, minimizer_bytes: int, hot_keys: np.ndarray
) -> np.ndarray:
    digits = digit_view(data).astype(np.uint64)
    keys = _minimizer_hashes(digits, minimizer_bytes)
    covered = 1
    while step := min(covered, window - minimizer_bytes + 1 - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    keys *= HASH_MULTIPLIER
    if len(hot_keys):
        run_starts = np.flatnonzero(mark_run_starts(keys))
        is_hot = _is_hot_key(keys[run_starts], hot_keys)
        hot_idx = np.flatnonzero(
            np.repeat(is_hot, np.diff(run_starts, append=len(keys)))
        )
        keys[hot_idx] = (
            _hash_digits([digits[hot_idx + offset] for offset in digit_offsets(window)])
            * HASH_MULTIPLIER
        )
    return keys


def _is_hot_key(keys: np.ndarray, hot_keys: np.ndarray) -> np.ndarray:
    return hot_keys[np.searchsorted(hot_keys, keys) % len(hot_keys)] == keys


def _minimizer_hashes(digits: np.ndarray, minimizer_bytes: int) -> np.ndarray:
    count = len(digits) + DIGIT_BYTES - minimizer_bytes
    return _hash_digits(
        [digits[offset : offset + count] for offset in digit_offsets(minimizer_bytes)]
    )


def _hash_digits(digits: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(digits[0].shape, np.uint64)
    for digit in digits:
        hashes ^= digit
        hashes *= HASH_MULTIPLIER
        hashes.byteswap(inplace=True)
    hashes *= HASH_MULTIPLIER
    return hashes
