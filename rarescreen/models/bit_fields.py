"""Bit packing for columns of small integers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BitFields(NamedTuple):
    """A packed (bytes, rows) matrix; ``places`` holds each column's byte index, shift and mask."""

    packed: np.ndarray
    places: list[tuple[int, int, int]]

    @classmethod
    def of(cls, columns: Sequence[np.ndarray]) -> BitFields:
        """Pack each uint8 column at its minimum bit width, widest first."""
        widths = [int(column.max(initial=1)).bit_length() for column in columns]
        packed = []
        layout = {}
        bytes_by_free_bits = [[] for _ in range(9)]
        for i in sorted(range(len(columns)), key=widths.__getitem__, reverse=True):
            free_bits = next(
                (bits for bits in range(widths[i], 8) if bytes_by_free_bits[bits]), 8
            )
            if free_bits == 8:
                bytes_by_free_bits[free_bits].append(len(packed))
                packed.append(np.zeros_like(columns[i]))
            byte = bytes_by_free_bits[free_bits].pop()
            shift = 8 - free_bits
            bytes_by_free_bits[free_bits - widths[i]].append(byte)
            packed[byte] |= columns[i] << shift
            layout[i] = byte, shift, (1 << widths[i]) - 1
        return cls(np.array(packed), [layout[i] for i in range(len(columns))])

    def columns(self) -> np.ndarray:
        """Unpack the fields into a (columns, rows) matrix."""
        columns = np.empty((len(self.places), self.packed.shape[1]), np.uint8)
        for column, (byte, shift, mask) in zip(columns, self.places):
            field = (
                np.right_shift(self.packed[byte], shift, column)
                if shift
                else self.packed[byte]
            )
            np.bitwise_and(field, mask, column)
        return columns
