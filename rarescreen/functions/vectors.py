"""Expressions for feature vectors, which this package represents as ``array<double>``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rarescreen.functions.columns import named, quoted


def as_array(field: StructField) -> Column:
    """Convert an ML vector or numeric array column to ``array<double>``."""
    if isinstance(field.dataType, VectorUDT):
        return F.when(named(field.name).isNotNull(), vector_to_array(named(field.name)))
    return named(field.name).cast("array<double>")


def is_valid_vector(name: str, size: int) -> Column:
    """Return true for an array of exactly ``size`` finite numbers, otherwise false or null."""
    vector = quoted(name)
    # array_contains returns null rather than false when the array contains a null.
    return F.expr(
        f"size({vector}) = {size} and not array_contains({vector}, double('-Infinity'))"
        f" and array_max({vector}) < double('Infinity')"
    )


def category_index(value: Column, categories: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``categories``, or 0 for null and unseen values."""
    category_array = F.lit(list(categories)).cast("array<string>")
    return F.coalesce(F.array_position(category_array, value), F.lit(0))


def one_hot(position: Column, size: int, on_value: float = 1.0) -> Column:
    """Return a one-hot vector with ``on_value`` at the 1-based ``position``; 0 gives all zeros."""
    # Slice a single constant array so that the expression does not grow with the vector size.
    padded_sql = f"concat(array_repeat(0D, {size - 1}), array({on_value}D), array_repeat(0D, {size}))"
    return F.slice(F.expr(padded_sql), (size + 1 - position).cast("int"), size)


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from vector ``start`` to vector ``end`` by ``fraction``."""
    return F.zip_with(start, end, lambda x, y: x + fraction * (y - x))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Stack an Arrow column's non-null arrays as matrix rows. Each must have length ``size``."""
    if pc.any(pc.not_equal(pc.list_value_length(vectors), size)).as_py():
        raise ValueError(f"every vector must have {size} slots")
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, size)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into an Arrow array of consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
