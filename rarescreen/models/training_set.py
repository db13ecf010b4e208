"""Training data partitioned for iterative learners."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import quoted
from rarescreen.layout import FEATURES, LABEL
from rarescreen.models.ensembles import to_columns
from rarescreen.runtime import materialize

KEY = "key"
WEIGHT = "weight"

# Every partition emits histograms for every tree node, so the overhead of small partitions
# outweighs the added parallelism. Large partitions must still fit in a task's cache.
FEWEST_ROWS_PER_TASK = 10_000
_MAX_VALUES_PER_TASK = 16_000_000
# A dataset this large saturates the cluster, so preparing several concurrently only uses more disk.
_LARGE_SET_VALUES = 50_000_000
_LARGE_SET_LOCK = Lock()
_BATCH_SCHEMA = (
    f"partition bigint, batch_no bigint, label binary, {KEY} binary, slots binary"
)

Form = TypeVar("Form")


class Batch(NamedTuple):
    """Consecutive rows from one partition; ``slots`` is a matrix of shape (features, rows)."""

    partition: int
    batch_no: int
    label: np.ndarray
    key: np.ndarray
    slots: np.ndarray

    @classmethod
    def read(
        cls, record_batches: Iterable[pa.RecordBatch], width: int
    ) -> Iterator[Batch]:
        """Lazily deserialize each row of ``TrainingSet.batches`` into a ``Batch``."""
        for record_batch in record_batches:
            for i in range(record_batch.num_rows):
                partition, batch_no, label, key, features = (
                    c[i].as_py() for c in record_batch.columns
                )
                label = np.frombuffer(label, np.uint8)
                key = np.frombuffer(key, np.uint32)
                features = np.frombuffer(
                    pa.decompress(features, 8 * width * len(key), "zstd")
                )
                yield cls(
                    partition, batch_no, label, key, features.reshape(width, len(key))
                )


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Evenly partitioned rows with ``key``, ``label``, ``weight`` and ``features`` columns."""

    rows: DataFrame
    class_sizes: dict[int, int]
    fraud_weight: float
    width: int
    partitions: int
    stored: bool = True
    _forms: dict = field(default_factory=dict, init=False, repr=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def of(
        cls,
        vectors_df: DataFrame,
        fraud_weight: float = 1.0,
        label: str = LABEL,
        width: int | None = None,
        stored: bool = True,
    ) -> TrainingSet:
        """Build a training set from labelled feature vectors of equal length.

        Fraud rows get a weight of ``fraud_weight``; all other rows get 1.

        Rows are partitioned by ``key``, a hash of their content. This balances the tasks and makes
        a model depend only on the data and the seed, not on the cluster or the input layout. If
        ``width`` is given, rows are counted without computing their vectors. Otherwise they are
        checkpointed first, so the vectors are computed only once either way.

        If ``stored`` is true, the repartitioned rows are checkpointed. Learners that use binned
        features don't need this copy, which is many times larger than the binned data.
        """
        hashable_cols = (
            quoted(name) for name, dtype in vectors_df.dtypes if "map<" not in dtype
        )
        df = vectors_df.selectExpr(
            f"xxhash64({', '.join(hashable_cols)}) as {KEY}",
            f"double({quoted(label)}) as label",
            f"if({quoted(label)} = 1, {float(fraud_weight)}D, 1D) as {WEIGHT}",
            FEATURES,
        )
        df = df if width else materialize(df)
        agg_exprs = (
            "count(*)",
            "count_if(label = 1)",
            str(width or f"max(size({FEATURES}))"),
        )
        num_rows, num_fraud, width = df.selectExpr(*agg_exprs).first()
        if not num_rows:
            raise ValueError("there are no labelled rows to train on")
        # Scale partition count and size together until partitions reach their maximum size.
        tasks_at_min_size = num_rows / FEWEST_ROWS_PER_TASK
        target_tasks = min(tasks_at_min_size, 3 * math.sqrt(tasks_at_min_size))
        num_tasks = math.ceil(
            max(target_tasks, num_rows * width / _MAX_VALUES_PER_TASK)
        )
        # Similar rows take the same branches, so sorting them together speeds up forests.
        df = df.repartition(num_tasks, KEY).sortWithinPartitions("label", FEATURES, KEY)
        df = materialize(df) if stored else df
        return cls(
            df,
            {0: num_rows - num_fraud, 1: num_fraud},
            fraud_weight,
            width,
            num_tasks,
            stored,
        )

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def values(self) -> int:
        return self.size * self.width

    @property
    def class_weights(self) -> dict[int, float]:
        """The total weight of each class."""
        return {0: self.class_sizes[0], 1: self.class_sizes[1] * self.fraud_weight}

    def once(self, name: str, build: Callable[[], Form]) -> Form:
        """Build a derived representation of the data on first use and cache it for later fits."""
        with self._lock:
            if name not in self._forms:
                self._forms[name] = build()
            return self._forms[name]

    @cached_property
    def batches(self) -> DataFrame:
        """The rows as compressed batches for ``Batch.read``, at a fraction of the original size."""
        df = self.rows.drop(WEIGHT).withColumn("partition", F.spark_partition_id())
        return df.mapInArrow(partial(_compress_batches, self.width), _BATCH_SCHEMA)

    @contextmanager
    def at_hand(self) -> Iterator[None]:
        """Persist ``batches`` within the context, then clean up its cache and shuffle files."""
        needs_lock = self.values > _LARGE_SET_VALUES and not self.stored
        with _LARGE_SET_LOCK if needs_lock else nullcontext():
            self.batches.persist(StorageLevel.DISK_ONLY)
            try:
                yield
                batches_rdd = self.batches.rdd
            finally:
                self.batches.unpersist(blocking=True)
            batches_rdd.cleanShuffleDependencies(blocking=True)

    def as_vectors(self) -> DataFrame:
        """Return the label, weight and feature vector columns expected by Spark ML estimators."""
        metadata = {"ml_attr": {"num_attrs": self.width}}
        vector_col = array_to_vector(F.col(FEATURES)).alias(FEATURES, metadata=metadata)
        df = self.rows if self.stored else self.once("stored", self._store)
        return df.select("label", WEIGHT, vector_col)

    def _store(self) -> DataFrame:
        return materialize(self.rows.drop(KEY))


def _compress_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_no, batch in enumerate(batches):
        features = to_columns(batch[FEATURES], width).astype(float, copy=False)
        record = {
            "partition": batch["partition"][0].as_py(),
            "batch_no": batch_no,
            "label": batch["label"].to_numpy().astype(np.uint8).tobytes(),
            KEY: batch[KEY].to_numpy().astype(np.uint32).tobytes(),
            "slots": pa.compress(features, "zstd", asbytes=True),
        }
        yield pa.RecordBatch.from_pylist([record])
