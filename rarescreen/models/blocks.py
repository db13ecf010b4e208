"""Binned training rows, cached on the executors during tree training."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from rarescreen.models.binning import BinEdges, compute_quantile_edges
from rarescreen.models.bit_fields import BitFields
from rarescreen.models.ensembles import Tree, add_leaf_values
from rarescreen.models.training_set import Batch, TrainingSet
from rarescreen.operators.reshape import union_all
from rarescreen.runtime import materialize

MAX_VALUES_PER_TASK = 64_000_000
_MAX_VALUES_PER_BLOCK = 4_000_000
_BATCH_SCHEMA = "partition bigint, batch_no bigint, codes binary, rows binary"
_ROW_DTYPE = np.dtype([("start", "f8"), ("key", "u4"), ("label", "u1")])


class BinnedSet(NamedTuple):
    """A training set stored as checkpointed ``batches`` with one byte per feature value."""

    training: TrainingSet
    cuts: BinEdges
    batches: DataFrame

    @classmethod
    def of(cls, training: TrainingSet, earlier: Sequence[Tree] = ()) -> BinnedSet:
        """Bin a set with initial margins from ``earlier`` trees; memoized if there are none."""
        if earlier:
            return _bin_training_set(training, earlier)
        return training.once("binned", partial(_bin_training_set, training, ()))


class Block(NamedTuple):
    """A chunk of one set: a (features, rows) bin matrix and each boosted model's ``margins``.

    Every pass transfers the cached blocks to Python again, which can cost more than processing
    them. Bins and labels are therefore bit-packed for serialization.
    """

    codes: np.ndarray
    label: np.ndarray
    set_no: int
    label_weights: np.ndarray
    key: np.ndarray | None
    margins: dict[int, np.ndarray]

    def __reduce__(self) -> tuple:
        codes, label, *others = self
        return _unpack_block, (BitFields.of([*codes, label]), *others)


def _unpack_block(fields: BitFields, *others) -> Block:
    columns = fields.columns()
    return Block(columns[:-1], columns[-1], *others)


class CachedBlocks:
    """Several training sets, concatenated and split into ``num_tasks`` roughly equal partitions.

    ``bases`` gives, per set, the base margin of each model that is boosted on it. ``pieces`` counts
    the partitions that hold rows of each set. The blocks are an RDD because training takes hundreds
    of passes, and a DataFrame would be planned and converted again on each one. ``keyed`` retains
    the row keys, which are only needed for row subsampling.
    """

    def __init__(
        self,
        binned_sets: Sequence[BinnedSet],
        num_tasks: int,
        block_rows: int,
        bases: Sequence[dict[int, float]] | None = None,
        keyed: bool = True,
    ):
        total = sum(binned.training.values for binned in binned_sets)
        offset = 0
        self.pieces, assigned_dfs = [], []
        for set_no, (training, _, batches) in enumerate(binned_sets):
            midpoints = (np.arange(training.partitions) + 0.5) / training.partitions
            task_ids = (
                (offset + midpoints * training.values) * num_tasks / total
            ).astype(int)
            task_expr = (
                f"array({', '.join(map(str, task_ids))})[int(partition)] as task"
            )
            assigned_dfs.append(
                batches.selectExpr(task_expr, f"{set_no} as set_no", "*")
            )
            self.pieces.append(len(set(task_ids)))
            offset += training.values
        ordered = union_all(assigned_dfs).repartitionById(num_tasks, "task")
        ordered = ordered.sortWithinPartitions("set_no", "partition", "batch_no")
        weights = [
            np.array([1, binned.training.fraud_weight], np.float32)
            for binned in binned_sets
        ]
        to_blocks = partial(
            _build_blocks, block_rows, bases or [{}] * len(binned_sets), weights, keyed
        )
        self._store(ordered.rdd.mapPartitions(to_blocks))
        ordered.rdd.cleanShuffleDependencies()

    def update(self, transform: Callable[[Iterable[Block]], Iterable[Block]]) -> None:
        """Apply ``transform`` to each partition and replace the cached blocks with the result."""
        stale = self._cached
        self._store(self.rdd.mapPartitions(transform))
        stale.unpersist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def _store(self, blocks: RDD[Block]) -> None:
        self._cached = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        blocks.checkpoint()
        blocks.count()
        # Unlike a mapped RDD, a union releases its ancestors, so Spark can clean up their files.
        self.rdd = blocks.context.union([blocks])


def _bin_training_set(training: TrainingSet, earlier: Sequence[Tree]) -> BinnedSet:
    def encode_batches(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in Batch.read(records, len(edges.counts)):
            rows = np.empty(len(batch.key), _ROW_DTYPE)
            rows["start"] = add_leaf_values(np.zeros(len(rows)), earlier, batch.slots)
            rows["label"], rows["key"] = batch.label, batch.key
            batch_id = {"partition": [batch.partition], "batch_no": [batch.batch_no]}
            payload = {
                "codes": [edges.encode(batch.slots).tobytes()],
                "rows": [rows.tobytes()],
            }
            yield pa.record_batch(batch_id | payload)

    with training.at_hand():
        (edges,) = compute_quantile_edges([training])
        binned = materialize(training.batches.mapInArrow(encode_batches, _BATCH_SCHEMA))
        return BinnedSet(training, edges, binned)


def _build_blocks(
    block_rows: int,
    bases: Sequence[dict[int, float]],
    weights: Sequence[np.ndarray],
    keyed: bool,
    batches: Iterable[Row],
) -> Iterator[Block]:
    def concat_chunks(
        set_no: int, chunks: list[tuple[np.ndarray, np.ndarray]]
    ) -> Block:
        codes, rows = map(np.hstack, zip(*chunks))
        margins = {
            model_id: base + rows["start"] for model_id, base in bases[set_no].items()
        }
        key = rows["key"].copy() if keyed else None
        return Block(codes, rows["label"].copy(), set_no, weights[set_no], key, margins)

    for set_no, set_batches in groupby(batches, lambda batch: batch.set_no):
        chunks, num_rows = [], 0
        for batch in set_batches:
            rows = np.frombuffer(batch.rows, _ROW_DTYPE)
            codes = np.frombuffer(batch.codes, np.uint8).reshape(-1, len(rows))
            chunks.append((codes, rows))
            num_rows += len(rows)
            if num_rows >= block_rows or num_rows * len(codes) >= _MAX_VALUES_PER_BLOCK:
                yield concat_chunks(set_no, chunks)
                chunks, num_rows = [], 0
        if chunks:
            yield concat_chunks(set_no, chunks)
