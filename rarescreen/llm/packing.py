"""Pack examples into training sequences under three simultaneous limits.

Each sequence has a limit on tokens, on segments (each adds attention kernel overhead) and on
loss tokens (these drive the cost of the output layer). This is vector bin packing, solved with the
dot-product heuristic (Panigrahy et al. 2011): among the segments that fit, the current sequence
takes the one whose demand vector has the largest dot product with its remaining capacity.

Examples are hash-partitioned into pools of a few megabytes, which are tokenized and packed
independently. Pools are random samples, so each packs about as well as the full dataset would, and
the sequences depend neither on the cluster nor on how the input is stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rarescreen.functions.columns import named
from rarescreen.llm.corpus import (
    broadcast_with_code,
    batch_by_size,
    iter_rows,
    stored,
    text_or_empty,
)
from rarescreen.llm.tokens import TextEncoder
from rarescreen.runtime import task_slots

POOL_BYTES = 8 << 20
_POOLS_PER_TASK = 16
# Added to the size of every example to bound the number of short examples in a pool.
_EXAMPLE_OVERHEAD_BYTES = 1024
_INTEGER_COLUMNS = [
    "id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"nothing fits into {self}")

    def cuts(
        self, num_tokens: int, prompt_tokens: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, loss tokens) for the fewest segments that each fit a sequence."""
        start = 0
        while start < num_tokens:
            loss_start = max(start, prompt_tokens)
            end = min(num_tokens, start + self.tokens, loss_start + self.loss_tokens)
            yield start, end - start, max(end - loss_start, 0)
            start = end


def pack_examples(
    examples: DataFrame,
    encoder: TextEncoder,
    limits: SequenceLimits = SequenceLimits(),
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per segment with its sequence and offset.

    An example consists of its optional prompt, its text and ``eos_token_id``; all tokens except
    the prompt count toward the loss. It is split only if it cannot fit in a sequence on its own.
    Each row has the example's id, the segment's ``start`` in the example, ``length``,
    ``loss_tokens`` (the trailing tokens), the example's ``doc_tokens``, ``sequence_id`` (unique,
    not consecutive), the ``offset`` in that sequence (segments are contiguous), and ``token_ids``
    as little-endian unsigned 32-bit integers.

    Null texts and prompts are treated as empty, leaving only ``eos_token_id``. Every input row is
    an example, including duplicates and rows with a null id. Ties are broken by shorter segment,
    then by smaller id.
    """
    input_df = examples.select(
        named(id_col).cast("bigint").alias("id"),
        text_or_empty(prompt_col or F.lit("")).alias("prompt"),
        text_or_empty(text_col).alias("text"),
    )
    row_bytes = (
        F.octet_length("prompt") + F.octet_length("text") + _EXAMPLE_OVERHEAD_BYTES
    )
    num_pools = (input_df.agg(F.sum(row_bytes)).first()[0] or 0) // pool_bytes + 1
    # The broadcast size is bounded by the vocabulary. Workers cache the encoder between tasks, so
    # each builds its lookup tables only once.
    broadcast_encoder = broadcast_with_code(examples.sparkSession, encoder)

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_rows in groupby(iter_rows(batches), itemgetter(0)):
            next_sequence_id = pool_id << 32
            for rows in batch_by_size(pool_rows, _example_size, 2 * pool_bytes):
                segments = _pack_batch(
                    rows,
                    broadcast_encoder.value,
                    limits,
                    eos_token_id,
                    next_sequence_id,
                )
                next_sequence_id = int(segments["sequence_id"].to_numpy().max()) + 1
                yield segments

    pool_expr = (
        F.pmod(F.xxhash64("id", "prompt", "text"), F.lit(num_pools))
        .cast("int")
        .alias("pool")
    )
    num_partitions = min(
        num_pools,
        max(num_pools // _POOLS_PER_TASK, 8 * task_slots(examples.sparkSession)),
    )
    return (
        input_df.select(
            pool_expr,
            "id",
            F.col("prompt").cast("binary"),
            F.col("text").cast("binary"),
        )
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", "id", "prompt", "text")
        .mapInArrow(pack_pools, from_arrow_schema(_PIECE_SCHEMA))
        .withColumnRenamed("id", id_col)
    )


def build_instruction_examples(turns: DataFrame) -> DataFrame:
    """Build instruction examples from chat turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per assistant turn, including duplicates, with its ``conv_id``, ``turn``,
    ``text`` and ``prompt``, the immediately preceding user turn. The prompt is null if there is no
    such turn or a join key is null. If several user turns share that number, the minimum text is used.
    """
    responses = turns.where("role = 'assistant'").select("conv_id", "turn", "text")
    prompts = (
        turns.where("role = 'user'")
        .groupBy("conv_id", (F.col("turn").cast("bigint") + 1).alias("turn"))
        .agg(F.min("text").alias("prompt"))
    )
    return responses.join(stored(prompts, "prompts"), ["conv_id", "turn"], "left")


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded ``token_ids``, ``segment_lengths`` and ``loss_mask``."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "token_ids"))
    )
    loss_mask_sql = (
        "transform(sequence(1, p.length), i -> i > p.length - p.loss_tokens)"
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, p) -> concat(ids, p.token_ids)) AS token_ids",
            "pieces.length AS segment_lengths",
            f"flatten(transform(pieces, p -> {loss_mask_sql})) AS loss_mask",
        )
    )


def place_by_dot_product(
    token_counts: np.ndarray, loss_token_counts: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and the offset of each segment.

    Every segment must fit in a sequence on its own. Demands and remaining capacity are normalized
    by the limits, and each dimension is weighted by its mean demand, so the most constrained
    dimension dominates the score.
    """
    capacity = np.array(astuple(limits))
    order = np.argsort(token_counts, kind="stable")
    demands = np.stack(
        [token_counts, np.ones_like(token_counts), loss_token_counts], axis=1
    )[order]
    lengths = demands[:, 0].copy()
    loss_lengths = demands[:, 2].copy()
    num_partial = int(np.searchsorted(lengths, limits.tokens))
    normalized = demands[:num_partial] / capacity
    weighted = np.ascontiguousarray(
        (normalized * normalized.sum(axis=0) / max(num_partial, 1) / capacity).T
    )

    # Each full-length segment gets its own sequence.
    sequence_ids, offsets = np.zeros((2, len(token_counts)), np.int64)
    current_id = len(token_counts) - num_partial
    sequence_ids[order[num_partial:]] = np.arange(current_id)
    remaining = capacity.copy()
    num_unplaced = num_partial
    while num_unplaced:
        num_candidates = (
            lengths[:num_partial].searchsorted(remaining[0], "right")
            if remaining[1]
            else 0
        )
        fits = loss_lengths[:num_candidates] <= remaining[2]
        if not fits.any():
            current_id = current_id + 1
            remaining = capacity.copy()
            continue
        best = (remaining.astype(float) @ weighted[:, :num_candidates] * fits).argmax()
        sequence_ids[order[best]], offsets[order[best]] = (
            current_id,
            limits.tokens - remaining[0],
        )
        remaining -= demands[best]
        # Put the placed segment over the loss limit so it cannot be selected again.
        loss_lengths[best] = limits.loss_tokens + 1
        num_unplaced -= 1
    return sequence_ids, offsets


def _example_size(row: tuple) -> int:
    return len(row[2]) + len(row[3]) + _EXAMPLE_OVERHEAD_BYTES


def _pack_batch(
    rows: list[tuple],
    encoder: TextEncoder,
    limits: SequenceLimits,
    eos_token_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    eos = np.array([eos_token_id], np.uint32)
    segments = []
    for _, example_id, *texts in rows:
        decoded = (text.decode(errors="replace") for text in texts)
        prompt_ids, response_ids = (
            encoder.encode(text) if text else eos[:0] for text in decoded
        )
        ids = np.concatenate([prompt_ids, response_ids, eos], dtype="<u4")
        for start, length, loss_tokens in limits.cuts(len(ids), len(prompt_ids)):
            token_bytes = ids[start : start + length].tobytes()
            segments.append(
                (example_id, start, length, loss_tokens, len(ids), token_bytes)
            )
    *int_columns, token_ids = zip(*segments)
    sequence_ids, offsets = place_by_dot_product(
        np.array(int_columns[2]), np.array(int_columns[3]), limits
    )
    return pa.record_batch(
        [*int_columns, first_sequence_id + sequence_ids, offsets, token_ids],
        schema=_PIECE_SCHEMA,
    )
