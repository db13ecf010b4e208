"""Passage deduplication using content-defined chunking.

A rolling gear hash, ``h = (h << 1) + GEAR[byte]``, is computed over each text, and a chunk ends
where its top bits are zero. Boundaries depend on nearby bytes rather than offsets, so a passage is
chunked the same way wherever it appears, and an insertion affects only the surrounding chunks.
Chunks are then deduplicated by digest, without shuffling their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.llm.arrays import expand_counts
from rarescreen.llm.corpus import (
    DOC_KEY,
    batch_by_size,
    select_keyed_texts,
    iter_rows,
    stored,
    unnest_rows,
)
from rarescreen.llm.spans import (
    SPAN_SCHEMA,
    remove_runs,
    pack_spans,
    merge_spans_by_document,
)

# One fixed random number per byte value. A 16-bit hash gives a 16-byte rolling window.
GEAR_BITS = 16
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
MIN_RUN_BYTES = 50
_DIGEST = ["digest_high", "digest_low"]
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. Default chunks are about 45 bytes, so 50 words span several.

    An offset is a candidate if the top ``mask_bits`` of the hash are zero, and a boundary if it is
    at least ``min_bytes`` past the previous candidate. Measuring from the previous candidate rather
    than the previous boundary keeps the decision local. Chunks longer than ``max_bytes`` are split
    at that length.
    """

    mask_bits: int = 4
    min_bytes: int = 16
    max_bytes: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.mask_bits < GEAR_BITS and 0 < self.min_bytes <= self.max_bytes
        ):
            raise ValueError(f"these settings make no chunks: {self}")

    def borders(self, text: bytes) -> np.ndarray:
        """Return sorted boundaries from 0 to ``len(text)``, never splitting a UTF-8 character."""
        data = np.frombuffer(text + b"\0", np.uint8)
        is_candidate = compute_gear_hashes(data[:-1]) < 1 << GEAR_BITS - self.mask_bits
        candidates = np.concatenate([[0], is_candidate.nonzero()[0] + 1])
        cut_points = candidates[1:][candidates[1:] - candidates[:-1] >= self.min_bytes]
        boundaries = np.concatenate([[0], cut_points, [len(text)]])
        lengths = boundaries[1:] - boundaries[:-1]
        if lengths.max() > self.max_bytes:
            chunk_idx, split_idx = expand_counts(-(-lengths // self.max_bytes))
            boundaries = np.append(
                boundaries[chunk_idx] + split_idx * self.max_bytes, len(text)
            )
        for _ in range(3):
            boundaries[1:] += data[boundaries[1:]] & 0xC0 == 0x80
        return boundaries[np.concatenate([[True], boundaries[1:] > boundaries[:-1]])]


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte, doubling the window size on each iteration."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def drop_duplicate_chunks(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    min_run_bytes: int = MIN_RUN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove chunks that also occur in a document with a lower id, keeping all rows.

    Only runs of duplicate chunks of at least ``min_run_bytes`` are removed, which preserves common
    phrases. Adds ``removed_spans`` (byte ranges in the input text) and ``n_removed`` (bytes).
    Chunks are not deduplicated within a document or between rows that share an id. Null text stays
    null.

    Digests are 128 bits. The owner (lowest id) of each is found with partial aggregation, and
    adaptive query execution handles join skew from chunks that occur in many documents.
    """
    schema = f"{SPAN_SCHEMA}, digest_high bigint, digest_low bigint"
    chunks = select_keyed_texts(docs, id_col, text_col).mapInArrow(
        partial(_chunk_documents, chunker), schema
    )
    chunk_owners = (
        chunks.groupBy(*_DIGEST)
        .agg(F.min("doc").alias("owner"), F.max("doc").alias("last"))
        .filter("owner < last")
        .drop("last")
    )
    duplicates = chunks.join(stored(chunk_owners, "chunk-owners"), _DIGEST).filter(
        "owner < doc"
    )
    duplicate_runs = merge_spans_by_document(
        duplicates.select(*DOC_KEY, "span"), min_run_bytes
    )
    output_cols = {
        text_col: F.when(
            F.col("row")[text_col].isNotNull(), F.col("kept").cast("string")
        ),
        "removed_spans": F.col("runs"),
        "n_removed": F.col("covered"),
    }
    return unnest_rows(remove_runs(docs, duplicate_runs, id_col, text_col), output_cols)


def _chunk_documents(
    chunker: Chunker, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batch_by_size(
        iter_rows(batches), lambda row: len(row[2]) + 256, _BATCH_BYTES
    ):
        doc_ids, versions, texts = zip(*rows)
        spans, digests = [], []
        for text in texts:
            boundaries = chunker.borders(text)
            spans.append(pack_spans(boundaries[:-1], boundaries[1:]))
            offsets = boundaries.tolist()
            digests += [
                xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(offsets, offsets[1:])
            ]
        chunk_counts = [len(doc_spans) for doc_spans in spans]
        digest_halves = np.frombuffer(b"".join(digests), "<i8")
        yield pa.record_batch(
            {
                "doc": np.repeat(np.array(doc_ids, np.int64), chunk_counts),
                "version": np.repeat(np.array(versions, np.int64), chunk_counts),
                "span": np.concatenate(spans),
                "digest_high": digest_halves[0::2],
                "digest_low": digest_halves[1::2],
            }
        )
