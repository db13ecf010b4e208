"""Exact substring deduplication: remove every byte window that occurs in an earlier document.

A full suffix array sorts entire suffixes, but finding duplicates of ``window`` bytes only requires
sorting to that depth: the remaining ties are the duplicate windows. Shuffles partition suffixes
into bounded-size buckets by the leading digits of a key (see ``stretches``), and each bucket is
then radix-sorted on the suffix bytes. Hashes only determine where a suffix is sorted, never
whether it is a duplicate.

Two measures limit bucket skew. Identical stretches are deduplicated locally before each shuffle,
so the text of copies and common passages is shuffled once per batch. Hot keys, which many distinct
windows share, are detected up front, and those windows are partitioned individually.

A stretch's target bucket depends on the task's rows but not on their order. A task retried after
executor loss therefore fills the buckets exactly as its first attempt did.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rarescreen.llm.arrays import HASH_MULTIPLIER, mark_run_starts, expand_counts
from rarescreen.llm.corpus import (
    DOC_KEY,
    batch_by_size,
    select_keyed_texts,
    iter_rows,
    stored,
    unnest_rows,
)
from rarescreen.llm.radix import DIGIT_BYTES, group_by_prefix
from rarescreen.llm.spans import (
    SPAN_SCHEMA,
    remove_runs,
    pack_spans,
    merge_spans_by_document,
)
from rarescreen.llm.stretches import (
    Piece,
    Stretches,
    concatenated,
    split_into_stretches,
    decompress_stretches,
    compute_stretch_keys,
)
from rarescreen.runtime import task_slots

# Maximum number of hot keys to broadcast (8 MB). Any others are treated as regular keys.
MAX_HOT_KEYS = 1 << 20
_SAMPLES_PER_BUCKET = 64
_MIN_BUCKET_BITS = 5
_BITS_PER_SHUFFLE = 8
_BUCKETS_PER_TASK = 8
_PIECE_BYTES = 1 << 15
_BLOCK_SCHEMA = "bucket int, places binary, rows binary"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SuffixSortConfig:
    """Depth and resource settings for the suffix sort. Only ``window`` affects the result.

    A task holds about ``bucket_size`` stretches of 100 bytes at a time. The sort runs in ``waves``
    sequential passes, each of which rereads the texts and needs ``1 / waves`` of the disk space.
    """

    window: int = 50
    bucket_size: int = 250_000
    waves: int = 2

    def __post_init__(self) -> None:
        if self.window < DIGIT_BYTES or self.bucket_size < 1 or self.waves < 1:
            raise ValueError(
                f"a window has {DIGIT_BYTES} bytes or more, and sizes are positive"
            )


def drop_duplicate_windows(
    docs: DataFrame,
    sort: SuffixSortConfig = SuffixSortConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row with ``kept_bytes``, ``removed_spans`` (merged byte ranges) and ``n_removed``.

    A byte is removed if it lies in a window that also occurs in a document with a smaller id.
    Windows are matched on the original input and never cross documents. They may end inside a UTF-8
    character, so the output is binary. Null texts are treated as empty, duplicates within a single
    document are preserved, and rows that share an id are not deduplicated against each other.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    if texts.groupBy("doc").count().filter(F.col("count") > 1).isEmpty():
        # Versions are incompressible, and redundant when ids are unique.
        texts = texts.withColumn("version", F.lit(0).cast("bigint"))
        runs = merge_spans_by_document(repeated_spans(texts, sort)).drop("version")
    else:
        runs = merge_spans_by_document(repeated_spans(texts, sort))
    output_cols = {
        "kept_bytes": F.col("kept"),
        "removed_spans": F.col("runs"),
        "n_removed": F.col("covered"),
    }
    return unnest_rows(remove_runs(docs, runs, id_col, text_col), output_cols)


def repeated_spans(texts: DataFrame, sort: SuffixSortConfig) -> DataFrame:
    """Return unmerged ``SPAN_SCHEMA`` rows for duplicate windows in ``select_keyed_texts`` output."""
    texts = texts.sortWithinPartitions(*DOC_KEY)
    bits, hot_keys = _plan_buckets(texts, sort)
    hot_keys_bc = texts.sparkSession.sparkContext.broadcast(hot_keys)
    num_slots = task_slots(texts.sparkSession)
    num_partitions = min(2**bits, max(2**bits // _BUCKETS_PER_TASK, 8 * num_slots))

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def refine_buckets(blocks: DataFrame, resolved_bits: int) -> DataFrame:
        return group_by_bucket(blocks).applyInArrow(
            lambda bucket: pa.table(
                _partition_into_buckets(
                    _unpack_bucket(bucket, hot_keys_bc), resolved_bits, bits
                )
            ),
            _BLOCK_SCHEMA,
        )

    def process_wave(wave: int) -> DataFrame:
        blocks = texts.mapInArrow(
            partial(_build_initial_blocks, sort, hot_keys_bc, wave, bits), _BLOCK_SCHEMA
        )
        blocks = reduce(
            refine_buckets, range(_BITS_PER_SHUFFLE, bits, _BITS_PER_SHUFFLE), blocks
        )
        spans = group_by_bucket(blocks).applyInArrow(
            lambda bucket: _find_duplicate_spans(
                _unpack_bucket(bucket, hot_keys_bc), sort.window
            ),
            SPAN_SCHEMA,
        )
        return stored(spans, "repeated-windows")

    return reduce(DataFrame.union, map(process_wave, range(sort.waves)))


def _plan_buckets(texts: DataFrame, sort: SuffixSortConfig) -> tuple[int, np.ndarray]:
    """Estimate the bucket id bit width and the hot keys, which each fill at least a quarter bucket."""
    sample_interval = max(sort.bucket_size // _SAMPLES_PER_BUCKET, 1)

    def sample_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for stretches in _batch_stretches(batches, sort, np.zeros(0, np.uint64), 0, 1):
            _mark_duplicate_stretches(stretches)
            draws = np.random.default_rng(stretches.places["key"][:8]).integers(
                sample_interval, size=len(stretches)
            )
            yield pa.record_batch(
                {"key": stretches.places["key"][draws == 0].view(np.int64)}
            )

    key_counts = stored(
        texts.mapInArrow(sample_keys, "key bigint").groupBy("key").count(),
        "stretch-keys",
    )
    estimated_stretches = (
        key_counts.agg(F.sum("count")).first()[0] or 0
    ) * sample_interval
    bits = max(
        (estimated_stretches // sort.waves // sort.bucket_size).bit_length(),
        _MIN_BUCKET_BITS,
    )
    hot_keys = key_counts.filter(F.col("count") >= _SAMPLES_PER_BUCKET // 4)
    if hot_keys.count() > MAX_HOT_KEYS:
        hot_keys = hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    return bits, np.sort(hot_keys.toArrow()["key"].to_numpy().view(np.uint64))


def _split_into_pieces(batches: Batches, window: int) -> Iterator[Piece]:
    """Deduplicate sorted rows and split them into overlapping pieces sized for the CPU cache."""
    for (doc, version, text), _ in groupby(iter_rows(batches)):
        for offset in range(0, len(text) - window + 1, _PIECE_BYTES):
            yield doc, version, offset, text[
                offset : offset + _PIECE_BYTES + window - 1
            ]


def _batch_stretches(
    batches: Batches, sort: SuffixSortConfig, crowded: np.ndarray, wave: int, waves: int
) -> Iterator[Stretches]:
    piece_batches = batch_by_size(
        _split_into_pieces(batches, sort.window),
        lambda piece: len(piece[3]),
        _PIECE_BYTES,
    )
    parts = (
        split_into_stretches(pieces, sort.window, crowded, wave, waves)
        for pieces in piece_batches
    )
    return map(concatenated, batch_by_size(filter(len, parts), len, sort.bucket_size))


def _build_initial_blocks(
    sort: SuffixSortConfig, crowded: Broadcast, wave: int, bits: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for stretches in _batch_stretches(batches, sort, crowded.value, wave, sort.waves):
        yield _partition_into_buckets(stretches, 0, bits)


def _unpack_bucket(blocks: pa.Table, crowded: Broadcast) -> Stretches:
    """Decompress a bucket's stretches and restore their partition keys."""
    bucket = decompress_stretches(
        blocks["places"].to_pylist(), blocks["rows"].to_pylist()
    )
    locations = bucket.places
    is_duplicate = bucket.places["repeated"]
    locations["key"] = compute_stretch_keys(bucket, crowded.value)
    locations["key"][is_duplicate] = _origin_hashes(locations[is_duplicate])
    return bucket


def _min_doc_per_group(group_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Return the smallest document id in each element's group."""
    min_docs = docs.copy()
    np.minimum.at(min_docs, group_ids, docs)
    return min_docs[group_ids]


def _group_equal_stretches(stretches: Stretches) -> np.ndarray:
    width = stretches.rows.shape[1]
    return group_by_prefix(
        stretches.rows.ravel(),
        np.arange(len(stretches)) * width,
        width,
        stretches.places["key"],
    )


def _mark_duplicate_stretches(stretches: Stretches) -> None:
    """Flag and zero out copies of an earlier document's stretches, and rekey them to avoid skew."""
    locations = stretches.places
    docs = stretches.places["doc"]
    duplicate_idx = np.flatnonzero(
        _min_doc_per_group(_group_equal_stretches(stretches), docs) < docs
    )
    locations["repeated"][duplicate_idx] = True
    locations["key"][duplicate_idx] = _origin_hashes(locations[duplicate_idx])
    stretches.rows[duplicate_idx, :-1] = 0


def _origin_hashes(places: np.ndarray) -> np.ndarray:
    origin = places["doc"].astype(np.uint64) * HASH_MULTIPLIER + places["start"].astype(
        np.uint64
    )
    return (origin + np.uint64(1)) * HASH_MULTIPLIER


def _partition_into_buckets(
    stretches: Stretches, resolved_bits: int, bits: int
) -> pa.RecordBatch:
    """Build one block per value of the key's next digit and assign it to one of ``2**bits`` buckets.

    Emitting few blocks per batch keeps them large enough to compress. Bucket bits left for later
    shuffles are salted with a block hash, so every shuffle has the same number of equally small buckets.
    """
    _mark_duplicate_stretches(stretches)
    salt_bits = max(bits - resolved_bits - _BITS_PER_SHUFFLE, 0)
    prefix = stretches.places["key"] >> np.uint64(64 - bits + salt_bits)
    order = np.argsort(prefix, kind="stable")
    buckets, blocks = [], []
    for indices in np.split(order, np.flatnonzero(mark_run_starts(prefix[order]))[1:]):
        block = stretches.take(indices)
        blocks.append(block.compressed())
        salt = zlib.crc32(_origin_hashes(block.places).sum().tobytes()) % (
            1 << salt_bits
        )
        buckets.append(int(prefix[indices[0]]) << salt_bits | salt)
    location_blocks, text_blocks = zip(*blocks)
    return pa.record_batch(
        {"bucket": np.int32(buckets), "places": location_blocks, "rows": text_blocks}
    )


def _find_duplicate_spans(bucket: Stretches, window: int) -> pa.Table:
    """Sort a bucket's suffixes and return the spans of windows that occur in an earlier document."""
    locations = bucket.places
    width = bucket.rows.shape[1]
    # Sort the suffixes of identical stretches only once, attributing them to the earliest document.
    stretch_groups = _group_equal_stretches(bucket)
    min_docs = _min_doc_per_group(stretch_groups, locations["doc"])
    representatives = np.flatnonzero(
        (stretch_groups == np.arange(len(bucket))) & ~locations["repeated"]
    )
    _, key_idx, key_counts = np.unique(
        locations["key"][representatives], return_inverse=True, return_counts=True
    )
    representatives = representatives[key_counts[key_idx] > 1]

    representative_idx, offsets = expand_counts(bucket.windows[representatives])
    stretch_idx = representatives[representative_idx]
    suffix_starts = stretch_idx * width + offsets
    suffix_groups = group_by_prefix(
        bucket.rows.ravel(), suffix_starts, window, locations["key"][stretch_idx]
    )
    is_duplicate = np.zeros((len(bucket), width - window), bool)
    is_duplicate[stretch_idx, offsets] = (
        _min_doc_per_group(suffix_groups, min_docs[stretch_idx]) < min_docs[stretch_idx]
    )

    is_duplicate = is_duplicate[stretch_groups]
    is_full_duplicate = locations["repeated"] | (min_docs < locations["doc"])
    is_duplicate[is_full_duplicate] = (
        np.arange(width - window) < bucket.windows[is_full_duplicate, None]
    )
    stretch_idx, boundaries = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    matches = locations[stretch_idx[0::2]]
    spans = pack_spans(
        matches["start"] + boundaries[0::2],
        matches["start"] + boundaries[1::2] - 1 + window,
    )
    return pa.table(
        {
            "doc": matches["doc"].copy(),
            "version": matches["version"].copy(),
            "span": spans,
        }
    )
