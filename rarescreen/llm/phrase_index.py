"""Positional inverted index over a corpus, with phrase and proximity search.

The index is a Parquet table partitioned by document: each segment covers a few megabytes of text
and has one row per term with that term's positions. Posting lists are bounded by the segment size,
however frequent the term, and all lists needed for a match are in the same segment. A search reads
the rows for the query terms, groups them by segment, and intersects their offset-adjusted
positions, starting with the rarest term.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import named
from rarescreen.llm.arrays import split_words
from rarescreen.llm.corpus import (
    broadcast_with_code,
    batch_by_size,
    select_keyed_texts,
    iter_rows,
    stored,
    text_or_empty,
)
from rarescreen.llm.postings import Phrases, Postings, encode_postings
from rarescreen.llm.spans import SPAN_SCHEMA, pack_spans
from rarescreen.runtime import broadcast_if_small

WINDOW_WORDS = 10
SEGMENT_BYTES = 16 << 20
QUERY_BLOCK_BYTES = 4 << 20
# Sentinel term for the row that lists a segment's documents. Words are never empty, so it cannot
# collide with a real term.
_DIRECTORY_TERM = b""
_INDEX_SCHEMA = (
    "segment bigint, term binary, gaps binary,"
    " documents array<struct<doc: bigint, version: bigint, n_words: bigint>>"
)


class PhraseIndex:
    """Positional index backed by ``table``, which can be saved anywhere and reloaded later."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index every word of every row, without a shuffle. A null text has no words."""
        texts = select_keyed_texts(docs, id_col, text_col)
        return cls(
            stored(
                texts.mapInArrow(
                    partial(_build_segments, segment_bytes), _INDEX_SCHEMA
                ),
                "postings",
            )
        )

    def documents(self) -> DataFrame:
        """Return the document key and ``n_words`` of every indexed row."""
        return self.table.filter(F.col("term") == F.lit(_DIRECTORY_TERM)).select(
            F.inline("documents")
        )

    def search(
        self,
        items: DataFrame,
        window: int = WINDOW_WORDS,
        slop: int = 0,
        id_col: str = "item_id",
        text_col: str = "text",
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of each item's word windows in the index.

        Returns the ``SPAN_SCHEMA`` columns, with spans in word offsets, plus ``item`` (the id as a
        string) and ``exact``.

        A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
        matches where its words appear in order with at most ``slop`` intervening words in total;
        the match is exact if there are none. Overlapping matches of an item may be merged.
        Items are searched in blocks of about ``block_bytes``; only one block at a time is collected
        and broadcast.
        """
        if window < 1 or slop < 0:
            raise ValueError("a window needs a word, and the slop cannot be negative")
        texts = items.select(
            named(id_col).cast("string").alias("item"),
            text_or_empty(text_col).cast("binary").alias("text"),
        ).distinct()
        row_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item")) + 16
        num_blocks = (texts.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1

        def search_block(block_id: int) -> DataFrame:
            block = texts.filter(
                F.pmod(F.xxhash64("item", "text"), F.lit(num_blocks)) == block_id
            ).toArrow()
            phrases = Phrases.of(
                block["item"].to_pylist(), block["text"].to_pylist(), window
            )
            return self._matches(phrases, slop)

        return reduce(DataFrame.union, map(search_block, range(num_blocks)))

    def _matches(self, phrases: Phrases, slop: int) -> DataFrame:
        spark = self.table.sparkSession
        terms = pa.table(
            {
                "term": pa.array(
                    [*phrases.terms.to_pylist(), _DIRECTORY_TERM], pa.binary()
                )
            }
        )
        query_terms = broadcast_if_small(spark.createDataFrame(terms), terms.nbytes)
        broadcast_phrases = broadcast_with_code(spark, phrases)

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _search_segment(
                pa.Table.from_batches(batches), broadcast_phrases.value, slop
            )

        postings_by_segment = self.table.join(query_terms, "term", "semi").groupBy(
            "segment"
        )
        matches = postings_by_segment.applyInArrow(
            search_segment, f"{SPAN_SCHEMA}, item string, exact boolean"
        )
        matches = stored(matches, "phrase-matches")
        broadcast_phrases.unpersist()
        return matches


def _build_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = batch_by_size(
        iter_rows(batches), lambda row: len(row[2]) + 256, segment_bytes
    )
    for segment_id, rows in enumerate(segments, TaskContext.get().partitionId() << 32):
        doc_ids, versions, texts = zip(*rows)
        terms, term_ids, word_counts = split_words(texts)
        doc_entries = pa.StructArray.from_arrays(
            [
                pa.array(doc_ids, pa.int64()),
                pa.array(versions, pa.int64()),
                pa.array(word_counts),
            ],
            ["doc", "version", "n_words"],
        )
        directory = pa.ListArray.from_arrays([0, len(rows)], doc_entries)
        yield pa.record_batch(
            {
                "segment": [segment_id],
                "term": [_DIRECTORY_TERM],
                "gaps": [b""],
                "documents": directory,
            }
        )
        yield pa.record_batch(
            {
                "segment": np.full(len(terms), segment_id),
                "term": terms.cast(pa.binary()),
                "gaps": encode_postings(term_ids),
                "documents": pa.nulls(len(terms), directory.type),
            }
        )


def _search_segment(
    segment: pa.Table, phrases: Phrases, slop: int
) -> Iterator[pa.RecordBatch]:
    documents = pc.list_flatten(segment["documents"]).combine_chunks()
    doc_lengths = documents.field("n_words").to_numpy()
    doc_ends = np.cumsum(doc_lengths)
    term_ids = pc.index_in(segment["term"].cast(phrases.terms.type), phrases.terms)
    posting_lists = (
        pa.table({"term": term_ids, "gaps": segment["gaps"]})
        .drop_null()
        .sort_by("term")
    )
    matched_term_ids = posting_lists["term"].to_numpy()
    gaps = posting_lists["gaps"].to_pylist()
    postings = Postings(matched_term_ids, gaps, len(phrases.terms), doc_ends)
    for item_idx, is_exact, doc_idx, start, end in postings.find(phrases, slop):
        doc_start = (doc_ends - doc_lengths)[doc_idx]
        yield pa.record_batch(
            {
                "doc": documents.field("doc").take(doc_idx),
                "version": documents.field("version").take(doc_idx),
                "span": pack_spans(start - doc_start, end - doc_start),
                "item": phrases.items.take(item_idx),
                "exact": is_exact,
            }
        )
