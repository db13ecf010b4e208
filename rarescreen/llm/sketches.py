"""Threshold-scaled sketches of texts, built and compared with built-in functions only.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range (FracMinHash). It
grows with its text, unlike a MinHash of fixed size, and the same shingle is kept in every text or
in none. So the sketch of a paragraph can be looked up in that of a book or a whole corpus, and the
union of two sketches is the sketch of both texts.

A sketch is a sorted ``array<bigint>``. If no hash falls below the threshold, it holds the lowest
one instead, so that short texts can still be told apart. Only sketches with the same settings can
be compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.llm.corpus import (
    DOC_KEY,
    restore_id,
    key_columns,
    stored,
    text_or_empty,
)


@dataclass(frozen=True)
class ScaledSketch:
    """Sketches of the shingles of ``shingle_words`` lower-cased words between white space."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(f"these settings keep no shingle: {self}")

    def of(self, text: Column | str) -> Column:
        """The sketch of a whole text; never null or empty.

        A text of fewer words than a shingle is one shingle. Null and blank texts have none, and
        hold the highest possible hash.
        """

        def hashes(words: Column) -> Column:
            def hash_at(start: Column) -> Column:
                shingle = F.slice(words, start, self.shingle_words)
                return F.shiftrightunsigned(F.xxhash64(shingle), 1)

            last = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            every = F.transform(F.sequence(F.lit(1), last), hash_at)
            return F.when(F.size(words) > 0, every).otherwise(F.lit([2**63 - 1]))

        words = F.array_remove(F.split(F.lower(text_or_empty(text)), r"\s+"), "")
        return self._retained(_evaluate_once(words, hashes))

    def merge(self, *sketches: Column) -> Column:
        """The sketch of the shingles of all the texts together."""
        return self._retained(F.concat(*sketches))

    def resemblance(self, one: Column, other: Column) -> Column:
        """The estimated Jaccard similarity of two texts' shingles; 1 for equal texts."""
        return F.size(F.array_intersect(one, other)) / F.size(F.array_union(one, other))

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of ``part``'s shingles that ``whole`` has, whatever their sizes.

        Null if ``part`` is so short that none of its hashes lies below the threshold.
        """
        return F.when(
            self._is_low(part[0]), F.size(F.array_intersect(part, whole)) / F.size(part)
        )

    def shingle_count(self, sketch: Column) -> Column:
        """The estimated number of distinct shingles."""
        return F.size(F.filter(sketch, self._is_low)) / self.fraction

    def of_corpus(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """The merged sketch of any number of texts, as one row per ``hash``.

        Such tables merge in turn by ``union`` and ``distinct``.
        """
        hashes = docs.select(F.explode_outer(self.of(text_col)).alias("hash"))
        return stored(
            hashes.filter(self._is_low(F.col("hash"))).distinct(), "corpus-sketch"
        )

    def containment_in_corpus(
        self,
        docs: DataFrame,
        corpus: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Each document's id and ``containment`` in a sketch from ``of_corpus``.

        Repeated rows are one document. The estimate is null where ``containment`` would be.
        """
        sketched = docs.select(
            *key_columns(id_col, text_col), self.of(text_col).alias("sketch")
        )
        hashes = sketched.select(*DOC_KEY, F.explode_outer("sketch").alias("hash"))
        found = F.when(self._is_low(F.col("hash")), F.zeroifnull("known"))
        return (
            hashes.join(corpus.select("hash", F.lit(1).alias("known")), "hash", "left")
            .groupBy(*DOC_KEY)
            .agg(F.avg(found).alias("containment"))
            .select(restore_id().alias(id_col), "containment")
        )

    def _is_low(self, value: Column) -> Column:
        return value <= int(self.fraction * 2**63) - 1

    def _retained(self, hashes: Column) -> Column:
        def choose(every: Column) -> Column:
            return F.array_append(F.filter(every, self._is_low), F.array_min(every))

        return F.sort_array(F.array_distinct(_evaluate_once(hashes, choose)))


def to_hex(sketch: Column) -> Column:
    """A sketch as text, with 16 lower-case hex digits per hash."""
    digits = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(text: Column) -> Column:
    """The sketch that ``as_hex`` wrote."""
    digits = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return F.transform(digits, lambda value: F.conv(value, 16, 10).cast("bigint"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, and not per element of an inner lambda."""
    return F.transform(F.array(value), use)[0]
