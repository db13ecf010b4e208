"""Benchmark decontamination: detect and remove training documents that overlap a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.llm.corpus import DOC_KEY, nest_rows, restore_id, stored, unnest_rows
from rarescreen.llm.phrase_index import WINDOW_WORDS, PhraseIndex
from rarescreen.llm.spans import merge_spans_by_document

SLOP = 2


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = SLOP,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report each row's n-gram overlap with the ``benchmark`` (``item_id``, ``text``).

    Returns the id, ``n_words``, ``hit_spans`` (word ranges covered by exact n-gram matches, see
    ``PhraseIndex.search``), ``n_hit`` (number of words in those ranges), ``items`` (ids of items
    with an exact match, sorted as strings) and ``near_items`` (items that match only with up to
    ``slop`` inserted words). Null texts in either input have no words. Duplicate rows are
    preserved. Items that share an id are listed once, and items with a null id count towards the
    hits but are not listed.
    """
    index = PhraseIndex.build(docs, id_col, text_col)
    matches = index.search(benchmark, ngram_size, slop)
    matched_items = matches.groupBy(*DOC_KEY).agg(
        F.collect_set(F.when(F.col("exact"), F.col("item"))).alias("quoted"),
        F.collect_set("item").alias("matched"),
    )
    overlaps = matched_items.join(
        merge_spans_by_document(matches.filter("exact")), DOC_KEY, "left"
    )

    def sort_or_empty(values: Column) -> Column:
        return F.coalesce(F.sort_array(values), F.array())

    return (
        index.documents()
        .join(stored(overlaps, "contamination"), DOC_KEY, "left")
        .select(
            restore_id().alias(id_col),
            "n_words",
            sort_or_empty(F.col("runs")).alias("hit_spans"),
            F.zeroifnull("covered").alias("n_hit"),
            sort_or_empty(F.col("quoted")).alias("items"),
            sort_or_empty(F.array_except("matched", "quoted")).alias("near_items"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that match a ``benchmark`` n-gram with up to ``slop`` inserted words.

    Other rows, including those without words, are kept as is. An empty benchmark removes nothing.
    """
    matches = PhraseIndex.build(docs, id_col, text_col).search(
        benchmark, ngram_size, slop
    )
    contaminated_keys = stored(matches.select(*DOC_KEY).distinct(), "contaminated")
    return unnest_rows(
        nest_rows(docs, id_col, text_col).join(contaminated_keys, DOC_KEY, "anti")
    )
