"""Predefined queries that run the text operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.llm.chunk_dedup import drop_duplicate_chunks
from rarescreen.llm.decontamination import contamination_report
from rarescreen.llm.line_dedup import drop_boilerplate
from rarescreen.llm.packing import (
    SequenceLimits,
    build_instruction_examples,
    pack_examples,
)
from rarescreen.llm.simhash import find_near_duplicate_groups
from rarescreen.llm.suffix_dedup import drop_duplicate_windows
from rarescreen.llm.tokens import TextEncoder, tokenizer_path
from rarescreen.llm.toxicity import fit_toxicity
from rarescreen.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from rarescreen.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
INSTRUCTION_LIMITS = SequenceLimits(tokens=1024, segments=8, loss_tokens=896)
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")).bitwiseAND(3).eqNullSafe(2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on ``URL_RULES`` and the pages' declared aliases."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and checksum."""
    encoder = TextEncoder(tokenizer_path(VOCABULARY))
    return pack_examples(read_table(spark, data_dir, "documents"), encoder).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_instruction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack prompt-response pairs under ``INSTRUCTION_LIMITS``; only responses count toward the loss.

    Each segment references its response by ``exchange_id``, the ``xxhash64`` of ``conv_id`` and ``turn``.
    """
    examples = build_instruction_examples(read_table(spark, data_dir, "conversations"))
    segments = pack_examples(
        examples.withColumn("exchange_id", F.xxhash64("conv_id", "turn")),
        TextEncoder(tokenizer_path(VOCABULARY)),
        INSTRUCTION_LIMITS,
        id_col="exchange_id",
        prompt_col="prompt",
    )
    return segments.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def chunk_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that appear in an earlier document and return the text and the removed spans."""
    return drop_duplicate_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        "removed_spans",
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using ``source`` as the site."""
    cleaned = drop_boilerplate(read_table(spark, data_dir, "documents"), "source")
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def window_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows that appear in an earlier document.

    Returns each document's removal counts and a digest of its remaining bytes.
    """
    return drop_duplicate_windows(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _array_size("near_items").alias("n_near_items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def _array_size(array_col: str) -> Column:
    return F.size(array_col).cast("bigint")
