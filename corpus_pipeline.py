"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet
tables ``documents``, ``labels`` and ``benchmark``. All stages but the last preserve their input
columns, including extra ones, and every stage returns an empty DataFrame for empty input. See
``rarescreen.llm`` for how nulls, duplicates and other edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.llm.corpus import stored, unnest_rows
from rarescreen.llm.decontamination import drop_contaminated
from rarescreen.llm.line_dedup import drop_boilerplate
from rarescreen.llm.packing import pack_examples
from rarescreen.llm.queries import VOCABULARY, held_out
from rarescreen.llm.simhash import drop_near_duplicates
from rarescreen.llm.tokens import TextEncoder, tokenizer_path
from rarescreen.llm.toxicity import fit_toxicity
from rarescreen.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled ``documents`` and drop the rows it flags.

    Empty texts are scored by the model's bias term alone.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return fit_toxicity(
        read_table(spark, sf_dir, "documents"), train_labels
    ).drop_toxic(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and update ``n_chars``. Rows left empty are kept."""
    pages = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    cleaned_df = drop_boilerplate(pages, "source")
    n_chars = F.expr("if(n_lines_removed > 0, bigint(length(text)), row.n_chars)")
    return unnest_rows(cleaned_df, {"text": F.col("text"), "n_chars": n_chars})


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows and pack their segments into sequences. Empty text yields only an EOS token."""
    segments = pack_examples(docs, TextEncoder(tokenizer_path(VOCABULARY)))
    return segments.withColumn("ids_crc32", F.crc32("token_ids"))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
