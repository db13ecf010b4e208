"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated before comparison, so any number of exact duplicates costs only one
search. The search itself is implemented in ``pigeonhole``.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarescreen.llm.components import connected_components
from rarescreen.llm.corpus import (
    DOC_KEY,
    nest_rows,
    restore_id,
    select_keyed_texts,
    stored,
    unnest_rows,
)
from rarescreen.llm.pigeonhole import find_hamming_edges

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_SHINGLES_PER_BATCH = 50_000


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash of a text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as one shingle, and
    a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    A group is a connected component of fingerprints that differ in at most ``max_distance`` bits.
    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved, and ``component_id`` is null if every id in the group is null.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return fingerprints.join(representatives, "code").select(
        restore_id().alias(id_col),
        F.col("code").alias("fingerprint"),
        restore_id("first.doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the minimum id.

    Groups are as in ``find_near_duplicate_groups``. Ties on id are broken by a hash of the text.
    All texts without words belong to the same group.
    """
    _, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    # Spark also applies the row number limit before the shuffle, so fewer duplicates are shuffled.
    row_num = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("doc"))
    deduplicated = (
        nest_rows(docs, id_col, text_col)
        .withColumn("copy_no", row_num)
        .filter("copy_no = 1")
    )
    return unnest_rows(
        deduplicated.join(representatives.select("first.*").distinct(), DOC_KEY, "semi")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``code``, and a mapping from each code to its group's minimum key (``first``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = select_keyed_texts(docs, id_col, text_col).select(
        *DOC_KEY, simhash_udf("text").alias("code")
    )
    fingerprints = stored(fingerprints, "fingerprints")
    codes = stored(
        fingerprints.groupBy("code").agg(F.min(F.struct(*DOC_KEY)).alias("first")),
        "codes",
    )
    components = connected_components(
        find_hamming_edges(codes.select("code"), max_distance)
    )
    codes_with_root = codes.join(
        components.withColumnRenamed("node", "code"), "code", "left"
    ).withColumn("root", F.coalesce("root", "code"))
    representatives = stored(
        codes_with_root.groupBy("root").agg(F.min("first").alias("first")),
        "group-firsts",
    )
    return fingerprints, codes_with_root.drop("first").join(
        representatives, "root"
    ).select("code", "first")
