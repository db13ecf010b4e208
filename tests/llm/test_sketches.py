import re

import pytest
import xxhash
from pyspark.sql import functions as F

from rarescreen.llm.sketches import ScaledSketch, to_hex, from_hex
from rarescreen.runtime import create_small_table
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

SKETCH = ScaledSketch()


def brute_force_sketch(*texts):
    hashes = set()
    for text in texts:
        words = (text or "").lower().encode().split()
        for i in range(max(len(words) - 4, 1)):
            value = 42
            for word in words[i : i + 5]:
                value = xxhash.xxh64_intdigest(word, value)
            hashes.add(value >> 1 if words else 2**63 - 1)
    return sorted(value for value in hashes if value < 2**60) or [min(hashes)]


def make_sketch_pairs_df(spark, pairs):
    df = create_small_table(spark, pairs, "a string, b string")
    return df.select(SKETCH.of("a").alias("a"), SKETCH.of("b").alias("b"))


def test_edge_case_sketches_match_brute_force_without_python_udfs(spark):
    rows = edge_case_rows() + [(1, "one"), (2, "Five words make one shingle")]
    df = with_conflicting_columns(documents(spark, rows)).repartition(2)
    sketches_df = df.select("doc_id", from_hex(to_hex(SKETCH.of("text"))))
    assert collect_sorted(sketches_df) == sort_rows(
        (doc_id, brute_force_sketch(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sketches_df))
    assert documents(spark, []).select(SKETCH.of("text")).isEmpty()


def test_merged_sketch_matches_sketch_of_union(spark):
    pairs = [
        (generate_text(1, 300), generate_text(2, 300)),
        (generate_text(1, 300), "tiny"),
        ("tiny", "wee"),
        (None, ""),
    ]
    merged_df = make_sketch_pairs_df(spark, pairs).select(
        SKETCH.merge(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in merged_df.collect()] == [
        brute_force_sketch(*pair) for pair in pairs
    ]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = generate_text("book", 40_000)
    excerpt = " ".join(long_text.split()[7000:7600])
    pairs = [
        (excerpt, long_text),
        (f"{excerpt} {generate_text(1, 600)}", long_text),
        (generate_text(2, 600), long_text),
        ("", long_text),
    ]
    a, b = F.col("a"), F.col("b")
    estimates = [
        SKETCH.containment(a, b),
        SKETCH.resemblance(a, b),
        SKETCH.shingle_count(b),
    ]
    actual = (
        make_sketch_pairs_df(spark, [*pairs, ("a", "A")]).select(*estimates).collect()
    )
    containment, resemblance, shingle_counts = zip(*actual)
    assert containment[:4] == (1, pytest.approx(0.5, abs=0.12), 0, None)
    assert max(resemblance[:4]) < 0.03 and resemblance[4] == 1
    assert shingle_counts[0] == pytest.approx(40_000, rel=0.05)


def test_estimates_containment_in_corpus(spark):
    corpus_sketch = SKETCH.of_corpus(
        documents(
            spark,
            [generate_text(1, 500), generate_text(2, 500), generate_text(2, 500), None],
        )
    )
    rows = [
        (0, generate_text(1, 200)),
        (0, generate_text(1, 200)),
        (1, generate_text(3, 200)),
        (None, None),
    ]
    actual = SKETCH.containment_in_corpus(
        with_conflicting_columns(documents(spark, rows)), corpus_sketch
    )
    assert collect_sorted(actual) == [(0, 1), (1, 0), (None, None)]
