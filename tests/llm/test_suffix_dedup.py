import hashlib
import random
from itertools import compress
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from rarescreen.llm import suffix_dedup
from rarescreen.llm.corpus import NULL_ID_SENTINEL, select_keyed_texts
from rarescreen.llm.queries import window_deduplicated
from rarescreen.llm.radix import group_by_prefix
from rarescreen.llm.stretches import split_into_stretches, decompress_stretches
from rarescreen.llm.suffix_dedup import SuffixSortConfig, drop_duplicate_windows
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import read


def brute_force_dedup(rows, window=50):
    """Yield (doc ID, byte count, removed byte count, removed span count, kept bytes) per row."""
    texts = [
        (NULL_ID_SENTINEL if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts, reverse=True):
        min_rank_by_window |= {
            data[i : i + window]: rank for i in range(len(data) - window + 1)
        }
    for (doc_id, _), (rank, data) in zip(rows, texts):
        removed = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - window + 1):
            if min_rank_by_window[data[i : i + window]] < rank:
                removed[i : i + window] = True
        num_spans = int((removed[:-1] & ~removed[1:]).sum())
        yield doc_id, len(data), int(removed.sum()), num_spans, bytes(
            compress(data, ~removed)
        )


def assert_equals_brute_force(df, rows, config):
    actual_df = drop_duplicate_windows(df, config).selectExpr(
        "doc_id", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert collect_sorted(actual_df) == sort_rows(
        (r[0], *r[2:]) for r in brute_force_dedup(rows, config.window)
    )


@pytest.mark.parametrize("depth", [8, 13, 24])
def test_radix_sort_groups_equal_prefixes(depth):
    data = np.random.default_rng(depth).choice(
        np.array([0, 255], np.uint8), 3000, p=[0.9, 0.1]
    )
    starts = np.arange(len(data) - depth + 1)
    prefixes = [data[i : i + depth].tobytes() for i in starts]
    representatives = group_by_prefix(data, starts, depth, np.zeros(len(starts)))
    assert [prefixes[i] for i in representatives] == prefixes
    assert len(set(representatives)) == len(set(prefixes))


def test_dedup_query_matches_brute_force(spark, small_tables):
    docs_pdf = read(small_tables, "documents")
    expected = brute_force_dedup([*zip(docs_pdf.doc_id, docs_pdf.text)])
    actual = collect_sorted(window_deduplicated(spark, small_tables))
    assert actual == sort_rows(
        (*row, hashlib.sha256(kept_bytes).hexdigest()) for *row, kept_bytes in expected
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    line = generate_text(0, 40).encode("ascii", "ignore").decode()
    long_text = generate_text("long", 60_000)
    rows = edge_case_rows() + [
        (950, long_text[20_000:90_000]),
        (951, "a" * 70_000),
        (952, "a" * 50),
    ]
    rows += enumerate(
        [line[:100], line[:49], line[50:100], line[100:130], line[75:125], "\0" * 49]
    )
    rows += [(10, "\0" * 60), (11, "\0" * 51)]
    rows += [(12, "é" * 30 + "ê"), (13, "ũ" + "é" * 24 + "è")]
    assert_equals_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, SuffixSortConfig()
    )
    assert drop_duplicate_windows(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "sort", [SuffixSortConfig(8, 5000, 1), SuffixSortConfig(300, 1000, 3)]
)
def test_deduplicates_overlapping_texts_with_custom_window_sizes(spark, sort):
    rng = random.Random(0)
    source = generate_text(0, 2000)
    offsets_by_doc = [[rng.randrange(len(source)) for _ in range(3)] for _ in range(40)]
    texts = [
        "".join(source[i : i + rng.randrange(600)] for i in offsets)
        for offsets in offsets_by_doc
    ]
    assert_equals_brute_force(documents(spark, texts), [*enumerate(texts)], sort)


def test_hot_keys_and_multiple_shuffles_do_not_affect_results(spark):
    phrase = generate_text("common", 7)
    config = SuffixSortConfig(bucket_size=16, waves=1)
    texts = [
        f"{generate_text(n, 12)} {phrase} {generate_text(n % 250 + 1000, 12)}"
        for n in range(500)
    ]
    texts += [texts[0]] * 200
    docs_df = documents(spark, texts)
    bits, hot_keys = suffix_dedup._plan_buckets(
        select_keyed_texts(docs_df, "doc_id", "text"), config
    )
    assert bits > 8 and len(hot_keys)
    assert_equals_brute_force(docs_df, [*enumerate(texts)], config)


def test_bucket_assignment_is_independent_of_input_order():
    chunks = [
        (doc_id, 0, 0, generate_text(doc_id % 30, 80).encode()) for doc_id in range(40)
    ]
    batch = split_into_stretches(chunks, 50, np.zeros(0, np.uint64), 0, 1)

    def assign_buckets(order):
        columns = (
            suffix_dedup._partition_into_buckets(batch.take(order), 0, 16)
            .to_pydict()
            .values()
        )
        return {
            bucket: sorted(decompress_stretches([metadata], [rows]).places.tolist())
            for bucket, metadata, rows in zip(*columns)
        }

    expected = assign_buckets(np.arange(len(batch)))
    assert assign_buckets(np.random.default_rng(0).permutation(len(batch))) == expected
    assert len({bucket % 256 for bucket in expected}) > 128


def test_repeated_spans_are_independent_of_row_order(spark):
    rows = [(doc_id, generate_text(doc_id % 20, 60)) for doc_id in range(60)]

    def collect_spans(input_rows):
        texts_df = select_keyed_texts(
            documents(spark, input_rows).coalesce(1), "doc_id", "text"
        )
        return collect_sorted(
            suffix_dedup.repeated_spans(texts_df, SuffixSortConfig(50, 200, 1))
        )

    assert collect_spans(rows) == collect_spans(random.Random(0).sample(rows * 2, 120))


def test_serialized_stretches_omit_keys_and_padding():
    chunks = [
        (doc_id, 0, 0, generate_text(doc_id, 500).encode()) for doc_id in range(40)
    ]
    batch = split_into_stretches(chunks, 50, np.zeros(0, np.uint64), 0, 1)
    metadata, text = batch.compressed()
    assert len(metadata) < batch.places["key"].nbytes / 2
    assert len(zstandard.decompress(text)) == batch.windows.sum() + 49 * len(batch)


@pytest.mark.parametrize("window", [8, 21, 50, 300])
def test_unpack_bucket_restores_regular_hot_key_and_zero_filled_stretches(window):
    texts = [generate_text(doc_id % 8, 200) + "\0" * doc_id for doc_id in range(10)] + [
        "\0" * 700,
        "x" * window,
    ]
    chunks = [(doc_id, -doc_id, 0, text.encode()) for doc_id, text in enumerate(texts)]
    keys = split_into_stretches(chunks, window, np.zeros(0, np.uint64), 0, 1).places[
        "key"
    ]
    hot_keys = SimpleNamespace(value=np.unique(keys)[::5])
    original = split_into_stretches(chunks, window, hot_keys.value, 0, 1)
    restored = suffix_dedup._unpack_bucket(
        pa.table(suffix_dedup._partition_into_buckets(original, 0, 5)), hot_keys
    )
    restored = restored.take(np.argsort(restored.places, order=["doc", "start"]))
    assert original.places["repeated"].any()
    assert np.array_equal(restored.places, original.places) and np.array_equal(
        restored.rows, original.rows
    )


@pytest.mark.parametrize("last_id, told_apart", [(4, False), (1, True), (None, True)])
def test_distinct_versions_are_assigned_only_with_duplicate_ids(
    spark, monkeypatch, last_id, told_apart
):
    versions = set()
    repeated_spans = suffix_dedup.repeated_spans

    def repeated_spans_spy(texts_df, config):
        versions.update(row.version for row in texts_df.collect())
        return repeated_spans(texts_df, config)

    monkeypatch.setattr(suffix_dedup, "repeated_spans", repeated_spans_spy)
    text = generate_text(0, 40)
    rows = [
        (0, text),
        (1, text),
        (2, None),
        (3, ""),
        (None, text[20:]),
        (last_id, generate_text(1, 40)),
    ]
    assert_equals_brute_force(documents(spark, rows), rows, SuffixSortConfig(waves=1))
    assert (len(versions) > 1) == told_apart
