from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rarescreen.llm.chunk_dedup import (
    GEAR,
    MIN_RUN_BYTES,
    Chunker,
    drop_duplicate_chunks,
    compute_gear_hashes,
)
from rarescreen.llm.corpus import NULL_ID_SENTINEL
from rarescreen.llm.queries import chunk_deduplicated
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import read


def split_into_chunks(text):
    data = (text or "").encode()
    return [data[start:end] for start, end in pairwise(Chunker().borders(data))]


def brute_force_dedup(rows):
    ranks = [NULL_ID_SENTINEL if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank_by_chunk = {}
    for rank, (_, text) in zip(ranks, rows):
        for chunk in split_into_chunks(text):
            min_rank_by_chunk[chunk] = min(rank, min_rank_by_chunk.get(chunk, rank))
    for rank, (doc_id, text) in zip(ranks, rows):
        runs = groupby(
            split_into_chunks(text), lambda chunk: min_rank_by_chunk[chunk] < rank
        )
        runs = [(is_duplicate, b"".join(run)) for is_duplicate, run in runs]
        deduped = b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < MIN_RUN_BYTES
        )
        yield doc_id, text and deduped.decode(), len((text or "").encode()) - len(
            deduped
        )


def test_gear_hashes_match_rolling_reference():
    data = generate_text(0, 50).encode()
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR[byte])) % 2**16)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@settings(deadline=None)
@given(st.text(), st.integers(1, 400))
def test_chunks_are_bounded_valid_utf8_and_reconstruct_text(text, repeats):
    chunks = split_into_chunks(text * repeats)
    assert "".join(chunk.decode() for chunk in chunks) == text * repeats
    assert all(0 < len(chunk) <= Chunker().max_bytes + 3 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(0, 2000)
    for pos in (0, 1234, 7777):
        assert (
            len(
                set(split_into_chunks(text))
                - set(split_into_chunks(f"{text[:pos]} new {text[pos:]}"))
            )
            <= 3
        )


def test_detects_duplicate_51_word_passages_at_any_offset(spark):
    def pad_passage(doc_id, passage):
        return f"{generate_text(f'before{doc_id}', doc_id % 37)} {passage} {generate_text(f'after{doc_id}', 20)}"

    texts = [
        pad_passage(doc_id, generate_text(doc_id % 200, 51)) for doc_id in range(400)
    ]
    deduped_df = drop_duplicate_chunks(documents(spark, texts))
    removed_bytes = dict(deduped_df.select("doc_id", "n_removed").collect())
    assert [doc_id for doc_id in range(400) if removed_bytes[doc_id]] == list(
        range(200, 400)
    )


def test_chunk_dedup_matches_brute_force(spark, small_tables):
    docs = read(small_tables, "documents")
    actual = collect_sorted(
        chunk_deduplicated(spark, small_tables), "doc_id", "text", "n_removed"
    )
    assert actual == sort_rows(brute_force_dedup([*zip(docs.doc_id, docs.text)]))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows() + [
        (1, generate_text(1, 80) * 3),
        (2, "é" * 5000),
        (3, "é" * 5000),
    ]
    deduped_df = drop_duplicate_chunks(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(deduped_df, "doc_id", "text", "n_removed") == sort_rows(
        brute_force_dedup(rows)
    )
    assert drop_duplicate_chunks(documents(spark, [])).isEmpty()
