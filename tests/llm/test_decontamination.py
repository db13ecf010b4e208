import hashlib
import random
import re

from rarescreen.llm.decontamination import contamination_report, drop_contaminated
from rarescreen.llm.phrase_index import PhraseIndex
from rarescreen.llm.queries import benchmark_overlap
from rarescreen.runtime import create_small_table
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import read

ITEM_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def word_ngrams(text, size):
    words = words_of(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_report(rows, items):
    """Yield the document ID, word count, matched word count and matched item IDs for each row."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in word_ngrams(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = words_of(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_benchmark_overlap_matches_brute_force(spark, medium_tables):
    docs = read(medium_tables, "documents")
    items = read(medium_tables, "benchmark")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in brute_force_report(
            zip(docs.doc_id, docs.text), items.to_numpy()
        )
    ]
    assert any(row[-1] for row in expected)
    actual = benchmark_overlap(spark, medium_tables).drop("n_near_items")
    assert collect_sorted(actual) == sort_rows(expected)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    item_words = generate_text("quote", 12).split()
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[:10])),
        (10, "Short ONE"),
        (None, "no id"),
    ]
    items += [
        (11, None),
        (12, "?!"),
        (13, "la " * 300),
        (14, generate_text("long", 30)),
        items[0],
    ]
    rows = edge_case_rows() + [
        (0, "-".join(item_words)),
        (1, " ".join(item_words[:6])),
        (2, " ".join(item_words[6:])),
        (3, " ".join([*item_words[:5], "slipped", "in", *item_words[5:]])),
        (4, "a SHORT_one, and no id"),
        (5, "la " * 20_000),
    ]
    df = with_conflicting_columns(documents(spark, rows)).coalesce(1)
    benchmark = create_small_table(spark, items, ITEM_SCHEMA)
    report = contamination_report(df, benchmark)
    expected = [*brute_force_report(rows, items)]
    assert collect_sorted(report, "doc_id", "n_words", "n_hit", "items") == sort_rows(
        expected
    )
    near_matches = report.filter("size(near_items) > 0")
    assert collect_sorted(near_matches, "doc_id", "near_items") == [(3, ["10", "9"])]

    decontaminated_df = drop_contaminated(df, benchmark)
    assert decontaminated_df.columns == df.columns
    clean_rows = [
        row for row, (_, _, num_matched, _) in zip(rows, expected) if not num_matched
    ]
    assert collect_sorted(decontaminated_df, "doc_id", "text") == sort_rows(clean_rows)


def test_proximity_search_matches_brute_force_across_segments_and_blocks(spark):
    rng, slop, expected = random.Random(0), 2, set()
    texts = [" ".join(rng.choices("aaabbcde", k=rng.randrange(60))) for _ in range(60)]
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(2, 6)))) for n in range(12)
    ]
    for doc_id, words in enumerate(map(words_of, texts)):
        for item_id, ngram in (
            (n, gram) for n, text in items for gram in word_ngrams(text, 4)
        ):
            for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
                candidates = iter(
                    range(start, min(start + len(ngram) + slop, len(words)))
                )
                positions = [
                    next((pos for pos in candidates if words[pos] == term), None)
                    for term in ngram
                ]
                if None not in positions:
                    is_exact = positions[-1] - start + 1 == len(ngram)
                    expected |= {
                        (doc_id, str(item_id), is_exact, pos)
                        for pos in range(start, positions[-1] + 1)
                    }

    index = PhraseIndex.build(documents(spark, texts), segment_bytes=1000)
    matches = index.search(
        create_small_table(spark, items, ITEM_SCHEMA), 4, slop, block_bytes=150
    ).collect()
    actual = {
        (row.doc, row.item, row.exact, pos)
        for row in matches
        for pos in range(*divmod(row.span, 2**32))
    }
    assert actual == expected and {row.exact for row in matches} == {True, False}


def test_handles_empty_inputs(spark):
    benchmark = create_small_table(spark, [(1, "a")], ITEM_SCHEMA)
    assert contamination_report(documents(spark, []), benchmark).isEmpty()
    report = contamination_report(
        documents(spark, ["a b"]), create_small_table(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted(report) == [(0, 2, [], 0, [], [])]
