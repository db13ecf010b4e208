import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from rarescreen.llm.components import connected_components
from rarescreen.llm.corpus import stored
from rarescreen.llm.pigeonhole import (
    allocate_thresholds,
    fit_layout,
    find_hamming_edges,
)
from rarescreen.llm.queries import simhash_groups
from rarescreen.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from rarescreen.runtime import session_setting, create_small_table
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    find_component_roots,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import read


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_roots(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_component_roots(fingerprints, edges)


def brute_force_groups(rows):
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    roots = brute_force_roots(set(fingerprints), 3)
    ids_by_root = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fp], []).extend([] if doc_id is None else [doc_id])
    return [
        (doc_id, fp, min(ids_by_root[roots[fp]], default=None))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_fingerprint_df(spark, fingerprints):
    return stored(
        create_small_table(spark, [(fp,) for fp in fingerprints], "code bigint"),
        "codes",
    )


def test_simhash_groups_match_brute_force(spark, small_tables):
    docs = read(small_tables, "documents")
    expected = brute_force_groups([*zip(docs.doc_id, docs.text)])
    actual = collect_sorted(simhash_groups(spark, small_tables))
    assert actual == sort_rows(
        (doc_id, f"{fp:016x}", group) for doc_id, fp, group in expected
    )


def test_handles_edge_case_rows_and_cumulative_edits(spark):
    words = generate_text(1, 900).split()
    rows = edge_case_rows()
    for step in range(40):
        words[step * 20] = f"edit{step}"
        rows.append((step, " ".join(words)))
    expected = brute_force_groups(rows)
    assert (
        len({group for *_, group in expected}) < len({fp for _, fp, _ in expected}) - 5
    )

    df = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted(find_near_duplicate_groups(df))
    assert actual == sort_rows(
        (doc_id, to_signed_int64(fp), group) for doc_id, fp, group in expected
    )

    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    canonical_rows = {
        row for row, (doc_id, _, group) in zip(rows, expected) if doc_id == group
    }
    assert collect_sorted(deduped_df, "doc_id", "text") == sort_rows(canonical_rows)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_skewed_buckets_preserve_connected_components(scattered_spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
        for centre in centres * 5 + centres[:1] * 300
    }
    edges = find_hamming_edges(
        make_fingerprint_df(scattered_spark, fingerprints), distance, list_length=4
    )
    assert find_component_roots(fingerprints, edges.collect()) == brute_force_roots(
        fingerprints, distance
    )


def test_edges_are_stable_when_reread_with_different_arrow_batch_size(spark):
    edges = find_hamming_edges(make_fingerprint_df(spark, range(64)), 1)
    expected = collect_sorted(edges)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        with session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1"):
            assert collect_sorted(edges) == expected


def test_groups_correlated_bits_and_skips_probing_their_skewed_buckets(spark):
    rng = random.Random(0)
    correlated_bits = range(0, 63, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        to_signed_int64(rng.getrandbits(64) & ~mask | mask * (i % 2))
        for i in range(4000)
    ]
    layout = fit_layout(make_fingerprint_df(spark, fingerprints), 3)
    assert sorted(layout.parts[0]) == list(correlated_bits)
    assert sorted(np.concatenate(layout.parts)) == list(range(64))
    assert (
        allocate_thresholds(layout.costs(np.array(fingerprints))).T == [-1, 1, 1]
    ).all()


def test_threshold_allocation_has_lowest_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 200)).cumsum(axis=1)
    valid_allocations = [
        alloc for alloc in product(range(-1, 4), repeat=3) if sum(alloc) == 3 - 3 + 1
    ]
    for i, actual in enumerate(allocate_thresholds(costs).T):
        expected = min(
            valid_allocations,
            key=lambda alloc: costs[range(3), np.add(alloc, 1), i].sum(),
        )
        assert tuple(actual) == expected


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (999, 100),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    edges_df = create_small_table(
        spark, [*edges, (None, 5), (300, None)], "a bigint, b bigint"
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = collect_sorted(connected_components(edges_df))
    assert actual == sort_rows(pair for pair in expected.items() if pair[0] != pair[1])
