"""Synthetic texts, small DataFrames and brute-force helpers shared across tests."""

import random

from pyspark.sql import functions as F

from rarescreen.runtime import create_small_table

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc",
    "version",
    "code",
    "host",
    "lines",
    "runs",
    "covered",
    "kept",
    "Score",
    "pool",
    "id",
    "first",
    "hash",
    "address",
    "turns",
    "n_removed",
    "n_lines",
    "label",
    "odd.name",
]


def generate_text(seed, num_words):
    """Generate seeded random words. Different seeds share no passage of significant length."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (id, text) pairs, or from texts with sequentially assigned IDs."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_small_table(spark, rows, "doc_id bigint, text string")


def edge_case_rows():
    """Return rows with nulls, blanks, a very long text, a duplicate and two texts sharing an ID."""
    duplicate_row = (904, generate_text("twice", 40))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text("long", 60_000)),
        duplicate_row,
        duplicate_row,
        (905, generate_text("one", 30)),
        (905, generate_text("other", 30)),
        (None, duplicate_row[1]),
        (None, None),
        (-7, "ÉCOLE Naïve 😀\x00 x"),
    ]


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted(df, *columns):
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
