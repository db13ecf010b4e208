"""Hamming distance self-join on 64-bit codes, using the generalised pigeonhole principle.

Split the bits into ``m`` parts and give each a threshold of -1 or more. If the thresholds sum to
``distance - m + 1``, two codes within ``distance`` are within the threshold in at least one part
(Qin et al. 2018). Any such allocation finds every pair, so each code uses its cheapest one:

1. Group correlated bits into the same part. This makes skewed values stand out, so they can be
   avoided.
2. Estimate the candidate count for each part and threshold from histograms over all codes.
3. Allocate the thresholds for each code by dynamic programming.
4. Probe the values within each code's thresholds, and verify the candidates' distances.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.llm.corpus import stored, sum_batch_counts

BITS = 64
HISTOGRAM_BITS = 11
LIST_LENGTH = 256
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 16
_PROBES_PER_BATCH = 1 << 20
_ENTRY_SCHEMA = "slot bigint, code bigint"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class IndexLayout:
    """Bit positions of each part, and the distribution of code values in each of its blocks.

    ``histograms[part][block][value]`` counts the codes with that value in the block.
    """

    parts: list[np.ndarray]
    histograms: list[list[np.ndarray]]
    distance: int

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate search costs as ``[part, threshold + 1, code]``, assuming independent blocks."""
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.parts), self.distance + 2, len(codes)))
        for part, (bits, histograms) in enumerate(zip(self.parts, self.histograms)):
            total = histograms[0].sum()
            candidate_counts = [total * (radius == 0) for radius in radii]
            for block, histogram in zip(_split_into_blocks(bits), histograms):
                values, projected = np.arange(len(histogram))[:, None], _project_bits(
                    codes, block
                )
                selectivity = [
                    histogram[values ^ _flip_masks(len(block), radius)].sum(axis=1)[
                        projected
                    ]
                    / total
                    for radius in radii
                ]
                candidate_counts = [
                    sum(candidate_counts[r - s] * selectivity[s] for s in range(r + 1))
                    for r in radii
                ]
            radius_costs = [
                candidate_counts[r] + PROBE_COST * math.comb(len(bits), r)
                for r in radii
            ]
            costs[part, 1:] = np.cumsum(radius_costs, axis=0)
        return costs

    def slots(self, codes: np.ndarray, part: int) -> np.ndarray:
        """Return each code's index slot (the join key) for the given part."""
        return part << 32 | _project_bits(codes, self.parts[part])


def find_hamming_edges(
    codes: DataFrame, distance: int, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all pairs within ``distance``.

    ``codes`` must be a materialized table with a bigint column ``code`` of distinct values. Skewed
    slots are salted into lists of about ``list_length`` codes, each joined with all of the slot's
    probes. Tasks reduce their verified pairs to star graphs, so they never emit every pair of a
    dense cluster.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    layout = fit_layout(codes, distance)
    index = codes.mapInArrow(partial(_build_index_entries, layout), _ENTRY_SCHEMA)
    probes = codes.mapInArrow(partial(_generate_probes, layout), _ENTRY_SCHEMA)
    slot_stats = index.groupBy("slot").agg(
        F.ceil(F.count("*") / list_length).alias("lists"), F.min("code").alias("lowest")
    )
    slot_stats = stored(slot_stats, "code-slots")
    candidate_lists = (
        index.join(slot_stats, "slot")
        .groupBy("slot", F.pmod(F.xxhash64("code"), "lists").alias("list"))
        .agg(F.collect_list("code").alias("candidates"))
    )
    # Either code of a pair would find the other, so probe only from the larger one.
    salted_probes = (
        probes.join(slot_stats, "slot")
        .filter("lowest < code")
        .select(
            "slot", "code", F.explode(F.expr("sequence(0, lists - 1)")).alias("list")
        )
    )
    candidates = salted_probes.join(candidate_lists, ["slot", "list"]).select(
        "code", "candidates"
    )
    # The edges a task emits depend on its row order. Materialize them before any shuffle, which
    # after an executor failure could otherwise mix output from two attempts and lose edges.
    star_edges = candidates.mapInArrow(
        partial(_verify_candidates, distance), "one bigint, other bigint"
    )
    return stored(star_edges, "near-codes")


def fit_layout(codes: DataFrame, distance: int) -> IndexLayout:
    """Choose the parts and build their histograms. The data collected does not grow with the table."""
    num_codes = codes.count()
    cooccurrence = sum_batch_counts(
        codes, _count_bit_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS) / max(num_codes, 1)
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    # Where possible, give each part more values than there are codes, to limit random collisions.
    num_parts = max(
        2, (distance + 1) // 2, min(distance, BITS // max(num_codes.bit_length(), 1))
    )
    parts = group_bits(np.abs(covariance) / np.outer(stddev, stddev), num_parts)

    blocks = [block for bits in parts for block in _split_into_blocks(bits)]
    ends = np.cumsum([1 << len(block) for block in blocks])
    histograms = iter(
        np.split(
            sum_batch_counts(
                codes, partial(_compute_block_histograms, blocks), ends[-1]
            ),
            ends[:-1],
        )
    )
    return IndexLayout(
        parts,
        [[next(histograms) for _ in _split_into_blocks(bits)] for bits in parts],
        distance,
    )


def group_bits(correlation: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Group bits into near-equal parts, seeding each with the most correlated unassigned pair."""
    correlation = correlation - np.diag(correlation.diagonal())
    unassigned = list(range(len(correlation)))
    groups = []
    for remaining in range(num_parts, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[part, code]`` that guarantee full recall.

    ``costs`` comes from ``IndexLayout.costs``. A threshold ``t`` uses ``t + 1`` units from a budget
    of ``distance + 1``. ``min_cost[u]`` is the minimum cost of allocating ``u`` units to the parts
    processed so far.
    """
    num_parts, num_levels, num_codes = costs.shape
    min_cost, choices = costs[0], []
    for part_cost in costs[1:]:
        options = [
            part_cost[: budget + 1] + min_cost[budget::-1]
            for budget in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((num_parts, num_codes), np.int64)
    allocation[0] = num_levels - 1
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(num_codes)]
        allocation[0] -= allocation[part]
    return allocation - 1


def _split_into_blocks(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))


def _project_bits(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (codes[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return every ``width``-bit mask with exactly ``radius`` bits set."""
    return np.fromiter(
        map(sum, combinations([1 << bit for bit in range(width)], radius)), np.int64
    )


def _count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
    bits = (batch["code"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(float)
    return (bits.T @ bits).ravel()


def _compute_block_histograms(
    blocks: list[np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    codes = batch["code"].to_numpy()
    return np.concatenate(
        [np.bincount(_project_bits(codes, b), minlength=1 << len(b)) for b in blocks]
    )


def _build_index_entries(
    layout: IndexLayout, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["code"].to_numpy()
        for part in range(len(layout.parts)):
            yield pa.record_batch({"slot": layout.slots(codes, part), "code": codes})


def _generate_probes(layout: IndexLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["code"].to_numpy()
        for part, thresholds in enumerate(allocate_thresholds(layout.costs(codes))):
            for radius in range(thresholds.max(initial=-1) + 1):
                masks = _flip_masks(len(layout.parts[part]), radius)
                probe_codes = codes[thresholds >= radius]
                num_chunks = len(probe_codes) * len(masks) // _PROBES_PER_BATCH + 1
                for chunk in np.array_split(probe_codes, num_chunks):
                    slots = (layout.slots(chunk, part)[:, None] ^ masks).ravel()
                    yield pa.record_batch(
                        {"slot": slots, "code": np.repeat(chunk, len(masks))}
                    )


def _verify_candidates(distance: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dst = batch["candidates"].flatten().to_numpy()
        src = np.repeat(
            batch["code"].to_numpy(), batch["candidates"].value_lengths().to_numpy()
        )
        is_match = (np.bitwise_count((src ^ dst).view(np.uint64)) <= distance) & (
            dst < src
        )
        nodes, edges = np.unique(
            np.stack([src[is_match], dst[is_match]]), return_inverse=True
        )
        root = np.arange(len(nodes))
        while (root[edges[0]] != root[edges[1]]).any():
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        is_leaf = root != np.arange(len(nodes))
        yield pa.record_batch({"one": nodes[is_leaf], "other": nodes[root[is_leaf]]})
