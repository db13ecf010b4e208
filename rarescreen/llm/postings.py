"""Encode and intersect the positional posting lists of an index segment."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rarescreen.llm.arrays import mark_run_starts, expand_counts, split_words

_CANDIDATES_PER_BATCH = 250_000
_POSITION_MASK = 0xFFFFFFFF
_NO_TERM = -1
_NO_POSITION = 1 << 62


def encode_postings(term_ids: np.ndarray) -> pa.Array:
    """Delta-encode the positions of each term id as little-endian 32-bit integers."""
    entries = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    list_starts = np.flatnonzero(mark_run_starts(entries >> 32))
    positions = entries.astype("<u4")
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[list_starts] = positions[list_starts]
    offsets = np.append(list_starts, len(term_ids)) * gaps.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(gaps)]
    return pa.Array.from_buffers(pa.large_binary(), len(list_starts), buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Phrases:
    """Distinct word windows of each query item.

    Each row of ``windows`` holds indices into ``terms``, and ``owners`` maps it to its item.
    """

    items: pa.Array
    terms: pa.Array
    windows: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ) -> Phrases:
        """Build sliding windows. Items shorter than ``window`` are padded; wordless items have none."""
        terms, term_ids, word_counts = split_words(texts)
        item_idx, shift = expand_counts(
            np.where(word_counts > 0, np.maximum(word_counts - window + 1, 1), 0)
        )
        ends = np.cumsum(word_counts)[item_idx]
        starts = ends - word_counts[item_idx] + shift
        columns = [
            np.where(
                starts + offset < ends,
                term_ids.take(starts + offset, mode="clip"),
                _NO_TERM,
            )
            for offset in range(window)
        ]
        distinct = np.unique(
            np.stack([item_idx, *columns], axis=1, dtype=np.int32), axis=0
        )
        return cls(pa.array(ids, pa.string()), terms, distinct[:, 1:], distinct[:, 0])


class Postings:
    """Posting lists for a subset of the vocabulary, with document end offsets.

    ``term_ids`` must be in ascending order.
    """

    def __init__(
        self,
        term_ids: np.ndarray,
        gaps: Sequence[bytes],
        vocab_size: int,
        doc_ends: np.ndarray,
    ) -> None:
        self._ends = doc_ends
        self._counts = np.zeros(vocab_size, np.int64)
        self._counts[term_ids] = [len(term_gaps) // 4 for term_gaps in gaps]
        self._firsts = np.cumsum(self._counts) - self._counts
        prefix_sums = np.cumsum(
            np.frombuffer(b"".join([bytes(4), *gaps]), "<u4"), dtype=np.int64
        )
        bases = (np.arange(vocab_size) << 32) - prefix_sums[self._firsts]
        # Store all lists as one sorted array of term << 32 | position, so a single vectorized
        # search can look up many terms.
        self._entries = np.append(
            prefix_sums[1:] + np.repeat(bases, self._counts), _NO_POSITION
        )

    def find(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all matches in batches, as arrays of item, exact-match flag, document, start and end."""
        term_freqs = np.append(self._counts, _NO_POSITION)[phrases.windows]
        matchable = np.flatnonzero(term_freqs.min(axis=1) > 0)
        batch_ids = (
            np.cumsum(term_freqs[matchable].min(axis=1)) // _CANDIDATES_PER_BATCH
        )
        for batch in np.split(matchable, np.flatnonzero(mark_run_starts(batch_ids)))[
            1:
        ]:
            windows = phrases.windows[batch].astype(np.int64)
            window_idx, start = self._candidates(
                windows, np.argsort(term_freqs[batch], axis=1), slop
            )
            end, num_skipped = self._follow(windows[window_idx], start)
            doc_idx = np.searchsorted(self._ends, start, "right")
            is_match = (num_skipped <= slop) & (end <= self._ends[doc_idx])
            if is_match.any():
                matches = (
                    phrases.owners[batch][window_idx],
                    num_skipped == 0,
                    doc_idx,
                    start,
                    end,
                )
                yield _merge_overlapping_matches(
                    *(column[is_match] for column in matches)
                )

    def _distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to the next occurrence of its term.

        If there is no such occurrence, the distance exceeds the length of any segment.
        """
        search_keys = (term_ids << 32) + positions
        return self._entries[np.searchsorted(self._entries, search_keys)] - search_keys

    def _candidates(
        self, windows: np.ndarray, offsets_by_freq: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return window indices and starts where every term is within ``slop`` of its expected position."""
        rarest_terms = windows[np.arange(len(windows)), offsets_by_freq[:, 0]]
        window_idx, posting_idx = expand_counts(self._counts[rarest_terms])
        anchor = (
            self._entries[self._firsts[rarest_terms][window_idx] + posting_idx]
            & _POSITION_MASK
        )
        start = anchor - offsets_by_freq[window_idx, 0]
        for offsets in offsets_by_freq.T[1:]:
            offset = offsets[window_idx]
            term_ids = windows[window_idx, offset]
            within_slop = (term_ids == _NO_TERM) | (
                self._distance(term_ids, start + offset - slop) <= 2 * slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        # Words skipped before the rarest term move the start back.
        starts = (start[:, None] - np.arange(slop + 1)).clip(0)
        candidate_keys = np.sort(window_idx[:, None] << 32 | starts, axis=None)
        candidate_keys = candidate_keys[mark_run_starts(candidate_keys)]
        window_idx = candidate_keys >> 32
        start = candidate_keys & _POSITION_MASK
        first_term_matches = self._distance(windows[window_idx, 0], start) == 0
        return window_idx[first_term_matches], start[first_term_matches]

    def _follow(
        self, windows: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match each term at its earliest position and return match ends and skipped-word counts."""
        end = start.copy()
        for term_ids in windows.T:
            next_end = (end + self._distance(term_ids, end) + 1).clip(
                max=_POSITION_MASK
            )
            end = np.where(term_ids == _NO_TERM, end, next_end)
        return end, end - start - (windows != _NO_TERM).sum(axis=1)


def _merge_overlapping_matches(*matches: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge consecutive overlapping matches with the same item, exact-match flag and document."""
    order = np.lexsort(matches[::-1])
    item_idx, is_exact, doc_idx, start, end = (column[order] for column in matches)
    is_first = (
        mark_run_starts(item_idx)
        | mark_run_starts(is_exact)
        | mark_run_starts(doc_idx)
        | (start > np.roll(end, 1))
    )
    merged_end = np.maximum.reduceat(end, np.flatnonzero(is_first))
    return (
        item_idx[is_first],
        is_exact[is_first],
        doc_idx[is_first],
        start[is_first],
        merged_end,
    )
