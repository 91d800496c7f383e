"""Exact Jaccard search in one block of sets, with set-relation skipping (Wang et al., 2017).

Each set is represented by its size and its tokens in global frequency order, rarest first. Tokens
unique to one set are omitted; they would sort first and contribute only to the size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gearpulse.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    sorted_distinct,
)

POSITION_BITS = 32

# Sentinel for an overlap that was not computed because the set is known not to match.
UNKNOWN = -1


class _ProbeResult(NamedTuple):
    size: int
    terms: np.ndarray
    overlaps: np.ndarray


class SkipIndex:
    """Inverted index with postings grouped into runs by set size, each sorted by token position."""

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self._sizes = sizes
        self._lengths = lengths
        self._threshold = threshold
        self._bounds = lengths_to_offsets(lengths)
        self._tokens, self._terms = np.unique(tokens, return_inverse=True)
        self._marked = np.zeros(len(self._tokens), bool)

        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        positions = concat_ranges(sizes - lengths, lengths)
        order = np.lexsort([positions, sizes[set_ids], self._terms])
        terms = self._terms[order]
        self._owners = set_ids[order]
        is_start = is_run_start(terms, sizes[self._owners])
        self._run_starts = np.flatnonzero(is_start)
        self._run_sizes = sizes[self._owners[is_start]]
        self._run_and_position = (np.cumsum(is_start) - 1 << POSITION_BITS) + positions[
            order
        ]
        all_terms = np.arange(len(self._tokens) + 1)
        self._first_run = np.searchsorted(terms[is_start], all_terms)
        self._first_entry = np.searchsorted(terms, all_terms)

    def answer_all(
        self, probes: Iterable[tuple[np.ndarray, int]]
    ) -> Iterator[np.ndarray]:
        """For each ``(tokens, size)`` probe, yield the indexed sets that meet the threshold.

        If a probe is similar to the previous one and no smaller, its matches are computed
        incrementally. Any order is correct, but similar probes in ascending size are fastest.
        """
        previous = None
        for tokens, size in probes:
            vocab_idx = np.searchsorted(self._tokens, tokens)
            indexed_positions = np.flatnonzero(
                self._tokens.take(vocab_idx, mode="clip") == tokens
            )
            terms = vocab_idx[indexed_positions]
            remaining = len(tokens) - indexed_positions
            overlaps = (
                self._derive(previous, terms, remaining, size) if previous else None
            )
            if overlaps is None:
                overlaps = np.full(len(self._sizes), UNKNOWN)
                self._verify(terms, self._candidates(terms, remaining, size), overlaps)
            previous = _ProbeResult(size, terms, overlaps)
            yield np.flatnonzero(overlaps >= self._needed(size, self._sizes))

    def _needed(self, size: int, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(-numerator * (size + sizes) // (numerator + denominator))

    def _candidates(
        self, terms: np.ndarray, remaining: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the sets that pass the prefix and positional filters for the probe.

        A run is skipped entirely if the probe has too few remaining tokens for that set size.
        Otherwise it is scanned up to the first posting whose own set has too few tokens remaining.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        in_prefix = remaining * denominator >= size * numerator
        terms = terms[in_prefix]
        remaining = remaining[in_prefix]
        n_runs = self._first_run[terms + 1] - self._first_run[terms]
        runs = concat_ranges(self._first_run[terms], n_runs)
        min_overlap = self._needed(size, self._run_sizes[runs])
        max_position = self._run_sizes[runs] - min_overlap
        can_match = (np.repeat(remaining, n_runs) >= min_overlap) & (max_position >= 0)
        runs = runs[can_match]
        max_position = max_position[can_match]
        starts = self._run_starts[runs]
        ends = np.searchsorted(
            self._run_and_position, (runs << POSITION_BITS) + max_position, "right"
        )
        return sorted_distinct(self._owners[concat_ranges(starts, ends - starts)])

    def _verify(
        self, terms: np.ndarray, set_ids: np.ndarray, overlaps: np.ndarray
    ) -> None:
        """Write the probe's exact overlap with each of ``set_ids`` into ``overlaps``."""
        if len(set_ids):
            self._marked[terms] = True
            hits = self._marked[
                self._terms[
                    concat_ranges(self._bounds[set_ids], self._lengths[set_ids])
                ]
            ]
            self._marked[terms] = False
            overlaps[set_ids] = np.add.reduceat(
                hits, lengths_to_offsets(self._lengths[set_ids])[:-1]
            )

    def _derive(
        self,
        previous: _ProbeResult,
        terms: np.ndarray,
        remaining: np.ndarray,
        size: int,
    ) -> np.ndarray | None:
        """Update the previous probe's overlaps using the postings of added and dropped tokens.

        If the probe is no smaller, a non-matching set can only become a match through an added
        token. Return ``None`` if the probe is smaller or too different for an update to be cheaper.
        """
        added = self._without(terms, previous.terms)
        dropped = self._without(previous.terms, terms)
        if size < previous.size or 2 * (len(added) + len(dropped)) > len(terms):
            return None
        added_overlaps = self._holders(added)
        is_known = previous.overlaps != UNKNOWN
        overlaps = np.where(
            is_known,
            previous.overlaps + added_overlaps - self._holders(dropped),
            UNKNOWN,
        )
        is_new_candidate = ~is_known & (added_overlaps > 0)
        if is_new_candidate.any():
            candidates = self._candidates(terms, remaining, size)
            self._verify(terms, candidates[is_new_candidate[candidates]], overlaps)
        return overlaps

    def _without(self, terms: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        self._marked[excluded] = True
        difference = terms[~self._marked[terms]]
        self._marked[excluded] = False
        return difference

    def _holders(self, terms: np.ndarray) -> np.ndarray:
        """Count how many of ``terms`` each indexed set contains."""
        starts = self._first_entry[terms]
        postings = concat_ranges(starts, self._first_entry[terms + 1] - starts)
        return np.bincount(self._owners[postings], minlength=len(self._sizes))
