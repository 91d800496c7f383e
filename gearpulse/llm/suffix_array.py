"""Suffix array construction, longest common prefix (LCP) arrays and search for a single shard."""

from __future__ import annotations

import numpy as np

from gearpulse.llm.arrays import match_lengths, is_run_start

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_SHARD_BYTES = 2**POSITION_BITS - 1
FIRST_BYTES = 5


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by the first ``depth`` bytes of each suffix.

    Uses Larsson-Sadakane prefix doubling. Suffixes with an equal prefix form a group, ranked by its
    index in the array. Sorting a group by the ranks one prefix length ahead doubles the sorted
    depth. Singleton groups are final and are skipped from then on. All unsorted groups are refined
    in a single sort, with ties broken by position.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    active_idx = suffixes = np.arange(size)
    sorted_depth = min(FIRST_BYTES, depth)
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys *= 257
        keys += symbols[offset : offset + size]

    while len(active_idx):
        keys <<= POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[active_idx] = suffixes = keys & MAX_SHARD_BYTES
        if sorted_depth == depth:
            break
        is_start = is_run_start(keys >> POSITION_BITS)
        rank[suffixes] = group_ranks = np.maximum.accumulate(active_idx * is_start) + 1
        unsorted = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        active_idx = active_idx[unsorted]
        suffixes = suffixes[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[unsorted] << POSITION_BITS | rank[step:][suffixes]
        sorted_depth += step
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``depth`` bytes.

    Uses Kasai's algorithm, which visits suffixes in text order and reuses each match length, minus
    one, for the next suffix. Where the predecessor also advances by one, the reused length is
    already exact, so bytes are compared only at the start of each such run.
    """
    size = len(text)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    first_byte_matches = text == text.take(predecessors, mode="clip")
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & first_byte_matches[
        :-1
    ]
    run_starts = np.flatnonzero(~is_reducible)
    run_lengths = np.diff(run_starts, append=size)
    match_end = run_starts + match_lengths(
        text, run_starts, predecessors[run_starts], run_lengths + depth
    )
    return np.minimum(np.repeat(match_end, run_lengths) - np.arange(size), depth)[
        suffix_array
    ]


def occurs_in(
    text: np.ndarray, suffix_array: np.ndarray, probes: np.ndarray, depth: int
) -> np.ndarray:
    """Return whether the ``depth`` bytes at each probe start any suffix in ``suffix_array``.

    The binary search is vectorized across all probes.
    """
    found = np.zeros(len(probes), bool)
    low = np.zeros(len(probes), np.int64)
    high = np.full(len(probes), len(suffix_array))
    while len(active := np.flatnonzero((low < high) & ~found)):
        middle = (low[active] + high[active]) // 2
        probe = probes[active]
        suffix = suffix_array[middle]
        lcp = match_lengths(text, probe, suffix, depth - 1)
        probe_byte = text[probe + lcp]
        suffix_byte = text[suffix + lcp]
        found[active] = probe_byte == suffix_byte
        low[active] = np.where(probe_byte > suffix_byte, middle + 1, low[active])
        high[active] = np.where(probe_byte < suffix_byte, middle, high[active])
    return found
