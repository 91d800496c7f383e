"""Segment texts by winnowing, so equal windows always fall in segments with the same anchor.

A window is a fixed number of consecutive units (bytes or words). Its *anchor* is its minimum n-gram
hash, and its *seed* is the first occurrence of that n-gram in the window (Schleimer et al., 2003).
Both depend only on the window's content. Consecutive windows usually share an anchor and are
grouped into one *segment*. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gearpulse.llm.arrays import is_run_start, sorted_distinct
from gearpulse.llm.hashing import hash_ngrams

WINDOWS_PER_CHUNK = 2**15
POSITION_BITS = 20
MAX_WINDOW = 2**16


class Seeds(NamedTuple):
    """Each seed's hash, position and text index, and the first and last window that selected it."""

    anchor: np.ndarray
    position: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Segments(NamedTuple):
    """Each segment's anchor, text index, half-open span and seed count."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_seeds: np.ndarray


def find_seeds(units: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Seeds:
    """Return the seeds of all windows contained in a single text, ordered by position."""
    breakpoints = sorted_distinct(np.concatenate([bounds, bounds - window + 1]))
    chunks = [np.empty((3, 0), np.int64)]
    for start in range(0, len(units) - window + 1, WINDOWS_PER_CHUNK):
        hashes = hash_ngrams(
            units[start : start + WINDOWS_PER_CHUNK + window - 1], gram
        )
        min_positions = _leftmost_minima(hashes, window - gram + 1)
        is_start = is_run_start(min_positions)
        is_start[
            breakpoints[
                slice(
                    *np.searchsorted(breakpoints, [start, start + len(min_positions)])
                )
            ]
            - start
        ] = True
        first = np.flatnonzero(is_start)
        chunks.append(
            [
                hashes[min_positions[first]].view(np.int64),
                min_positions[first] + start,
                first + start,
            ]
        )
    anchor, position, first = np.concatenate(chunks, axis=1)

    text_idx = np.searchsorted(bounds, first, "right") - 1
    in_bounds = first + window <= bounds[text_idx + 1]
    run_starts = np.flatnonzero(is_run_start(position, text_idx, in_bounds))
    last = np.append(first[run_starts], len(units) - window + 1)[1:] - 1
    valid_idx = run_starts[in_bounds[run_starts]]
    return Seeds(
        anchor[valid_idx],
        position[valid_idx],
        text_idx[valid_idx],
        first[valid_idx],
        last[in_bounds[run_starts]],
    )


def find_pieces(
    units: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> Segments:
    """Segment all texts. Periodic text, whose anchor never changes, is split at intervals."""
    seeds = find_seeds(units, bounds, window, gram)
    is_start = is_run_start(seeds.anchor, seeds.text)
    run_start = np.maximum.accumulate(np.where(is_start, seeds.first, 0))
    first_seed = np.flatnonzero(
        is_start | is_run_start((seeds.first - run_start) // (8 * window))
    )
    n_seeds = np.diff(first_seed, append=len(is_start))
    end = seeds.last[first_seed + n_seeds - 1] + window
    return Segments(
        seeds.anchor[first_seed],
        seeds.text[first_seed],
        seeds.first[first_seed],
        end,
        n_seeds,
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of hashes, comparing only upper bits."""
    position_mask = np.uint64(2**POSITION_BITS - 1)
    keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & position_mask).view(np.int64)
