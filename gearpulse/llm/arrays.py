"""NumPy and Arrow helpers for code that runs on executors.

Texts or lists are stored contiguously in one flat array. Their *offsets* are the start position of
each item, followed by the end position of the last one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

MAX_STRIDE = 1024
MAX_COMPARISON_BATCH_SIZE = 2**22


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a binary array that has no nulls."""
    texts = texts.cast(pa.large_binary()) if texts.type != pa.large_binary() else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list array of 64-bit integers."""
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for values in columns:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order; much faster than ``np.unique`` on small arrays."""
    values = np.sort(values)
    return values[is_run_start(values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def match_lengths(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the common prefix length at each ``left``/``right`` offset pair, capped at ``limit``.

    Comparisons are vectorized across pairs, and the stride doubles for pairs that still match.
    """
    limit = np.minimum(limit, len(values) - np.maximum(left, right))
    padded = np.concatenate([values, np.zeros(MAX_STRIDE, values.dtype)])
    lengths = np.zeros(len(left), np.int64)
    active, stride = np.flatnonzero(limit > 0), 8
    while len(active):
        stride = max(
            1, min(2 * stride, MAX_STRIDE, MAX_COMPARISON_BATCH_SIZE // len(active))
        )
        windows = sliding_window_view(padded, stride)
        active_lengths = lengths[active]
        mismatches = (
            windows[left[active] + active_lengths]
            != windows[right[active] + active_lengths]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        active_lengths += np.where(is_full_match, stride, first_mismatch)
        lengths[active] = active_lengths
        active = active[is_full_match & (active_lengths < limit[active])]
    return np.minimum(lengths, limit)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key_col`` so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        keys = combined[key_col].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield combined.slice(0, last_group_start)
        buffered = [combined.slice(last_group_start)]
    yield from buffered
