"""Vector normalization for computing cosine similarity on bounded groups within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gearpulse.llm.arrays import lengths_to_offsets, is_run_start


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return _normalize(embeddings)[0].reshape(len(embeddings), -1)


def unit_lists(embeddings: pa.Array) -> pa.Array:
    """L2-normalize finite, non-zero vectors of varying dimensions into float64 lists."""
    values, bounds = _normalize(embeddings)
    return pa.ListArray.from_arrays(bounds, values)


def unit_groups(
    embeddings: pa.Array, *keys: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and :func:`unit_vectors` matrix for each run of equal keys."""
    values, bounds = _normalize(embeddings)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(*keys)).tolist(), len(embeddings)]
    ):
        yield slice(start, end), values[bounds[start] : bounds[end]].reshape(
            end - start, -1
        )


def _normalize(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    bounds = lengths_to_offsets(lengths)
    # Scale by the largest magnitude first so that squaring does not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), bounds[:-1]), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, bounds[:-1])), lengths)
    return values, bounds
