"""Remove long repeated byte sequences using sharded suffix arrays.

Text is sharded by content (see ``repeats``), so equal sequences land in the same shard or in one of
a few neighbouring shards. Each shard's suffix and LCP arrays identify the repeats within it. To
find cross-shard repeats, windows that are still unique are looked up by binary search in the suffix
arrays of the other shards that could contain them.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise, permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.llm.arrays import is_run_start, concat_ranges
from gearpulse.llm.columns import text_or_empty, unpack
from gearpulse.llm.repeats import MAX_ANCHOR_BYTES, Matcher, remove_repeats
from gearpulse.llm.suffix_array import build_lcp_array, occurs_in, build_suffix_array
from gearpulse.llm.winnowing import find_pieces

MIN_BYTES = 400

# Small enough for a shard's arrays to fit in the CPU cache.
SHARD_BYTES = 2**18


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every sequence of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Repeats
    are detected on the input and never cross document boundaries. Every row is returned with
    ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` as half-open byte ranges, and
    ``kept_bytes``. ``text`` holds the kept bytes, with U+FFFD replacing any split character.

    Null text is treated as empty. Rows count separately regardless of ``doc_id``, even if null, so
    a duplicate row of at least ``min_bytes`` loses all its text. Texts may be any length, and empty
    input gives an empty result. ``shard_bytes`` and ``max_anchor_bytes`` affect only partitioning.
    """
    match_fn = partial(_find_repeated_byte_spans, shard_bytes)
    deduplicated = remove_repeats(
        docs, Matcher(min_bytes, find_pieces, match_fn, max_anchor_bytes)
    )
    n_bytes = F.octet_length(text_or_empty("row.text")).cast("long")
    return unpack(
        deduplicated,
        text=F.make_valid_utf8(F.col("cut.kept").cast("string")),
        n_bytes=n_bytes,
        n_removed=n_bytes - F.length("cut.kept"),
        removed_spans=F.col("cut.spans"),
        kept_bytes=F.col("cut.kept"),
    )


def _find_repeated_byte_spans(
    shard_bytes: int,
    data: np.ndarray,
    bounds: np.ndarray,
    anchors: np.ndarray,
    copies: np.ndarray,
    window: int,
    _gram: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans covered by repeated windows in the segments."""
    n_windows = np.maximum(np.diff(bounds) - window + 1, 0)
    # Known occurrences of the window at each byte, capped at 2; 0 if it overruns its segment.
    counts = np.zeros(len(data), np.int8)
    counts[concat_ranges(bounds[:-1], n_windows)] = np.repeat(
        np.minimum(copies, 2), n_windows
    )

    shard_bounds = np.append(
        np.flatnonzero(is_run_start(bounds[:-1] // shard_bytes)), len(anchors)
    )
    shards = {
        (first, end): _index_shard(data, counts, bounds[first], bounds[end], window)
        for first, end in pairwise(shard_bounds)
    }
    for (first, end), other_shard in permutations(shards, 2):
        low = max(first, np.searchsorted(anchors, anchors[other_shard[0]], "left"))
        high = min(end, np.searchsorted(anchors, anchors[other_shard[1] - 1], "right"))
        if low < high:
            probes = bounds[low] + np.flatnonzero(
                counts[bounds[low] : bounds[high]] == 1
            )
            counts[probes[occurs_in(data, shards[other_shard], probes, window)]] = 2

    repeated = np.flatnonzero(counts > 1)
    segment_ids = np.searchsorted(bounds, repeated, "right")
    run_starts = np.flatnonzero(
        is_run_start(repeated - np.arange(len(repeated)), segment_ids)
    )
    return (
        repeated[run_starts],
        repeated[run_starts] + np.diff(run_starts, append=len(repeated)) + window - 1,
    )


def _index_shard(
    data: np.ndarray, counts: np.ndarray, start: int, end: int, window: int
) -> np.ndarray:
    """Mark in-shard repeats in ``counts`` and return a suffix array of the distinct windows."""
    text = data[start:end]
    suffix_array = build_suffix_array(text, window)
    content_ids = np.cumsum(build_lcp_array(text, suffix_array, window) < window)
    valid_idx = np.flatnonzero(counts[start:end][suffix_array])
    positions = start + suffix_array[valid_idx]
    is_start = is_run_start(content_ids[valid_idx])
    counts[positions[~is_start | np.roll(~is_start, -1)]] = 2
    return positions[is_start]
