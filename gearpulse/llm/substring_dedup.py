"""Remove long repeated word sequences using seed-and-extend matching.

Documents are joined on their winnowed anchors (see ``repeats``). Each match between two seeds is
extended word by word in both directions and kept if it reaches the minimum length. A document's
matches are then merged into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.llm.arrays import match_lengths, is_run_start
from gearpulse.llm.columns import unpack, word_count
from gearpulse.llm.hashing import WordSpans, find_words, hash_words
from gearpulse.llm.repeats import MAX_ANCHOR_BYTES, Matcher, remove_repeats
from gearpulse.llm.winnowing import Segments, Seeds, find_pieces, find_seeds

MIN_WORDS = 35


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and must match exactly; the whitespace may differ. All
    occurrences are removed, within and across documents. Repeats are detected on the input and
    never cross document boundaries. Every row is returned with ``n_words``, ``n_removed`` and
    ``removed_spans``, the maximal repeats as half-open byte ranges. Only those spans are removed
    from ``text``.

    Null text is treated as empty. Rows count separately regardless of ``doc_id``, even if null, so
    a duplicate row of at least ``min_words`` loses all its words. Texts may be any length, and
    empty input gives an empty result. ``max_anchor_bytes`` affects only partitioning.
    """
    deduplicated = remove_repeats(
        docs,
        Matcher(
            min_words, _segment_by_words, _find_repeated_word_spans, max_anchor_bytes
        ),
    )
    cleaned_text = F.col("cut.kept").cast("string")
    n_removed = F.when(
        F.size("cut.spans") > 0, F.col("n_words") - word_count(cleaned_text)
    ).otherwise(0)
    return unpack(
        deduplicated.withColumn("n_words", word_count("row.text")),
        text=cleaned_text,
        n_words=F.col("n_words"),
        n_removed=n_removed,
        removed_spans=F.col("cut.spans"),
    )


def extend_seeds(
    word_ids: np.ndarray, seeds: Seeds, window: int
) -> Iterator[np.ndarray]:
    """Yield start and end word offsets of matches that together cover all repeated windows.

    To avoid all-pairs comparison within an anchor, each seed is extended against the first seed in
    its group, the reference. This resolves every window the two share. The seed's other windows
    include a word where the extension stopped, so they can only match windows of seeds that stopped
    at the same offset on the same word. Those seeds form a new group with a longer common seed.
    """
    group = seeds.anchor
    position = seeds.position
    first = seeds.first
    last = seeds.last
    reversed_ids = word_ids[::-1]
    keys = [group]
    while len(position):
        order = np.lexsort(keys)
        is_start = is_run_start(*(key[order] for key in keys))
        ref_idx = order[np.flatnonzero(is_start)[np.cumsum(is_start) - 1][~is_start]]
        seed_idx = order[~is_start]

        max_left = position - first
        max_right = last + window - position
        seed_pos = position[seed_idx]
        ref_pos = position[ref_idx]
        left_limit = np.minimum(max_left[seed_idx], max_left[ref_idx])
        left = match_lengths(
            reversed_ids, len(word_ids) - seed_pos, len(word_ids) - ref_pos, left_limit
        )
        right = match_lengths(
            word_ids,
            seed_pos,
            ref_pos,
            np.minimum(max_right[seed_idx], max_right[ref_idx]),
        )
        for pos in (seed_pos, ref_pos):
            yield np.stack([pos - left, pos + right])[:, left + right >= window]

        first, last = first[seed_idx], last[seed_idx]
        unresolved_left = [
            ref_idx,
            -left - 1,
            seed_pos,
            first,
            np.minimum(last, seed_pos - left - 1),
        ]
        first_unresolved_right = np.maximum(
            first, seed_pos + np.maximum(-left, right - window + 1)
        )
        unresolved = np.hstack(
            [unresolved_left, [ref_idx, right, seed_pos, first_unresolved_right, last]]
        )
        group, stop_offset, position, first, last = unresolved[
            :, unresolved[-2] <= unresolved[-1]
        ]
        keys = [word_ids[position + stop_offset], stop_offset, group]


def _segment_by_words(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> Segments:
    words = find_words(data, bounds)
    segments = find_pieces(hash_words(data, words), words.bounds, window, gram)
    return segments._replace(
        start=words.starts[segments.start], end=words.ends[segments.end - 1]
    )


def _find_repeated_word_spans(
    data: np.ndarray,
    bounds: np.ndarray,
    _anchors: np.ndarray,
    copies: np.ndarray,
    window: int,
    gram: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans of repeats in the segments. A duplicated segment matches in full."""
    words = find_words(data, bounds)
    word_ids = _word_ids(data, words)
    seeds = find_seeds(word_ids, words.bounds, window, gram)
    segment_spans = np.stack([words.bounds[:-1], words.bounds[1:]])
    duplicate_spans = segment_spans[:, (copies > 1) & (np.diff(words.bounds) >= window)]
    starts, ends = np.hstack([duplicate_spans, *extend_seeds(word_ids, seeds, window)])
    return words.starts[starts], words.ends[ends - 1]


def _word_ids(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Dictionary-encode words as collision-free integer IDs."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words_and_gaps[::2].dictionary_encode().indices.to_numpy()
