"""Distributed stages of substring deduplication, which co-locate equal windows in one task.

Texts are split into anchored segments (see ``winnowing``). Anchors are counted across the corpus
before any text is shuffled, since a segment with a unique anchor cannot contain a repeat. The
remaining segments are partitioned by anchor and passed to a matcher that compares their actual
bytes, so a hash collision can cost time but cannot change the result.

A skewed anchor, such as one in a passage quoted by a third of all documents, has too many bytes for
one task. Its identical segments are deduplicated before the shuffle. If the distinct segments still
exceed the limit, they are re-segmented with longer, more selective anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.llm.arrays import byte_buffer, merge_spans, concat_ranges, rebatch_by_key
from gearpulse.llm.columns import KEY, KEY_SCHEMA, document_key, pack, text_or_empty
from gearpulse.llm.execution import (
    ScratchSpace,
    set_default_arrow_batch_size,
    skew_join,
)
from gearpulse.llm.winnowing import MAX_WINDOW, Segments

# Maximum bytes one anchor may send to a task, roughly one batch. Does not affect the result.
MAX_ANCHOR_BYTES = 2**19

# Approximate fan-out when re-segmenting. Only segments that are still skewed are split again.
REFINEMENT = 7

# A segment is identified by its document key and starting byte offset.
LOCATION_COLUMNS = (*KEY, "offset")
SEGMENT_COLUMNS = (*LOCATION_COLUMNS, "anchor", "data")
SEGMENT_SCHEMA = f"{KEY_SCHEMA}, offset long, data binary, anchor long, n_seeds long"


@dataclass(frozen=True)
class Matcher:
    """Strategy for segmenting texts and finding repeated windows.

    ``cut(data, bounds, window, gram)`` returns the segments of a batch of texts, with byte spans.
    ``match(data, bounds, anchors, copies, window, gram)`` takes distinct segments sorted by anchor,
    with their occurrence counts, and returns the start and end offsets of repeats in ``data``.
    """

    window: int
    cut: Callable[..., Segments]
    match: Callable[..., tuple[np.ndarray, np.ndarray]]
    max_anchor_bytes: int

    def __post_init__(self) -> None:
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(f"The length of a repeat must be from 1 to {MAX_WINDOW}.")

    @property
    def gram_lengths(self) -> list[int]:
        """Anchor n-gram lengths to try, in order. The last one covers the entire window."""
        slacks = [2 * self.window // 3]
        while slacks[-1]:
            slacks.append(slacks[-1] // REFINEMENT)
        return [self.window - slack for slack in slacks]


def remove_repeats(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return packed rows with a ``cut`` struct of ``kept`` bytes and maximal removed ``spans``."""
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("data"))
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = scratch.result(
            _collect_spans_by_document(_find_repeated_spans(texts, matcher, scratch))
        )

    remove_spans_udf = F.arrow_udf(
        _remove_spans, "kept binary, spans array<struct<start: long, end: long>>"
    )
    joined = skew_join(pack(docs, *document_key()), spans, KEY, "left")
    return joined.select(
        "row",
        remove_spans_udf(text_or_empty("row.text").cast("binary"), "spans").alias(
            "cut"
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, matcher: Matcher, scratch: ScratchSpace
) -> DataFrame:
    """Return the document key and byte ``start`` and ``end`` of each repeat. Spans may overlap."""
    shared = _materialize_shared_segments(texts, matcher, scratch)
    to_match = [shared.filter("NOT crowded")]
    duplicate_span_dfs = []
    segments = shared.filter("crowded")
    for gram in [*matcher.gram_lengths[1:], None]:
        if segments.count() == 0:
            break
        distinct, duplicate_spans = _deduplicate_segments(segments, scratch)
        anchors = scratch.store(
            _find_shared_anchors(distinct, F.length("data"), matcher)
        )
        duplicate_span_dfs.append(duplicate_spans)
        to_match.append(distinct.join(anchors.filter("NOT crowded"), "anchor"))
        skewed = distinct.join(anchors.filter("crowded"), "anchor")
        if anchors.filter("crowded").count() == 0:
            break
        if gram:
            segments = scratch.store(
                skewed.mapInArrow(partial(_resegment, matcher, gram), SEGMENT_SCHEMA)
            )
        else:
            # An anchor's segments now all contain the same window, so any salt bucket finds it.
            to_match.append(_salt_anchors(skewed, matcher))
    return reduce(
        DataFrame.union, duplicate_span_dfs, scratch.store(_matched(to_match, matcher))
    )


def _materialize_shared_segments(
    texts: DataFrame, matcher: Matcher, scratch: ScratchSpace
) -> DataFrame:
    """Materialize segment bytes only for anchors that occur more than once."""
    schema = f"{KEY_SCHEMA}, start long, end long, anchor long, n_seeds long"
    locations = scratch.store(
        texts.mapInArrow(partial(_locate_segments, matcher), schema)
    )
    anchors = scratch.store(
        _find_shared_anchors(locations, F.col("end") - F.col("start"), matcher)
    )
    shared_locations = locations.join(anchors, "anchor").select(
        *locations.columns, "crowded"
    )
    spans_by_doc = scratch.store(_collect_spans_by_document(shared_locations))
    scratch.discard(locations, anchors)
    texts_with_spans = texts.join(spans_by_doc, list(KEY))
    segments = scratch.store(
        texts_with_spans.mapInArrow(
            _extract_segments, f"{SEGMENT_SCHEMA}, crowded boolean"
        )
    )
    scratch.discard(spans_by_doc)
    return segments


def _find_shared_anchors(
    segments: DataFrame, n_bytes: Column, matcher: Matcher
) -> DataFrame:
    """Return anchors with multiple seeds, flagging those too large for one task as ``crowded``."""
    is_skewed = (F.sum(n_bytes) > matcher.max_anchor_bytes).alias("crowded")
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("n_seeds").alias("n"), is_skewed
    )
    return anchor_stats.filter("n > 1").drop("n")


def _deduplicate_segments(
    segments: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the segments deduplicated by content, and the spans of all duplicated segments."""
    segments = segments.withColumn("digest", F.unhex(F.sha2("data", 256)))
    representative = F.min_by(
        F.struct(*SEGMENT_COLUMNS, "n_seeds"), F.struct(*LOCATION_COLUMNS)
    ).alias("example")
    digest_counts = segments.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    distinct = scratch.store(digest_counts.select("digest", "copies", "example.*"))
    end = F.col("offset") + F.length("data")
    spans = segments.select(
        "digest", *KEY, F.col("offset").alias("start"), end.alias("end")
    )
    duplicate_digests = distinct.filter("copies > 1").select("digest")
    return distinct, spans.join(duplicate_digests, "digest").drop("digest")


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect spans into one array per document, whose size is bounded by the text length."""
    span = F.struct(*(name for name in spans.columns if name not in KEY))
    return spans.groupBy(*KEY).agg(F.collect_set(span).alias("spans"))


def _salt_anchors(segments: DataFrame, matcher: Matcher) -> DataFrame:
    """Salt each anchor into bounded buckets, replicating one reference segment to every bucket."""
    reference = F.min_by(
        F.struct(*LOCATION_COLUMNS, "data"), F.struct(*LOCATION_COLUMNS)
    ).alias("witness")
    n_buckets = F.ceil(F.sum(F.length("data")) / matcher.max_anchor_bytes).alias(
        "n_shares"
    )
    anchors = segments.groupBy("anchor").agg(reference, n_buckets)
    segment = F.struct(*LOCATION_COLUMNS, "data")
    other_segments = skew_join(segments, anchors, "anchor").filter(
        segment != F.col("witness")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)).alias("share")
    salted = anchors.select("witness.*", "anchor", all_salts).union(
        other_segments.select(
            *LOCATION_COLUMNS,
            "data",
            "anchor",
            F.pmod(F.xxhash64(*LOCATION_COLUMNS), "n_shares"),
        )
    )
    return salted.withColumn("anchor", F.xxhash64("anchor", "share"))


def _matched(parts: list[DataFrame], matcher: Matcher) -> DataFrame:
    segments = reduce(
        DataFrame.union, [part.select(*SEGMENT_COLUMNS) for part in parts]
    )
    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    schema = f"{KEY_SCHEMA}, start long, end long"
    return by_anchor.mapInArrow(partial(_match_segments, matcher), schema)


def _segment_texts(matcher: Matcher, gram: int, texts: pa.Array) -> Segments:
    """Split texts into segments, with spans relative to the start of each text."""
    data, bounds = byte_buffer(texts)
    segments = matcher.cut(data, bounds, matcher.window, gram)
    text_starts = bounds[segments.text]
    return segments._replace(
        start=segments.start - text_starts, end=segments.end - text_starts
    )


def _locate_segments(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor, text_idx, start, end, n_seeds = _segment_texts(
            matcher, matcher.gram_lengths[0], batch["data"]
        )
        yield _build_keyed_batch(
            batch, text_idx, start=start, end=end, anchor=anchor, n_seeds=n_seeds
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_idx = batch["spans"].value_parent_indices().to_numpy()
        start, end, anchor, n_seeds, is_skewed = batch["spans"].flatten().flatten()
        data = _slice_texts(batch["data"], text_idx, start.to_numpy(), end.to_numpy())
        segments = _build_keyed_batch(
            batch, text_idx, offset=start, data=data, anchor=anchor, n_seeds=n_seeds
        )
        yield segments.append_column("crowded", is_skewed)


def _resegment(
    matcher: Matcher, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor, text_idx, start, end, n_seeds = _segment_texts(
            matcher, gram, batch["data"]
        )
        offset = batch["offset"].to_numpy()[text_idx] + start
        data = _slice_texts(batch["data"], text_idx, start, end)
        yield _build_keyed_batch(
            batch, text_idx, offset=offset, data=data, anchor=anchor, n_seeds=n_seeds
        )


def _slice_texts(
    texts: pa.Array, text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    values = texts.to_pylist()
    spans = zip(text.tolist(), start.tolist(), end.tolist())
    return pa.array(
        [values[text_idx][low:high] for text_idx, low, high in spans], texts.type
    )


def _match_segments(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match the distinct segments of complete anchor groups and emit spans for every occurrence."""
    gram = matcher.gram_lengths[0]
    for batch in rebatch_by_key(batches, "anchor"):
        encoded = batch["data"].dictionary_encode()
        segment_idx = encoded.indices.to_numpy()
        _, first_row, copies = np.unique(
            segment_idx, return_index=True, return_counts=True
        )
        data, bounds = byte_buffer(encoded.dictionary)
        anchors = batch["anchor"].to_numpy()[first_row]
        matches = matcher.match(data, bounds, anchors, copies, matcher.window, gram)
        starts, ends, span_bounds = _merge_spans_by_text(*matches, bounds)

        n_spans = np.diff(span_bounds)[segment_idx]
        span_idx = concat_ranges(span_bounds[segment_idx], n_spans)
        row_idx = np.repeat(np.arange(len(batch)), n_spans)
        offset = batch["offset"].to_numpy()[row_idx]
        yield _build_keyed_batch(
            batch, row_idx, start=offset + starts[span_idx], end=offset + ends[span_idx]
        )


def _remove_spans(texts: pa.Array, lists: pa.Array) -> pa.Array:
    _, bounds = byte_buffer(texts)
    text_starts = bounds[lists.value_parent_indices().to_numpy()]
    starts, ends = (
        column.to_numpy() + text_starts for column in lists.flatten().flatten()
    )
    starts, ends, span_bounds = _merge_spans_by_text(starts, ends, bounds)
    cleaned = texts.to_pylist()
    for text_idx in np.flatnonzero(np.diff(span_bounds)):
        span_slice = slice(span_bounds[text_idx], span_bounds[text_idx + 1])
        gaps = zip([0, *ends[span_slice]], [*starts[span_slice], None])
        cleaned[text_idx] = b"".join(
            [cleaned[text_idx][low:high] for low, high in gaps]
        )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = [
        pa.array(cleaned, texts.type),
        pa.ListArray.from_arrays(span_bounds, spans),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "spans"])


def _merge_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans per text and return text-relative starts and ends, plus per-text span bounds."""
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    # Pad each text by one position so that spans do not merge across text boundaries.
    padded_bounds = bounds + np.arange(len(bounds))
    starts, ends = merge_spans(starts + text_idx, ends + text_idx)
    span_bounds = np.searchsorted(starts, padded_bounds)
    text_starts = np.repeat(padded_bounds[:-1], np.diff(span_bounds))
    return starts - text_starts, ends - text_starts, span_bounds


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **extra_columns: object
) -> pa.RecordBatch:
    """Build a batch from the document keys of the selected rows and the extra columns."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in KEY} | extra_columns
    )
