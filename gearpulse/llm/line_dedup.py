"""Deduplicate blocks of lines across documents using pairwise alignment.

For each line, and the shortest removable block starting at it, a document is paired with the
earliest document containing that passage. Its candidate count therefore scales with its line count
rather than its number of duplicates. Pairs are aligned with patience diff on line hashes, so the
text is only needed again to remove matched lines. The shorter document of each pair is shuffled to
the longer one, and the cost of a pair depends only on the shorter document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gearpulse.llm.arrays import lengths_to_offsets
from gearpulse.llm.columns import KEY, document_key, pack, text_or_empty, unpack
from gearpulse.llm.execution import (
    ScratchSpace,
    set_default_arrow_batch_size,
    skew_join,
)
from gearpulse.llm.patience import IndexedLines, find_common_blocks

MIN_BLOCK_CHARS = 50
LINE_PADDING = " \t\r\x0b\x0c"

# Target lines per batch of a document's candidates; its own line count is used if that is larger.
ALIGNMENT_BATCH_LINES = 4096

ALIGNED_LINES_SCHEMA = pa.schema(
    {"id": pa.int64(), "variant": pa.int32(), "lines": pa.list_(pa.int64())}
)


class _LineSignature(NamedTuple):
    """A document's line hashes and lengths within a task. Sorts by key, earliest first."""

    key: tuple[int, int]
    hashes: IndexedLines
    lengths: list[int]

    @classmethod
    def of(cls, signature: pa.StructScalar) -> _LineSignature:
        hashes, lengths = (
            signature[name].values.to_numpy() for name in ("hashes", "lengths")
        )
        key = tuple(signature[name].as_py() for name in KEY)
        return cls(key, IndexedLines(hashes.tolist()), lengths.tolist())


def remove_aligned_lines(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove blocks of lines that align with an earlier, overlapping document.

    Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. An aligned block
    is removed if it has at least ``min_block_chars`` characters or spans the whole document. Each
    non-blank line and minimal removable block pairs a document with the earliest one containing it,
    regardless of document frequency. A block that has moved across a longer one does not align and
    is kept. A line is never removed from the earliest document containing it.

    Returns every row with the deduplicated ``text``, ``n_lines``, ``n_removed`` and zero-based
    ``removed_lines``. Null or empty text has no lines and is unchanged. Documents are ordered by
    ascending ``doc_id``, nulls last, with ties broken by text hash. Rows with the same id and text
    are treated as one document and get the same result. Texts may have any length. Empty input
    returns an empty result.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.store(_build_line_signatures(docs))
        postings = scratch.store(_build_postings(signatures, min_block_chars, scratch))
        pairs = _find_candidate_pairs(postings, scratch)
        batches = _build_alignment_batches(signatures, pairs, scratch)
        aligned = batches.mapInArrow(
            partial(_align_batches, min_block_chars),
            from_arrow_schema(ALIGNED_LINES_SCHEMA),
        )
        removed = scratch.result(
            aligned.select(*KEY, F.explode("lines").alias("line"))
            .groupBy(*KEY)
            .agg(F.sort_array(F.collect_set("line")).alias("removed"))
        )

    joined = skew_join(pack(docs, *document_key()), removed, KEY, "left")
    text = F.col("row.text")
    removed_lines = F.coalesce("removed", F.array())
    affected_text = F.when(F.isnotnull("removed"), text.cast("binary"))
    deduped_text = F.arrow_udf(_remove_lines, "binary")(affected_text, "removed").cast(
        "string"
    )
    return unpack(
        joined,
        text=F.coalesce(deduped_text, text),
        n_lines=F.when(text != "", F.size(_split_lines(text)))
        .otherwise(0)
        .cast("long"),
        n_removed=F.size(removed_lines).cast("long"),
        removed_lines=removed_lines,
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _build_line_signatures(docs: DataFrame) -> DataFrame:
    """Compute the hash and length of every line in each non-blank document."""
    lines = F.transform(
        _split_lines(text_or_empty()), lambda line: F.btrim(line, F.lit(LINE_PADDING))
    )
    return (
        docs.select(*document_key(), lines.alias("lines"))
        .select(
            *KEY,
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", F.length).alias("lengths"),
        )
        .dropDuplicates(list(KEY))
        .withColumn(
            "n_chars",
            F.aggregate("lengths", F.lit(0), lambda acc, length: acc + length),
        )
        .where("n_chars > 0")
    )


def _build_postings(
    signatures: DataFrame, min_block_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """Build an inverted index with one row per document and ``passage`` hash.

    Passages are single lines, minimal runs of lines reaching ``min_block_chars``, and the whole
    document, so a block matches its source even if each of its lines first appeared elsewhere.
    """
    run_sizes_udf = F.arrow_udf(
        lambda lengths: _run_sizes(lengths, min_block_chars), "array<int>"
    )
    line_hashes = F.filter("hashes", lambda _, i: F.col("lengths")[i] > 0)
    run_hashes = F.transform(
        "sizes", lambda size, i: F.when(size > 1, _run_hash(i, size))
    )
    passages = F.concat(
        line_hashes, F.array_compact(run_hashes), F.array(F.xxhash64("hashes"))
    )
    postings = _explode_passages(
        signatures.withColumn("sizes", run_sizes_udf("lengths")), passages
    )
    return postings.union(
        _build_short_doc_postings(signatures, min_block_chars, scratch)
    )


def _build_short_doc_postings(
    signatures: DataFrame, min_block_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """Index runs of lines that could match an entire document shorter than ``min_block_chars``.

    A candidate run has that document's line count and contains its longest line at the same offset.
    """
    anchor_offset = (F.array_position("lengths", F.array_max("lengths")) - 1).cast(
        "int"
    )
    anchors = scratch.store(
        signatures.where((F.col("n_chars") < min_block_chars) & (F.size("hashes") > 1))
        .select(F.col("hashes")[anchor_offset], anchor_offset, F.size("hashes"))
        .toDF("line", "lead", "size")
        .distinct()
    )
    candidate_runs = (
        signatures.select(*KEY, F.posexplode("hashes").alias("at", "line"))
        .join(anchors, "line")
        .withColumn("start", F.col("at") - F.col("lead"))
        .where("start >= 0")
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    )
    run_hashes = F.transform("runs", lambda run: _run_hash(run["start"], run["size"]))
    return _explode_passages(signatures.join(candidate_runs, list(KEY)), run_hashes)


def _explode_passages(signatures: DataFrame, passages: Column) -> DataFrame:
    passage = F.explode(F.array_distinct(passages)).alias("passage")
    return signatures.withColumn("n_lines", F.size("hashes")).select(
        *KEY, "n_lines", passage
    )


def _run_hash(start: Column, size: Column) -> Column:
    return F.xxhash64(F.slice("hashes", start + 1, size))


def _run_sizes(lengths: pa.Array, min_block_chars: int) -> pa.Array:
    """Count the lines needed from each line to reach ``min_block_chars``; 0 if blank or too few."""
    n_lines = lengths.value_lengths().to_numpy()
    line_lengths = lengths.flatten().to_numpy()
    doc_offsets = lengths_to_offsets(n_lines)
    char_offsets = lengths_to_offsets(line_lengths)
    ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_block_chars)
    is_valid = (line_lengths > 0) & (ends <= np.repeat(doc_offsets[1:], n_lines))
    sizes = np.where(is_valid, ends - np.arange(len(line_lengths)), 0)
    return pa.ListArray.from_arrays(doc_offsets, sizes.astype(np.int32))


def _find_candidate_pairs(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each document with the earliest document containing each of its passages.

    ``host`` is the longer document of a pair and ``guest`` is the shorter.
    """
    doc = F.struct(*KEY, "n_lines")
    shared_passages = scratch.store(
        postings.groupBy("passage")
        .agg(F.count("*").alias("holders"), F.min(doc).alias("first"))
        .where("holders > 1")
    )
    first_doc = F.col("first")
    is_longer = F.col("n_lines") > F.col("first.n_lines")
    return scratch.store(
        postings.join(shared_passages, "passage")
        .where(first_doc != doc)
        .select(*KEY, "n_lines", "first")
        .distinct()
        .select(
            F.when(is_longer, doc).otherwise(first_doc).alias("host"),
            F.when(is_longer, first_doc).otherwise(doc).alias("guest"),
        )
    )


def _build_alignment_batches(
    signatures: DataFrame, pairs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join each ``host`` signature (``outline``) to bounded batches of candidates (``guests``)."""
    lines_per_batch = F.greatest("host.n_lines", F.lit(ALIGNMENT_BATCH_LINES))
    n_batches = F.ceil(F.sum("guest.n_lines") / lines_per_batch).alias("n_shifts")
    skewed_docs = scratch.store(
        pairs.groupBy("host").agg(n_batches).where("n_shifts > 1")
    )
    packed = signatures.select(
        *KEY, F.struct(*KEY, "hashes", "lengths").alias("outline")
    )
    return (
        pairs.join(skewed_docs, "host", "left")
        .select(
            "host", F.pmod(F.xxhash64("guest"), "n_shifts").alias("shift"), "guest.*"
        )
        .join(packed, list(KEY))
        .groupBy("host", "shift")
        .agg(F.collect_list("outline").alias("guests"))
        .select("host.*", "guests")
        .join(packed, list(KEY))
        .select("outline", "guests")
    )


def _align_batches(
    min_block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removals = []
        for signature, candidates in zip(batch["outline"], batch["guests"]):
            doc = _LineSignature.of(signature)
            for candidate in candidates.values:
                earlier, later = sorted([doc, _LineSignature.of(candidate)])
                lines = _find_aligned_lines(earlier, later, min_block_chars)
                removals.append(dict(zip(KEY, later.key), lines=lines))
        yield pa.RecordBatch.from_pylist(removals, ALIGNED_LINES_SCHEMA)


def _find_aligned_lines(
    earlier: _LineSignature, later: _LineSignature, min_block_chars: int
) -> list[int]:
    return [
        i
        for _, start, size in find_common_blocks(earlier.hashes, later.hashes)
        if size == len(later.hashes)
        or sum(later.lengths[start : start + size]) >= min_block_chars
        for i in range(start, start + size)
    ]


def _remove_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def drop_lines(text: bytes, indices: set[int]) -> bytes:
        return b"\n".join(
            line for i, line in enumerate(text.split(b"\n")) if i not in indices
        )

    rows = zip(texts.to_pylist(), removed.to_pylist())
    return pa.array(
        [text and drop_lines(text, set(indices)) for text, indices in rows], texts.type
    )
