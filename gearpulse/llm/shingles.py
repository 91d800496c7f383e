"""Build shingle sets and prune them for a similarity join without losing any matches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.llm.arrays import byte_buffer, list_array, sorted_distinct
from gearpulse.llm.columns import KEY, KEY_SCHEMA, document_key, text_or_empty
from gearpulse.llm.execution import ScratchSpace
from gearpulse.llm.hashing import find_words, hash_ngrams, hash_words

# Prefilter sampling rate, as a multiple of the fraction of a set's shingles that a match may lack.
PREFILTER_MARGIN = Fraction(3, 2)


def build_candidate_sets(
    docs: DataFrame, words: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Materialize each row's key and ``n_shingles``, plus ``digest`` and ``tokens`` for candidates.

    A set cannot match another if more than ``1 - threshold`` of its shingles are unique to its row.
    Counting a single hash range across the corpus is enough to rule out most rows. All other rows
    keep their full set, so there are no false negatives.
    """
    data = text_or_empty().cast("binary").alias("data")
    texts = docs.select(F.col("doc_id").cast("long"), *document_key(), data)
    last_hash = int(min(1, PREFILTER_MARGIN * (1 - threshold)) * (2**64 - 1)) - 2**63
    singleton_counts = scratch.store(
        texts.drop("doc_id")
        .mapInArrow(
            partial(_sample_shingles_by_hash, words, last_hash),
            f"{KEY_SCHEMA}, tokens array<long>",
        )
        .select(*KEY, F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), *(F.max(name).alias(name) for name in KEY))
        .filter("holders = 1")
        .groupBy(*KEY)
        .agg(F.count("*").alias("n_private"))
    )
    texts_with_counts = texts.join(singleton_counts, list(KEY), "left").fillna(
        0, "n_private"
    )
    schema = (
        f"doc_id long, {KEY_SCHEMA}, n_shingles long, digest binary, tokens array<long>"
    )
    return scratch.store(
        texts_with_counts.mapInArrow(partial(_prefilter_sets, words, threshold), schema)
    )


def sort_tokens_by_frequency(
    sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Sort the ``tokens`` of each distinct set by ascending frequency across the sets.

    Tokens found in only one set are dropped, as are sets with too few tokens left. Matching sets
    share one of their first ``prefix_length`` tokens, which rarely include common phrases.
    """
    set_columns = ("set_id", "size", "copies")
    set_tokens = sets.select(*set_columns, F.explode("tokens").alias("token"))
    shared_tokens = scratch.store(
        set_tokens.groupBy("token").count().filter(F.col("count") > 1)
    )
    sorted_sets = (
        set_tokens.join(shared_tokens, "token")
        .repartition("set_id")
        .groupBy(*set_columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            )
        )
        .withColumn("prefix_length", F.size("tokens") - _min_overlap(threshold) + 1)
    )
    return scratch.store(sorted_sets.filter("prefix_length > 0"))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
    data, bounds = byte_buffer(texts)
    is_upper = data - np.uint8(ord("A")) < 26
    data = data | is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    word_spans = find_words(data, bounds)
    hashes = hash_words(data, word_spans)
    shingles = hash_ngrams(hashes, words).view(np.int64)
    for start, end in pairwise(word_spans.bounds.tolist()):
        if end - start >= words:
            yield sorted_distinct(shingles[start : end - words + 1])
        else:
            yield hash_ngrams(hashes[start:end], max(end - start, 1)).view(np.int64)


def _min_overlap(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"int((size * {numerator} + {denominator - 1}) div {denominator})")


def _sample_shingles_by_hash(
    words: int, last_hash: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sampled = [
            tokens[tokens <= last_hash] for tokens in shingle_sets(batch["data"], words)
        ]
        yield batch.select(KEY).append_column("tokens", list_array(sampled))


def _prefilter_sets(
    words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        sets = list(shingle_sets(batch["data"], words))
        sizes = np.array([len(tokens) for tokens in sets], np.int64)
        candidate_mask = (
            sizes - batch["n_private"].to_numpy()
        ) * denominator >= sizes * numerator
        pruned_sets = [
            tokens if is_candidate else tokens[:0]
            for tokens, is_candidate in zip(sets, candidate_mask)
        ]
        digests = [
            hashlib.sha256(tokens).digest() if len(tokens) else None
            for tokens in pruned_sets
        ]
        yield (
            batch.select(["doc_id", *KEY])
            .append_column("n_shingles", pa.array(sizes))
            .append_column("digest", pa.array(digests, batch["data"].type))
            .append_column("tokens", list_array(pruned_sets))
        )
