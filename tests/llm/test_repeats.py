"""Tests that suffix-array and substring deduplication match a brute-force reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gearpulse.llm import jobs, jobs_sql, repeats
from gearpulse.llm.arrays import lengths_to_offsets
from gearpulse.llm.substring_dedup import extend_seeds, remove_repeated_words
from gearpulse.llm.suffix_array import build_lcp_array, occurs_in, build_suffix_array
from gearpulse.llm.suffix_dedup import remove_repeated_bytes
from gearpulse.llm.winnowing import find_pieces, find_seeds
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_matches_query,
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    make_random_text,
    run_query,
    remove_repeated_windows,
    with_conflicting_columns,
    split_words,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)


def compute_expected_byte_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(keep_mask),
            keep_mask.count(0),
            len(re.findall(b"\0+", keep_mask)),
            bytes(kept_bytes),
        )
        for (doc_id, _), (kept_bytes, keep_mask) in zip(
            rows, remove_repeated_windows(texts, window)
        )
    ]


def assert_bytes_removed(result, rows, window):
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in result.collect()
    ]
    assert_same_rows(actual, compute_expected_byte_dedup(rows, window))


def assert_words_removed(result, rows, window):
    deduplicated = remove_repeated_windows(
        [tuple(split_words(text)) for _, text in rows], window
    )
    expected = [
        (row[0], len(keep_mask), keep_mask.count(0), words)
        for row, (words, keep_mask) in zip(rows, deduplicated)
    ]
    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text))
        for r in result.collect()
    ]
    assert_same_rows(actual, expected)


def make_skewed_documents():
    """Build rows sharing a passage in varied contexts and spacing, plus exact and near duplicates."""
    passage = make_random_text(1, 30)
    base = make_random_text(2, 80)
    rng = random.Random(0)
    texts = [
        f"{make_random_text(n, 8, 3)} {passage} {make_random_text(-n - 99, 8, 3)}"
        for n in range(60)
    ]
    texts += [re.sub(" ", lambda _: rng.choice(" \n\t"), passage) for _ in range(40)]
    return list(
        enumerate(
            texts + [base] * 40 + [apply_random_edits(base, n, 3) for n in range(20)]
        )
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_ALPHABET_BYTES.filter(len), st.integers(1, 30))
def test_suffix_array_lcp_and_search_match_brute_force(raw, depth):
    text = np.frombuffer(raw, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    assert suffix_array.tolist() == sorted(
        range(len(raw)), key=lambda i: raw[i : i + depth]
    )
    prefixes = [raw[i : i + depth] for i in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp

    window_starts = suffix_array[suffix_array + depth <= len(raw)]
    indexed = window_starts[window_starts % 2 == 0]
    probes = window_starts[window_starts % 2 == 1]
    indexed_windows = {raw[i : i + depth] for i in indexed}
    expected = [raw[i : i + depth] in indexed_windows for i in probes]
    assert occurs_in(text, indexed, probes, depth).tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=6),
    st.integers(1, 4),
    st.integers(0, 8),
)
def test_extended_seeds_cover_exactly_the_repeated_windows(
    texts, ngram_size, extra_length
):
    ids = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(t) for t in texts])
    window = ngram_size + extra_length
    keep_mask = np.ones(len(ids), np.uint8)
    for starts, ends in extend_seeds(
        ids, find_seeds(ids, offsets, window, ngram_size), window
    ):
        for start, end in zip(starts, ends):
            keep_mask[start:end] = 0
    assert keep_mask.tobytes() == b"".join(
        mask for _, mask in remove_repeated_windows(texts, window)
    )


def test_each_window_is_in_one_piece_with_content_defined_anchor():
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"ab", k=n)) for n in (40_000, 0, 11, 12, 50_000)] + [
        b"a" * 900
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    pieces = find_pieces(np.frombuffer(data, np.uint8), offsets, 12, 4)
    anchor_by_window, window_starts = {}, []
    for anchor, start, end in zip(pieces.anchor, pieces.start, pieces.end):
        for i in range(start, end - 11):
            assert anchor_by_window.setdefault(data[i : i + 12], anchor) == anchor
            window_starts.append(i)
    assert window_starts == [
        i for low, high in zip(offsets, offsets[1:]) for i in range(low, high - 11)
    ]
    assert (pieces.end - pieces.start).max() <= 10 * 12


def test_removes_repeated_bytes_from_edge_case_documents(spark):
    rows = make_edge_case_documents()
    result = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_bytes_removed(result, rows, 400)
    assert_columns_preserved(result, "n_removed")


def test_removes_repeated_words_from_edge_case_documents(spark):
    rows = make_edge_case_documents()
    result = remove_repeated_words(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_words_removed(result, rows, 35)
    assert_columns_preserved(result, "n_removed")


@pytest.mark.parametrize("limits", [{"shard_bytes": 100}, {"max_anchor_bytes": 300}])
def test_finds_repeats_across_shards_and_with_skewed_anchors(spark, limits):
    rows = make_skewed_documents()
    assert_bytes_removed(
        remove_repeated_bytes(create_documents_df(spark, rows), 40, **limits), rows, 40
    )


def test_splits_skewed_anchors_without_missing_repeated_words(spark, monkeypatch):
    rows = make_skewed_documents()
    bytes_per_anchor = Counter()
    original_matched = repeats._matched

    def matched_spy(parts, matcher):
        for piece in (piece for part in parts for piece in part.collect()):
            bytes_per_anchor[piece.anchor] += len(piece.data)
        return original_matched(parts, matcher)

    monkeypatch.setattr(repeats, "_matched", matched_spy)
    result = remove_repeated_words(
        create_documents_df(spark, rows), 12, max_anchor_bytes=300
    )
    assert_words_removed(result, rows, 12)
    assert max(bytes_per_anchor.values()) <= 4 * 300


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_suffix_array_job_matches_brute_force(spark, small_dir):
    deduplicated = compute_expected_byte_dedup(
        run_query(small_dir, "SELECT doc_id, text FROM documents"), 400
    )
    expected = [
        (*row[:-1], hashlib.sha256(row[-1]).hexdigest()) for row in deduplicated
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.suffix_array_dedup(spark, small_dir).collect(), expected)


def test_substring_job_matches_reference_sql(spark, data_dir):
    result = jobs.substring_dedup(spark, data_dir)
    assert_matches_query(result, data_dir, jobs_sql.WORDS_WITHOUT_REPEATS)
