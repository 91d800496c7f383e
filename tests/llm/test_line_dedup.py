"""Tests that line deduplication removes only blocks aligned with an earlier document."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gearpulse.llm import jobs
from gearpulse.llm.line_dedup import ALIGNMENT_BATCH_LINES, remove_aligned_lines
from gearpulse.llm.patience import IndexedLines, find_common_blocks
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    make_random_text,
    run_query,
    with_conflicting_columns,
)

A, B, C, D, FOOTER = (make_random_text(seed, 15) for seed in range(5))
SEQUENCES = st.lists(st.integers(0, 9), max_size=25)


def join_lines(*lines):
    return "\n".join(lines)


def get_line_windows(lines):
    """Yield growing windows from each line, up to the first with at least 50 characters."""
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            yield lines[start:end]
            if len("".join(lines[start:end])) >= 50:
                break


def dedup_lines_locally(rows):
    """Deduplicate lines without Spark, using the default settings.

    Yields each document's ID, remaining text, line count, removed count and removed line indices.
    """
    texts = dict(rows)
    lines_by_doc = {
        n: tuple(line.strip() for line in text.split("\n")) for n, text in sorted(rows)
    }
    postings = defaultdict(list)
    for doc_id, lines in lines_by_doc.items():
        for key in {*lines, *get_line_windows(lines), lines} - {""}:
            postings[key].append(doc_id)
    for doc_id, lines in lines_by_doc.items():
        candidates = {postings[line][0] for line in lines if line}
        candidates |= {
            postings[window][0]
            for window in get_line_windows(lines)
            if window[0] and len("".join(window)) >= 50
        }
        removed = {
            i
            for candidate in (candidates | {postings[lines][0]}) - {doc_id}
            for _, start, size in find_common_blocks(lines_by_doc[candidate], lines)
            if size == len(lines) or len("".join(lines[start : start + size])) >= 50
            for i in range(start, start + size)
        }
        remaining_lines = (
            line for i, line in enumerate(texts[doc_id].split("\n")) if i not in removed
        )
        yield doc_id, join_lines(*remaining_lines), len(lines), len(removed), sorted(
            removed
        )


def find_removed_lines_pairwise(rows):
    """Yield each document's ID and removed line indices by aligning it with every earlier one."""
    indexed_docs = [(n, IndexedLines(text.split("\n"))) for n, text in sorted(rows)]
    for position, (doc_id, lines) in enumerate(indexed_docs):
        blocks = {
            block[1:]
            for _, old in indexed_docs[:position]
            for block in find_common_blocks(old, lines)
        }
        removed = {
            i
            for start, size in blocks
            if size == len(lines) or len("".join(lines[start : start + size])) >= 50
            for i in range(start, start + size)
        }
        yield doc_id, sorted(removed)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_blocks_are_equal_ordered_and_maximal(old, new):
    old_end = new_end = 0
    for old_start, new_start, size in find_common_blocks(old, new):
        assert old[old_start : old_start + size] == new[new_start : new_start + size]
        assert old_start >= old_end and new_start >= new_end
        assert (
            old_start == old_end
            or new_start == new_end
            or old[old_start - 1] != new[new_start - 1]
        )
        old_end = old_start + size
        new_end = new_start + size
    assert find_common_blocks(old, old) == [(0, 0, len(old))] * bool(old)


def test_unique_lines_align_on_longest_common_subsequence():
    new = random.Random(0).sample(range(200), 200)
    lcs_lengths = []
    for position, line in enumerate(new):
        lcs_lengths.append(
            1
            + max((lcs_lengths[i] for i in range(position) if new[i] < line), default=0)
        )
    assert sum(size for *_, size in find_common_blocks(range(200), new)) == max(
        lcs_lengths
    )


def test_removes_only_previously_seen_blocks_from_edge_case_documents(spark):
    many_lines = [f"line number {n}" for n in range(30_000)]
    cases = [
        (1, join_lines(A, "", B, "short", C), join_lines(A, "", B, "short", C)),
        (2, join_lines("own", f" {A}\r", "", B, "é"), join_lines("own", "é")),
        (3, join_lines("short", "mine"), join_lines("short", "mine")),
        (4, join_lines("short", "mine"), ""),
        (5, join_lines(C, A, "", B), C),
        (6, D, D),
        (6, D, D),
        (6, join_lines(B, "other"), "other"),
        (None, join_lines(D, "last"), "last"),
        (7, None, None),
        (8, "", ""),
        (9, "\n\n", "\n\n"),
        (10, "\n\n", "\n\n"),
        (11, join_lines(*many_lines), join_lines(*many_lines)),
        (12, join_lines(*many_lines[:999], "added", *many_lines[999:]), "added"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    result = remove_aligned_lines(docs)
    assert_same_rows(
        result.select("doc_id", "text").collect(), [case[::2] for case in cases]
    )
    assert_columns_preserved(result, "n_removed")
    assert remove_aligned_lines(docs.limit(0)).collect() == []


def test_deduplicates_common_footer_and_large_near_duplicate_group(spark):
    footer_rows = [
        (n, join_lines(make_random_text(n + 10, 40), FOOTER)) for n in range(20)
    ]
    near_duplicates = [(n, join_lines(A, B, f"copy {n}", C)) for n in range(20, 40)]
    result = remove_aligned_lines(
        create_documents_df(spark, footer_rows + near_duplicates)
    )
    expected = [
        footer_rows[0],
        *((n, make_random_text(n + 10, 40)) for n in range(1, 20)),
    ]
    expected += [near_duplicates[0], *((n, f"copy {n}") for n in range(21, 40))]
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_keeps_only_first_occurrence_of_widely_shared_passage(spark):
    rows = [
        (
            n,
            join_lines(
                make_random_text(n + 10, 90), A, B, C, D, make_random_text(n + 5000, 90)
            ),
        )
        for n in range(2000)
    ]
    result = remove_aligned_lines(create_documents_df(spark, rows))
    actual = sorted(result.select("doc_id", "removed_lines").collect())
    assert actual == [(0, []), *((n, [1, 2, 3, 4]) for n in range(1, 2000))]
    assert actual[:300] == list(find_removed_lines_pairwise(rows[:300]))


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    items = [f"item {n} of the list" for n in range(6)]
    block = join_lines(*items[:2], *[""] * 60, *items[2:])
    texts = [
        *items,
        join_lines("before", block, "after"),
        join_lines("own", block),
        join_lines(*items[3:5]),
    ]
    rows = list(
        enumerate([*texts, join_lines("", items[2]), join_lines(items[4], items[3])])
    )
    result = remove_aligned_lines(create_documents_df(spark, rows))
    actual = sorted(result.select("doc_id", "removed_lines", "text").collect())
    assert [row.text for row in actual[7:10]] == ["own", "", ""]
    assert [row[:2] for row in actual] == list(find_removed_lines_pairwise(rows))


@pytest.mark.parametrize("comes_first", [True, False])
def test_aligns_long_document_with_thousands_of_candidates(spark, comes_first):
    parts = [
        join_lines(*(f"line {i} of part {n}" for i in range(8))) for n in range(10_000)
    ]
    rows = [*enumerate(parts, 1), (0 if comes_first else 10**6, join_lines(*parts))]
    result = remove_aligned_lines(create_documents_df(spark, rows))
    expected = [
        (n, text if (n in (0, 10**6)) == comes_first else "") for n, text in rows
    ]
    assert sorted(result.select("doc_id", "text").collect()) == sorted(expected)


def test_aligns_candidates_of_heavily_duplicated_document_in_batches(spark):
    rows = [(n, join_lines(A, B, f"copy {n}", C)) for n in range(ALIGNMENT_BATCH_LINES)]
    result = remove_aligned_lines(create_documents_df(spark, rows))
    expected = [rows[0], *((n, f"copy {n}") for n, _ in rows[1:])]
    assert sorted(result.select("doc_id", "text").collect()) == expected


def test_job_matches_local_reference(spark, data_dir):
    expected = list(
        dedup_lines_locally(run_query(data_dir, "SELECT doc_id, text FROM documents"))
    )
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.line_dedup(spark, data_dir).collect(), expected)
