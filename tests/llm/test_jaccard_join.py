"""Tests that the Jaccard join finds the same links as a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from gearpulse.llm import jaccard_join, jobs, jobs_sql
from gearpulse.llm.jaccard_join import drop_near_duplicates, find_jaccard_groups
from gearpulse.llm.skip_index import SkipIndex
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_matches_query,
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    make_random_text,
    find_component_min_ids,
    with_conflicting_columns,
)


def brute_force_jaccard_join(rows):
    """Return each row's ID, shingle count, component ID and link count."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    adjacency = [
        [
            i
            for i, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= 75 * len(a | b)
        ]
        for a in shingle_sets
    ]
    ids = [doc_id for doc_id, _ in rows]
    n_links = [max(len(neighbors) - 1, 0) for neighbors in adjacency]
    return list(
        zip(
            ids, map(len, shingle_sets), find_component_min_ids(ids, adjacency), n_links
        )
    )


def make_near_duplicate_documents():
    """Build a large near-threshold group, a long chain, duplicates and a widely shared passage."""
    base = make_random_text(1, 90)
    passage = make_random_text(2, 40)
    chain = make_random_text(3, 500).split()
    texts = [apply_random_edits(base, n, n % 5) for n in range(150)]
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 400, 10)]
    texts += [f"{passage} {make_random_text(n + 10, n % 20)}" for n in range(60)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_skip_index_with_derived_overlaps_matches_brute_force(threshold, monkeypatch):
    rng = random.Random(1)
    bases = [set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(12)]
    token_sets = [
        b ^ set(rng.sample(range(60), n % 6)) or {0} for b in bases for n in range(25)
    ]
    token_arrays = [np.array(sorted(tokens)) for tokens in token_sets]
    sizes = np.array([len(tokens) for tokens in token_sets])
    index = SkipIndex(np.concatenate(token_arrays), sizes, sizes, threshold)

    derived, original_derive = [], index._derive
    monkeypatch.setattr(
        index,
        "_derive",
        lambda *args: derived.append(original_derive(*args)) or derived[-1],
    )
    for query, matches in zip(
        token_sets, index.answer_all(zip(token_arrays, sizes.tolist()))
    ):
        expected = [
            n
            for n, b in enumerate(token_sets)
            if len(query & b) >= threshold * len(query | b)
        ]
        assert matches.tolist() == expected
    assert sum(overlaps is not None for overlaps in derived) > 50


def test_groups_edge_case_documents(spark):
    rows = make_edge_case_documents()
    result = find_jaccard_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(result.collect(), brute_force_jaccard_join(rows))


@pytest.mark.parametrize("count_links", [True, False])
def test_groups_spanning_many_blocks_match_brute_force(spark, count_links):
    rows = make_near_duplicate_documents()
    result = find_jaccard_groups(
        create_documents_df(spark, rows), count_links=count_links, block_tokens=150
    )
    assert_same_rows(
        result.collect(),
        [row[: 3 + count_links] for row in brute_force_jaccard_join(rows)],
    )


def test_skewed_groups_need_few_probes_per_set(spark, monkeypatch):
    base = make_random_text(1, 100)
    template = make_random_text(2, 84)
    near_duplicates = [f"{base} copy{n}" for n in range(200)]
    below_threshold = [
        f"{template} {make_random_text(n + 10, 20, 10**9)}" for n in range(200)
    ]
    probe_counts = []
    original_answers = jaccard_join._BlockJoin._answers

    def answers_spy(join, probes):
        probe_counts.append(probes.distinct().count())
        return original_answers(join, probes)

    monkeypatch.setattr(jaccard_join._BlockJoin, "_answers", answers_spy)
    docs = create_documents_df(
        spark, list(enumerate(near_duplicates + below_threshold))
    )
    groups = (
        find_jaccard_groups(docs, count_links=False, block_tokens=500)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [0] * 200 + list(range(200, 400))
    assert sum(probe_counts) <= 2 * 400


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_random_text(1, 100)
    other_text = make_random_text(2, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (None, text),
        *[(5, other_text)] * 2,
        (6, ""),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 5, 6, 7]
    )
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    result = jobs.near_copy_groups(spark, data_dir)
    assert_matches_query(result, data_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_job_counts_links_per_document(spark, tmp_path):
    words = [f"word{n}" for n in range(120)]
    rows = [(n, " ".join(words[10 * n : 10 * n + 100])) for n in range(3)] + [
        (3, "alone")
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = jobs.near_copy_groups(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert_same_rows(result.collect(), [(0, 0, 1), (1, 0, 2), (2, 0, 1), (3, 3, 0)])
