"""Tests that exact deduplication gives the same groups for broadcast and shuffled digests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from gearpulse.llm import jobs, jobs_sql
from gearpulse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_heavy_hitter_groups,
    misra_gries,
)
from gearpulse.workspace import materialize
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_matches_query,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

ROWS = [
    *make_edge_case_documents(),
    *((n, "hot" + " \t\n"[n % 3] + "text") for n in range(100, 130)),
    *[(100, "hot text")] * 3,
    (None, "hot  text"),
    (200, " hot text"),
]


def compute_expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized_text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(normalized_text.encode()).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [3, 1000])
def test_keeps_one_row_per_distinct_text(spark, counters):
    docs = with_conflicting_columns(create_documents_df(spark, ROWS))
    expected = list(compute_expected_groups(ROWS))
    assert_same_rows(find_exact_duplicate_groups(docs, counters).collect(), expected)
    deduplicated = drop_exact_duplicates(docs, counters)
    assert_same_rows(
        deduplicated.select("doc_id").collect(), [row[:1] for row in expected if row[3]]
    )
    assert deduplicated.columns == docs.columns
    assert_columns_preserved(deduplicated)


def test_summary_is_bounded_and_contains_all_heavy_hitters(spark):
    rng = random.Random(0)
    values = [int(rng.paretovariate(0.5)) for _ in range(5000)]
    rows = [(i, value, i) for i, value in enumerate(values)]
    digests = create_documents_df(spark, rows, "doc_id long, digest long, row_no long")
    summary = dict(misra_gries(digests, 9).collect())
    counts = Counter(values)
    assert len(summary) <= 9
    assert all(0 <= n - summary.get(value, 0) <= 500 for value, n in counts.items())
    heavy_hitters = find_heavy_hitter_groups(digests, 5000, 9).select(
        "digest", "winner.doc_id", "group_size"
    )
    expected = [
        (value, values.index(value), n) for value, n in counts.items() if n > 500
    ]
    assert_same_rows(heavy_hitters.collect(), expected)


@pytest.mark.parametrize("counters", [1, 9, 200])
def test_counts_remain_lower_bounds_after_repeated_evictions(spark, counters):
    n_rows = 120_000
    error_bound = n_rows // (counters + 1)
    digest_expr = f"CASE WHEN id <= {error_bound} THEN -1 WHEN id % 7 = 0 THEN -2 ELSE id % 30011 END AS digest"
    repartitioned = spark.range(n_rows).selectExpr(digest_expr).repartition(5)
    digests = materialize(repartitioned.sortWithinPartitions("digest", ascending=False))
    summary = dict(misra_gries(digests, counters).collect())
    assert -1 in summary and len(summary) <= counters
    counts = digests.groupBy("digest").count().collect()
    assert all(0 <= n - summary.get(digest, 0) <= error_bound for digest, n in counts)


def test_misra_gries_aggregates_before_shuffle(spark):
    plan_tree = get_physical_plan(
        misra_gries(spark.range(100).toDF("digest"), 9)
    ).split("\n\n")[0]
    assert "ObjectHashAggregate" in plan_tree.rpartition("Exchange")[2]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicate_groups(create_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    result = jobs.exact_copy_groups(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_matches_query(result, data_dir, jobs_sql.EXACT_DUPLICATE_GROUPS)
