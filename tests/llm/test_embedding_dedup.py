"""Tests that NN-descent finds the same edges as brute-force search, with no false positives."""

import math

import numpy as np
import pytest

from gearpulse.llm import embedding_dedup, jobs
from gearpulse.llm.embedding_dedup import find_near_duplicates
from gearpulse.llm.nn_descent import NNDescentSettings, RecallNotReached
from tests.compare import assert_same_rows, to_pandas
from tests.llm.corpora import (
    create_documents_df,
    run_query,
    find_component_min_ids,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(seed, cluster_sizes, noise, length=32):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=length) + noise * rng.normal(size=(n, length))
        for n in cluster_sizes
    ]
    return np.vstack(clusters).astype(np.float32)


def table(spark, vectors):
    return create_documents_df(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        SCHEMA,
    )


def compute_expected_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)


def compute_expected_components(ids, adjacency):
    components = find_component_min_ids(
        ids, [np.flatnonzero(row).tolist() for row in adjacency]
    )
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (vec_id, degree, root, vec_id == root)
        for vec_id, degree, root in zip(ids, degrees, components)
    ]


def test_full_neighbour_lists_double_in_capacity():
    capacities = NNDescentSettings(list_size=4, max_list_size=16).capacities
    assert [capacities[n_links] for n_links in (0, 3, 4, 7, 8, 16)] == [
        4,
        4,
        8,
        8,
        16,
        16,
    ]


def test_edge_case_vectors_only_match_valid_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases = [
        *(
            ((n, vector, 0), (n, 0, n, True))
            for n, vector in enumerate(invalid_vectors, 100)
        ),
        ((1, [1.0, 0.0], 0), (1, 4, 1, True)),
        ((2, [1e-30, 1e-31], 0), (2, 4, 1, False)),
        *[((3, [3e38, 0.0], 0), (3, 4, 1, False))] * 2,
        ((None, [1.0, 0.0], 0), (None, 4, 1, False)),
        ((4, [1.0, 0.0], 1), (4, 0, 4, True)),
        ((5, [1.0, 0.0], None), (5, 0, 5, True)),
        ((6, [1.0, 0.0], None), (6, 0, 6, True)),
        ((7, [1.0, 0.0, 0.0], 0), (7, 0, 7, True)),
        ((8, [1.0, -0.4], 0), (8, 0, 8, True)),
    ]
    vectors = with_conflicting_columns(
        create_documents_df(spark, [row for row, _ in cases], SCHEMA)
    )
    assert_same_rows(
        find_near_duplicates(vectors).groups.collect(), [row for _, row in cases]
    )


def test_empty_input_returns_no_groups(spark):
    result = find_near_duplicates(create_documents_df(spark, [], SCHEMA))
    assert (result.groups.collect(), result.edges.collect(), result.recall) == (
        [],
        [],
        1.0,
    )


def test_recovers_from_poor_initialization_and_reports_accurate_recall(spark):
    vectors = make_clustered_vectors(
        0, [2] * 150 + [5] * 60 + [30] * 10 + [1] * 300, noise=0.24, length=16
    )
    settings = NNDescentSettings(projections=2, cell_size=16, audit_size=400)
    result = find_near_duplicates(table(spark, vectors), settings)
    adjacency = compute_expected_adjacency(vectors)
    edges = to_pandas(result.edges)
    assert adjacency[edges.left_id, edges.right_id].all()
    assert (
        2 * len(edges)
        == to_pandas(result.groups).n_links.sum()
        >= 0.98 * adjacency.sum()
    )
    assert result.recall == pytest.approx(2 * len(edges) / adjacency.sum(), abs=0.02)


def test_counts_are_exact_for_groups_exceeding_max_list_size(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 50)
    tight_cluster = make_clustered_vectors(1, [400], noise=0.05)
    loose_cluster = make_clustered_vectors(2, [300], noise=0.2)
    # All edges between the tight and shifted clusters rank below those filling the neighbour lists.
    shifted_cluster = tight_cluster[:100] + 0.2 * make_clustered_vectors(4, [1], 0)
    duplicates = np.vstack([loose_cluster[:20], tight_cluster[[0] * 300]])
    vectors = np.vstack(
        [
            tight_cluster,
            shifted_cluster,
            loose_cluster,
            duplicates,
            make_clustered_vectors(3, [1] * 200, 0),
        ]
    )
    result = find_near_duplicates(
        table(spark, vectors), NNDescentSettings(max_list_size=16)
    )
    expected = compute_expected_components(
        range(len(vectors)), compute_expected_adjacency(vectors)
    )
    assert_same_rows(result.groups.collect(), expected)
    assert result.edges.count() <= 16 * 700


def make_bridged_clusters():
    vectors = 0.002 * np.random.default_rng(0).normal(size=(1200, 16))
    angles = np.repeat([0.0, 0.12, 0.48, 0.6], [599, 1, 1, 599])
    vectors[:, 0], vectors[:, 1] = np.cos(angles), np.sin(angles)
    return vectors.astype(np.float32)


def test_bridge_edge_merges_clusters_with_full_neighbour_lists(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 200)
    vectors = make_bridged_clusters()
    adjacency = compute_expected_adjacency(vectors)
    assert adjacency[:600, 600:].sum() == 1
    result = find_near_duplicates(
        table(spark, vectors), NNDescentSettings(max_list_size=8, cell_size=8)
    )
    assert_same_rows(
        result.groups.collect(),
        compute_expected_components(range(len(vectors)), adjacency),
    )
    assert result.recall == 1.0


def test_recall_audit_detects_missing_edges_beyond_max_list_size(spark, monkeypatch):
    def undercount_matches(members, *_):
        return members.selectExpr("node", "50L AS n_matches")

    monkeypatch.setattr(embedding_dedup, "_dense_counts", undercount_matches)
    with pytest.raises(RecallNotReached, match="0.495"):
        find_near_duplicates(
            table(spark, make_clustered_vectors(1, [100], 0.05)),
            NNDescentSettings(max_list_size=8),
        )


def test_raises_when_recall_is_below_target(spark):
    low_recall_settings = NNDescentSettings(
        list_size=1, projections=1, cell_size=1, max_steps=1
    )
    with pytest.raises(RecallNotReached):
        find_near_duplicates(
            table(spark, make_clustered_vectors(4, [2] * 200, noise=0.2)),
            low_recall_settings,
        )


def test_job_matches_brute_force(spark, data_dir):
    ids, vectors, labels = zip(
        *run_query(data_dir, "SELECT vec_id, embedding, label FROM embeddings")
    )
    adjacency = compute_expected_adjacency(np.array(vectors)) & np.equal.outer(
        labels, labels
    )
    result = jobs.embedding_groups(spark, data_dir).drop("audited_recall")
    assert_same_rows(result.collect(), compute_expected_components(ids, adjacency))
