"""Tests that lookup join strategies agree and that as-of joins never match future versions."""

import random

import pytest

from gearpulse.operators.joins import as_of_join, get_latest_per_key, lookup_join
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN NULL ELSE id % 40 END AS key"
    return spark.range(900).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(0, 60, 2).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 100, "rows_per_salt": 50}]
)
def test_lookup_join_matches_plain_join(facts, names, how, limits):
    joined = lookup_join(facts, names, ["key"], how, **limits)
    assert_same_rows(joined.collect(), facts.join(names, "key", how).collect())


def test_lookup_join_broadcasts_only_within_size_limit(facts, names):
    assert "SortMergeJoin" not in get_physical_plan(lookup_join(facts, names, ["key"]))
    salted_plan = get_physical_plan(
        lookup_join(facts, names, ["key"], max_broadcast_bytes=100)
    )
    assert "SortMergeJoin" in salted_plan and "_salt" in salted_plan


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, 1, 9, "old"), (1, 2, 1, "tied"), (1, 2, 2, None), (2, 0, 3, "only")]
    versions = spark.createDataFrame(
        rows, "key int, time int, arrival int, text string"
    )
    assert_same_rows(
        get_latest_per_key(versions, ["key"], ["time", "arrival"]).collect(), rows[2:]
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(1)
    keys = [1, 1, 1, 1, 2, 3, None]
    times = [*range(60), None]
    rows = [(n, rng.choice(keys), rng.choice(times)) for n in range(1500)]
    versions = [
        (rng.choice([1, 1, 2, None]), rng.choice([5, 6, 50, None]), n)
        for n in range(300)
    ]

    def get_version_as_of(key, ts):
        matches = [
            (t, n)
            for k, t, n in versions
            if None not in (k, t, ts) and k == key and t <= ts
        ]
        return max(matches, default=(None, None))

    joined = as_of_join(
        spark.createDataFrame(rows, "id int, key int, at int"),
        spark.createDataFrame(versions, "key int, since int, version int"),
        "key",
        "at",
        ["since", "version"],
    )
    assert_same_rows(
        joined.collect(), [(*row, *get_version_as_of(*row[1:])) for row in rows]
    )
