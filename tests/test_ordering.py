"""Tests that sliced running aggregates match window functions and that hot keys are split."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gearpulse.operators.ordering import (
    IS_SLICED,
    SLICE,
    running_max,
    slice_groups,
    reverse_running_sum,
    group_sum,
    running_sum,
    with_running_aggregates,
)
from tests.compare import assert_same_rows

N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share a key and time, a third have null keys, the rest vary."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 + 2 END AS key",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 7 > 1 THEN id * 31 % 97 END AS time",
        "CASE WHEN id % 5 > 0 AND id NOT BETWEEN 1000 AND 3000 THEN id * 17 % 1009 END AS amount",
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, group):
    order_cols = ["time", "id"]
    aggregates = {
        "so_far": running_sum("amount"),
        "to_come": reverse_running_sum("amount"),
        "total": group_sum("amount"),
        "record": running_max("amount"),
    }
    window = Window.partitionBy(*group).orderBy(*order_cols)
    expected = skewed.select(
        "*",
        F.sum("amount").over(window),
        F.sum("amount").over(
            Window.partitionBy(*group).orderBy(*map(F.desc, order_cols))
        ),
        F.sum("amount").over(Window.partitionBy(*group)),
        F.max("amount").over(window),
    )
    assert_same_rows(
        with_running_aggregates(skewed, group, order_cols, aggregates).collect(),
        expected.collect(),
    )


def test_only_hot_keys_are_sliced(skewed):
    sliced_df = slice_groups(skewed, ["key"], ["time", "id"]).rows
    max_slice_rows = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < N_ROWS / 8
    assert {
        row.key
        for row in sliced_df.filter(IS_SLICED).select("key").distinct().collect()
    } == {1, None}


def test_slice_ids_follow_sort_order(skewed):
    sliced_df = slice_groups(skewed, [], ["time", "id"]).rows
    slice_ids = [row[SLICE] for row in sliced_df.orderBy("time", "id").collect()]
    assert slice_ids == sorted(slice_ids) and slice_ids[-1] > 1


def test_empty_input_returns_no_rows(skewed):
    result = with_running_aggregates(
        skewed.limit(0), ["key"], ["id"], {"n": running_sum("amount")}
    )
    assert result.collect() == []
