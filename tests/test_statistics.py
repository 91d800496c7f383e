"""Tests for statistics: hand-computed cases, approximation error bounds and large-data paths."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS, has_asset
from gearpulse.operators import distributions, metrics, profiles
from gearpulse.operators.baselines import compute_clipped_baselines
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    monitoring_sql,
)
from gearpulse.schemas import SAMPLES_SCHEMA
from gearpulse.sources.tables import read_feed
from tests.compare import assert_matches_sql, auroc, to_pandas, run_sql


def create_samples_df(spark, values, reading_type="HEALTHY"):
    rows = [
        (n, *[float(value)] * len(CHANNELS), reading_type)
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, SAMPLES_SCHEMA)


def test_boxplot_stats_for_five_values(spark):
    ranked = distributions.rank_channel_values(
        create_samples_df(spark, [1, 2, 3, 4, 100])
    )
    stats = distributions.compute_boxplot_stats(ranked)
    assert {tuple(row)[2:] for row in stats.collect()} == {(5, 2, 3, 4, 1, 4, 1)}


def test_value_equal_to_tukey_fence_is_not_outlier(spark):
    ranked = distributions.rank_channel_values(
        create_samples_df(spark, [-0.1, 0.2, 0.3, 0.4, 0.7])
    )
    assert {
        row.n_outliers for row in distributions.compute_boxplot_stats(ranked).collect()
    } == {0}


def test_spread_ratio_is_null_for_constant_healthy_channel(spark):
    samples = create_samples_df(spark, [0.1] * 999).union(
        create_samples_df(spark, [1, 2], "DAMAGED")
    )
    ranking = (
        profiles.rank_channels_by_spread(samples.repartition(7))
        .orderBy("spread_rank")
        .collect()
    )
    assert {(row.stddev_healthy, row.spread_ratio) for row in ranking} == {(0, None)}
    assert [row.channel for row in ranking] == sorted(CHANNELS)


def test_auroc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    scored = spark.createDataFrame(rows, "score double, label int")
    assert metrics.compute_exact_auroc(scored, "score").first() == (2, 2, 0.875)
    assert metrics.compute_exact_auroc(scored.where("label = 0"), "score").first() == (
        0,
        2,
        None,
    )


def test_null_prediction_counts_as_incorrect(spark):
    rows = [(1, 1), (0, 0), (0, 1), (None, 1)]
    predictions = spark.createDataFrame(rows, "prediction int, label int")
    assert metrics.compute_accuracy_metrics(predictions).first() == (4, 1, 0.5, 0.25)


def test_binned_auroc_falls_back_to_exact_when_scores_share_one_bin(spark):
    scored = spark.range(2000).select(
        (F.col("id") % 2).alias("crowded"),
        (F.col("id") * 7 % 2000 + F.col("id") > 2500).cast("int").alias("label"),
        F.expr("IF(id % 2 = 1, 1000 + id * 1e-9, id * id)").alias("score"),
    )
    estimates = metrics.compute_binned_auroc(scored, "score", ["crowded"], 0.002)
    actual = dict(estimates.select("crowded", "auroc").collect())
    for is_single_bin, rows in to_pandas(scored).groupby("crowded"):
        tolerance = 1e-12 if is_single_bin else 0.002
        assert actual[is_single_bin] == pytest.approx(
            auroc(rows.score, rows.label), rel=tolerance
        )


def test_weekly_auroc_is_within_error_bound(spark, any_dir):
    exact = run_sql(any_dir, evaluation_sql.WEEKLY_ENERGY_AUROCS)
    estimates = sorted(evaluation.approx_auroc(spark, any_dir).collect())
    for estimate, expected in zip(estimates, exact.to_pylist(), strict=True):
        assert estimate.asDict() == expected | {
            "auroc": pytest.approx(expected["auroc"], rel=0.002)
        }


def query_sorted_values(data_dir, sql):
    groups = run_sql(data_dir, sql).to_pylist()
    return {
        (group["key"], group["channel"]): np.array(group["sorted"]) for group in groups
    }


def assert_rank_within(values, estimate, p, rank_error):
    assert values[0] <= estimate <= values[-1]
    assert (
        np.searchsorted(values, estimate, "left") <= (p + rank_error) * len(values) + 1
    )
    assert (
        np.searchsorted(values, estimate, "right") >= (p - rank_error) * len(values) - 1
    )


def test_class_percentiles_are_within_rank_error(spark, any_dir):
    groups = query_sorted_values(any_dir, exploration_sql.SORTED_VALUES_BY_CLASS)
    estimates = to_pandas(
        exploration.approx_quantiles_by_label(spark, any_dir)
    ).sort_values("pct")
    assert len(estimates) == 99 * len(groups)
    for key, rows in estimates.groupby(["reading_type", "channel"]):
        assert rows.estimate.is_monotonic_increasing and set(rows.n) == {
            len(groups[key])
        }
        for row in rows.itertuples():
            assert_rank_within(groups[key], row.estimate, row.pct / 100, 0.001)


def test_unevenly_sized_sketches_merge_within_rank_error(spark):
    # Each partition has a different value range and row count.
    df = spark.range(0, 200_000, 1, 16).where("id % 12500 < 200 + id / 16")
    channel_exprs = [f"double(id div 3) * id AS {name}" for name in CHANNELS]
    readings = df.selectExpr("'HEALTHY' AS reading_type", *channel_exprs)
    probabilities = [percent / 100 for percent in range(1, 100)]
    actual = profiles.sketch_salted_quantiles(
        readings, ["reading_type"], probabilities, 0.001
    ).first()
    sorted_values = np.sort(to_pandas(readings.select("an3")).an3)
    assert actual.n == len(sorted_values)
    for estimate, p in zip(actual.estimates, probabilities, strict=True):
        assert_rank_within(sorted_values, estimate, p, 0.001)


def test_turbine_ranges_are_within_rank_error(spark, any_dir):
    groups = query_sorted_values(any_dir, exploration_sql.SORTED_VALUES_BY_TURBINE)
    ranges = exploration.approx_asset_ranges(spark, any_dir).collect()
    assert len(ranges) == len(groups)
    for asset_id, channel, n, *quantiles in ranges:
        values = groups[asset_id, channel]
        assert (n, quantiles[0], quantiles[-1]) == (len(values), values[0], values[-1])
        assert quantiles == sorted(quantiles)
        for estimate, p in zip(quantiles[1:], [0.01, 0.25, 0.5, 0.75, 0.99]):
            assert_rank_within(values, estimate, p, 0.005)


def test_clipped_baselines_match_sql_for_high_volume_turbines(spark, small_dir):
    readings = deduplicate_readings(read_feed(spark, small_dir), has_asset())
    baselines = compute_clipped_baselines(readings, max_gathered=100)
    assert_matches_sql(baselines, small_dir, monitoring_sql.CLIPPED_BASELINES)
