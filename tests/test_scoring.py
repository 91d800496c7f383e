"""Tests for fleet scoring with saved models, deployed trees and unsupervised models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS, DAMAGED, HEALTHY, has_all_channels
from gearpulse.ml import deployed, unsupervised
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.operators.generation import PROFILES, generate_readings
from gearpulse.plans import live, scoring, scoring_sql
from gearpulse.sources.tables import read_feed, read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    auroc,
    to_pandas,
    run_sql,
)


def join_readings(result, data_dir):
    """Join the result to its channels and cleaned labels, asserting the reading IDs match exactly."""
    readings = run_sql(data_dir, scoring_sql.SCORABLE_READINGS).to_pandas()
    rows = to_pandas(result)
    assert sorted(rows.reading_id) == sorted(readings.reading_id)
    return rows.merge(readings, on="reading_id")


def compute_fleet_auroc(rows, score_col):
    labelled = rows.dropna(subset="reading_type")
    return auroc(labelled[score_col], labelled.reading_type == DAMAGED)


def test_saved_model_meets_min_auroc_and_skips_invalid_readings(
    spark, data_dir, awkward_dir, outputs
):
    scored = scoring.batch_score_fleet(spark, data_dir, outputs.folder)
    assert (
        compute_fleet_auroc(
            join_readings(scored.where("is_scored"), data_dir), "p_damaged"
        )
        >= 0.86
    )

    rescored = scoring.batch_score_fleet(
        spark, awkward_dir, outputs.folder, outputs.path("model")
    )
    coverage = rescored.withColumns(
        {name: F.isnotnull(name) for name in ("p_damaged", "prediction")}
    )
    assert_matches_sql(coverage, awkward_dir, scoring_sql.SCORE_COVERAGE)


def test_stream_scoring_meets_min_auroc(spark, data_dir):
    rows = join_readings(live.stream_score_fleet(spark, data_dir), data_dir)
    assert compute_fleet_auroc(rows, "p_damaged") >= 0.86


def compute_forest_scores(trees, readings):
    def score_subtree(nodes, node_no):
        node = nodes[node_no]
        if node["channel"] is None:
            return np.full(len(readings), node["leaf_value"])
        goes_left = readings[:, CHANNELS.index(node["channel"])] <= node["threshold"]
        return np.where(
            goes_left,
            *(score_subtree(nodes, node[key]) for key in ("left_no", "right_no")),
        )

    node_maps = [{node["node_no"]: node for node in tree["nodes"]} for tree in trees]
    return np.mean([score_subtree(nodes, 0) for nodes in node_maps], axis=0)


def compute_exact_shapley_values(data_dir):
    trees = run_sql(
        data_dir, "FROM model_trees WHERE model_name = 'forest_v2'"
    ).to_pylist()
    healthy = run_sql(data_dir, "FROM healthy_readings").to_pandas()[list(CHANNELS)]
    readings = (
        run_sql(data_dir, scoring_sql.SCORABLE_READINGS)
        .to_pandas()
        .set_index("reading_id")
    )
    readings = readings[list(CHANNELS)]
    flagged = readings[compute_forest_scores(trees, readings.to_numpy()) > 0.5]
    coalitions = np.arange(256)[:, None] >> np.arange(8) & 1
    masked_inputs = np.where(
        coalitions, flagged.to_numpy()[:, None], healthy.mean().to_numpy()
    )
    scores = compute_forest_scores(trees, masked_inputs.reshape(-1, 8)).reshape(-1, 256)
    for index, channel in enumerate(CHANNELS):
        without_channel = np.flatnonzero(coalitions[:, index] == 0)
        weights = [
            1 / (8 * math.comb(7, size))
            for size in coalitions[without_channel].sum(axis=1)
        ]
        values = (
            scores[:, without_channel + 2**index] - scores[:, without_channel]
        ) @ weights
        yield from zip(
            flagged.index, [channel] * len(values), scores[:, -1], scores[:, 0], values
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_alert_explanations_match_exact_shapley_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = list(compute_exact_shapley_values(data_dir))
    explanations = scoring.alert_explanations(spark, data_dir).drop("asset_id")
    assert expected
    assert_same_rows(explanations.collect(), expected)


def test_explanations_support_batching_and_require_forest_and_baseline(
    spark, awkward_dir
):
    feed = read_feed(spark, awkward_dir).where(has_all_channels())
    forest = read_table(spark, awkward_dir, "model_trees").where(
        "model_name = 'forest_v2'"
    )
    healthy = read_table(spark, awkward_dir, "healthy_readings")
    batched = deployed.explain_alerts(feed, forest, healthy, max_nodes=60)
    assert_same_rows(
        batched.collect(), scoring.alert_explanations(spark, awkward_dir).collect()
    )
    assert deployed.explain_alerts(feed, forest.limit(0), healthy).collect() == []
    assert deployed.explain_alerts(feed, forest, healthy.limit(0)).collect() == []
    with pytest.raises(ValueError, match="name a forest"):
        scoring.alert_explanations(spark, awkward_dir, "boosted")


def test_trees_over_broadcast_limit_are_applied_in_batches(spark, awkward_dir):
    readings = deduplicate_readings(read_feed(spark, awkward_dir), has_all_channels())
    trees = read_table(spark, awkward_dir, "model_trees")
    scores = deployed.score_with_trees(readings, trees, max_nodes=60)
    predictions = scores.selectExpr(
        "reading_id", "model_name", "p_damaged", "double(p_damaged > 0.5) AS prediction"
    )
    assert_matches_sql(predictions, awkward_dir, scoring_sql.MODEL_SCORES)
    counts = deployed.count_leaf_readings(readings, trees, max_nodes=60)
    assert_matches_sql(counts, awkward_dir, scoring_sql.LEAF_COUNTS)


def test_empty_model_table_returns_no_rows(spark, awkward_dir):
    readings = deduplicate_readings(read_feed(spark, awkward_dir), has_all_channels())
    empty_trees = read_table(spark, awkward_dir, "model_trees").limit(0)
    assert deployed.score_with_trees(readings, empty_trees).collect() == []
    assert deployed.count_leaf_readings(readings, empty_trees).collect() == []


def test_single_leaf_tree_rule_is_true(spark, awkward_dir):
    stump = read_table(spark, awkward_dir, "model_trees").where("model_name = 'stump'")
    assert [row.rule_text for row in deployed.extract_leaf_rules(stump).collect()] == [
        "TRUE"
    ]


def test_mahalanobis_distances_match_numpy(spark, data_dir):
    rows = join_readings(scoring.healthy_distance_anomalies(spark, data_dir), data_dir)
    healthy = to_pandas(read_table(spark, data_dir, "healthy_readings"))[list(CHANNELS)]
    deviations = (rows[list(CHANNELS)] - healthy.mean()).to_numpy()
    expected = (deviations @ np.linalg.inv(healthy.cov()) * deviations).sum(axis=1)
    assert np.allclose(rows.distance_sq, expected, rtol=1e-10)
    assert (rows.is_anomaly == (expected > 26.12)).all()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda healthy: healthy.limit(1),
        lambda healthy: healthy.limit(8),
        lambda healthy: healthy.withColumn("an4", F.lit(0.1)),
        lambda healthy: healthy.withColumn("an4", F.expr("0.3 * an3 - an9")),
    ],
    ids=["one_row", "too_few_rows", "constant", "dependent"],
)
def test_singular_covariance_returns_null_distances(spark, small_dir, spoil):
    healthy = read_table(spark, small_dir, "healthy_readings")
    distances = unsupervised.with_mahalanobis_distance(healthy, spoil(healthy))
    assert distances.select("distance_sq", "is_anomaly").distinct().collect() == [
        (None, None)
    ]


def test_mixture_recovers_true_components(spark):
    sizes = {HEALTHY: 21_000, DAMAGED: 9_000}
    healthy, damaged = (
        generate_readings(spark.range(n), name) for name, n in sizes.items()
    )
    channels = healthy.union(damaged).select(*CHANNELS)
    components = unsupervised.fit_gaussian_mixture(
        channels, unsupervised.fit_gaussian(channels)
    )
    for component, (name, n_rows) in zip(components, sizes.items()):
        stddevs = [profile.stddev for profile in PROFILES[name].values()]
        assert component.weight == pytest.approx(n_rows / 30_000, abs=0.01)
        assert np.sqrt(np.diag(component.covariance)) == pytest.approx(
            stddevs, rel=0.03
        )


def test_mixture_fit_converges_or_raises(monkeypatch):
    global_gaussian = unsupervised.Gaussian(np.zeros(8), np.eye(8))
    likelihoods = iter([*range(700), 699, math.nan])
    moments = np.array([np.eye(9)] * 2)
    monkeypatch.setattr(
        unsupervised, "_expectation", lambda *_: (next(likelihoods), moments)
    )
    unsupervised.fit_gaussian_mixture(None, global_gaussian)
    with pytest.raises(ArithmeticError):
        unsupervised.fit_gaussian_mixture(None, global_gaussian)


def test_roughness_predicts_damage_and_flags_spikes(spark, data_dir):
    rows = join_readings(scoring.vibration_mixture(spark, data_dir), data_dir)
    assert (
        rows.p_rough.between(0, 1).all()
        and (rows.is_rough == (rows.p_rough > 0.5)).all()
    )
    assert set(rows[rows[list(CHANNELS)].abs().max(axis=1) >= 64].is_rough) == {True}
    assert compute_fleet_auroc(rows, "p_rough") >= 0.9


def test_mixture_returns_valid_probabilities_for_any_feed(spark, any_dir):
    rows = join_readings(scoring.vibration_mixture(spark, any_dir), any_dir)
    assert rows.p_rough.between(0, 1).all()


@pytest.mark.parametrize("n_rows", [1, 5])
def test_identical_readings_are_not_flagged_as_rough(spark, n_rows):
    readings = spark.range(n_rows).withColumns(dict.fromkeys(CHANNELS, F.lit(0.1)))
    rows = unsupervised.with_roughness(readings).collect()
    assert [row.is_rough for row in rows] == [False] * n_rows
