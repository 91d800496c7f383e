"""Tests that model variants and validation schemes train only on the intended rows."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS, has_all_channels, has_label, has_time
from gearpulse.ml.classifiers import random_forest
from gearpulse.ml.features import with_label
from gearpulse.ml.validation import backtest_weekly_training, cross_validate_by_asset
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.plans import experiments, experiments_sql
from gearpulse.sources.tables import read_feed, read_samples
from tests.awkward_tables import START, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, auroc, to_pandas


def test_logistic_coefficients_match_newtons_method(spark, filled_dir):
    samples = to_pandas(with_label(read_samples(spark, filled_dir)))
    values = samples[list(CHANNELS)]
    labels = samples.label.to_numpy()
    amplitudes = (values.abs() / values.std().where(values.nunique() > 1)).fillna(0)
    design = np.column_stack([np.ones(len(samples)), amplitudes])
    ridge = np.diag([0] + [0.001] * len(CHANNELS))
    expected = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ expected))
        hessian = (design.T * p * (1 - p)) @ design / len(labels) + ridge
        gradient = design.T @ (p - labels) / len(labels) + ridge @ expected
        expected -= np.linalg.solve(hessian, gradient)
    actual = dict(experiments.logistic_baseline(spark, filled_dir).collect())
    assert [actual[term] for term in ("intercept", *CHANNELS)] == pytest.approx(
        expected, rel=1e-3
    )


def test_class_weights_balance_classes_and_improve_recall(spark, data_dir):
    rows = to_pandas(experiments.class_weighted_forest(spark, data_dir))
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert np.allclose(train.groupby("label").class_weight.sum(), len(train) / 2)
    assert test.class_weight.isna().all() and auroc(test.p_damaged, test.label) >= 0.87
    positive_rate = test.groupby("label").prediction.mean()
    assert positive_rate[1.0] >= 0.55 and positive_rate[0.0] <= 0.15


def test_channel_elimination_drops_one_channel_per_step(spark, data_dir):
    steps = sorted(
        experiments.channel_elimination(spark, data_dir).collect(), reverse=True
    )
    remaining = list(CHANNELS)
    for step in steps[:-1]:
        assert (step.n_channels, step.channels) == (len(remaining), ",".join(remaining))
        remaining.remove(step.dropped)
    assert tuple(steps[-1])[:3] == (1, *remaining, None)
    assert steps[0].auroc >= 0.88 and steps[-1].auroc < steps[0].auroc
    assert "an9" in steps[-3].channels


def test_asset_features_use_record_as_of_reading_time(spark, any_dir):
    scored = experiments.forest_with_asset_features(spark, any_dir)
    actual = scored.where("p_damaged BETWEEN 0 AND 1").drop("split", "p_damaged")
    assert_matches_sql(actual, any_dir, experiments_sql.EXAMPLES_WITH_RECORD)


def test_forest_with_asset_features_meets_min_auroc(spark, data_dir):
    test = to_pandas(
        experiments.forest_with_asset_features(spark, data_dir).where("split = 'test'")
    )
    assert auroc(test.p_damaged, test.label) >= 0.85


def test_forest_learns_from_high_cardinality_manufacturer_feature(spark, tmp_path):
    labels = ["HEALTHY", "DAMAGED"]
    feed = [
        (n, n % 41, START, START, *[0.0] * 8, labels[n % 41 % 2]) for n in range(2000)
    ]
    payloads = [{"data": {"GearboxManufacturer": f"Maker {n}"}} for n in range(40)]
    records = [(n, n, START, json.dumps(payload)) for n, payload in enumerate(payloads)]
    input_dir = write_tables(tmp_path, fleet_readings=feed, asset_records=records)
    test = to_pandas(
        experiments.forest_with_asset_features(spark, input_dir).where("split = 'test'")
    )
    assert ((test.p_damaged > 0.5) == test.label).all()


def test_model_generalizes_to_unseen_turbines(spark, data_dir):
    scored = experiments.unseen_asset_validation(spark, data_dir)
    actual = scored.drop("fold", "p_damaged")
    assert_matches_sql(actual, data_dir, experiments_sql.EXAMPLES_WITH_TURBINE)
    rows = to_pandas(scored)
    assert set(rows.groupby("asset_id").fold.nunique()) == {1} and set(rows.fold) == {
        0,
        1,
        2,
    }
    assert auroc(rows.p_damaged, rows.label) >= 0.84


def test_cross_validation_excludes_scored_turbine_from_training(spark):
    df = spark.range(60).selectExpr(
        "id", "id % 2 AS asset_id", "double(id % 2) AS label"
    )
    scored = cross_validate_by_asset(df, ["id"], random_forest(), ["asset_id"])
    assert {(row.label, row.p_damaged) for row in scored.collect()} == {(0, 1), (1, 0)}
    single_asset = cross_validate_by_asset(
        df.where("asset_id = 0"), ["id"], random_forest(), ["asset_id"]
    )
    assert {row.p_damaged for row in single_asset.collect()} == {None}


def test_weekly_backtest_trains_only_on_previously_received_data(spark, any_dir):
    scored = experiments.weekly_retrain_backtest(spark, any_dir)
    assert_matches_sql(
        scored.drop("p_damaged"), any_dir, experiments_sql.EXAMPLES_WITH_HISTORY
    )


def test_weekly_backtest_does_not_leak_labels_from_scored_week(spark, data_dir):
    feed = read_feed(spark, data_dir)
    readings = deduplicate_readings(feed, has_time(), has_all_channels(), has_label())
    flipped = readings.withColumn(
        "label", F.expr("IF(date(ts) >= '2025-03-24', 1 - label, label)")
    )
    baseline_scores = backtest_weekly_training(readings, random_forest())
    flipped_scores = backtest_weekly_training(flipped, random_forest())
    assert_same_rows(
        baseline_scores.drop("label").collect(), flipped_scores.drop("label").collect()
    )
    rows = to_pandas(baseline_scores)
    assert auroc(rows.p_damaged, rows.label) >= 0.85


@pytest.mark.parametrize(
    "job", [experiments.logistic_baseline, experiments.unseen_asset_validation]
)
def test_insufficient_training_data_returns_no_rows(spark, sparse_dir, job):
    assert job(spark, sparse_dir).collect() == []
