"""Damage model experiments: alternative estimators, feature sets and stricter validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearpulse.functions.readings import (
    CHANNELS,
    has_all_channels,
    has_asset,
    has_label,
    has_time,
)
from gearpulse.ml import validation, variants
from gearpulse.ml.classifiers import random_forest, score_readings, train_model
from gearpulse.ml.features import with_label
from gearpulse.ml.study import FOREST_CONFIG
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.operators.sampling import TRAIN, in_split
from gearpulse.schemas import SAMPLE_KEY
from gearpulse.sources.tables import read_feed, read_samples, read_table


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on channel amplitudes as an interpretable baseline for the ensembles."""
    return variants.fit_amplitude_coefficients(
        with_label(read_samples(spark, data_dir))
    )


def class_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest with balanced class weights to improve recall on the rare damaged class."""
    weighted_samples = variants.with_class_weight(
        FOREST_CONFIG.split(read_samples(spark, data_dir))
    )
    estimator = random_forest().setWeightCol("class_weight")
    train = weighted_samples.filter(in_split(TRAIN))
    model = train_model(
        train, SAMPLE_KEY, estimator, scale=False, also_needs=["class_weight"]
    )
    return score_readings(weighted_samples, model).select(
        *SAMPLE_KEY, "label", "split", "class_weight", "p_damaged", "prediction"
    )


def channel_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination on the channels to find how many sensors are needed."""
    samples = FOREST_CONFIG.split(read_samples(spark, data_dir))
    return validation.eliminate_channels(samples, SAMPLE_KEY, random_forest())


def forest_with_asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on fleet vibration, gearbox manufacturer, capacity and service age."""
    readings = deduplicate_readings(
        read_feed(spark, data_dir), has_all_channels(), has_label()
    )
    asset_records = read_table(spark, data_dir, "asset_records")
    scored = variants.score_with_asset_features(readings, asset_records)
    return scored.select("reading_id", "record_id", "label", "split", "p_damaged")


def unseen_asset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled fleet readings out of fold, using cross-validation grouped by turbine."""
    feed = read_feed(spark, data_dir)
    readings = deduplicate_readings(feed, has_asset(), has_all_channels(), has_label())
    examples = readings.select("reading_id", "asset_id", "label", *CHANNELS)
    return validation.cross_validate_by_asset(
        examples, ["reading_id"], random_forest()
    ).drop(*CHANNELS)


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, training each week's forest only on data that arrived earlier."""
    feed = read_feed(spark, data_dir)
    readings = deduplicate_readings(feed, has_time(), has_all_channels(), has_label())
    return validation.backtest_weekly_training(readings, random_forest())
