"""Jobs for fleet-wide batch scoring and for monitoring deployed models."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearpulse.functions.readings import (
    CHANNELS,
    has_all_channels,
    has_label,
    encode_label,
    predicted_label,
)
from gearpulse.ml import deployed, unsupervised
from gearpulse.ml.classifiers import score_readings
from gearpulse.ml.study import train_fleet_model
from gearpulse.operators import metrics
from gearpulse.operators.feed import deduplicate_readings, deduplicate_deliveries
from gearpulse.operators.labels import find_contradicted_labels
from gearpulse.sources.increments import IncrementalTable
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.tables import read_feed, read_samples, read_table
from gearpulse.workspace import get_shared_dir

FALSE_ALARM_BUDGETS_PER_MILLE = (1, 10, 50)

_HISTORY_SCHEMA = "model_name string, run_id string, n bigint, auroc double, accuracy double, is_best boolean"


def _read_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_readings(read_feed(spark, data_dir), has_all_channels())


def _score_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = deduplicate_readings(
        read_feed(spark, data_dir), has_all_channels(), has_label()
    )
    trees = read_table(spark, data_dir, "model_trees")
    return deployed.score_with_trees(readings.select("label", *CHANNELS), trees)


def batch_score_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every fleet reading with a saved model and write the result to ``predictions``.

    If ``model_dir`` is omitted, a random forest is first trained on the samples and saved as
    ``model``. Readings with an invalid channel value are kept with null scores.
    """
    outputs = OutputStore(spark, output_dir)
    model_dir = model_dir or train_fleet_model(read_samples(spark, data_dir), outputs)
    model = PipelineModel.load(model_dir)
    feed = read_feed(spark, data_dir).select("reading_id", "asset_id", "ts", *CHANNELS)
    return outputs.write(
        "predictions",
        score_readings(deduplicate_deliveries(feed), model).drop(*CHANNELS),
    )


def stored_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the fleet with every deployed model and write the result to ``predictions``."""
    readings = _read_complete_readings(spark, data_dir).select("reading_id", *CHANNELS)
    scored = deployed.score_with_trees(
        readings, read_table(spark, data_dir, "model_trees")
    )
    predictions = scored.withColumn("prediction", predicted_label(F.col("p_damaged")))
    return OutputStore(spark, output_dir).write(
        "predictions", predictions.drop(*CHANNELS)
    )


def stored_model_leaf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and damaged fleet readings per leaf of the deployed trees."""
    trees = read_table(spark, data_dir, "model_trees")
    return deployed.count_leaf_readings(_read_complete_readings(spark, data_dir), trees)


def stored_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed model's probabilities with observed damage rates in ten bins."""
    return metrics.compute_calibration(
        _score_labelled_readings(spark, data_dir), ["model_name"]
    )


def alert_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each deployed model's lowest alert threshold for each of three false-alarm budgets.

    If even the highest threshold exceeds the budget, the cutoff is null and nothing is flagged.
    """
    budgets = FALSE_ALARM_BUDGETS_PER_MILLE
    scored = _score_labelled_readings(spark, data_dir)
    cutoffs = metrics.find_cutoffs_within_budget(scored, ["model_name"], budgets)
    models = deployed.model_names(read_table(spark, data_dir, "model_trees"))
    model_budgets = models.withColumn(
        "budget_per_mille", F.explode(F.lit(list(budgets)))
    )
    return model_budgets.join(cutoffs, model_budgets.columns, "left").fillna(
        0, ["tp", "fp"]
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Evaluate all deployed models on the same labelled readings and append to ``history``.

    Earlier runs are kept, and retries with the same ``run_id`` are idempotent. If ``output_dir``
    is omitted, runs in the same Spark application share a history. Returns this run's rows.
    """
    app_id = spark.sparkContext.applicationId
    outputs = OutputStore(
        spark, output_dir or f"{get_shared_dir(spark)}/gearpulse/{app_id}"
    )
    history = IncrementalTable(outputs, "history", _HISTORY_SCHEMA)
    run_id = run_id or uuid.uuid4().hex
    if not history.has(run_id):
        model_metrics = metrics.compute_model_metrics(
            _score_labelled_readings(spark, data_dir), ["model_name"]
        )
        models = deployed.model_names(read_table(spark, data_dir, "model_trees"))
        rank = F.row_number().over(
            Window.orderBy(F.desc_nulls_last("auroc"), "model_name")
        )
        comparison = models.join(model_metrics, "model_name", "left").fillna(0, ["n"])
        history.add(
            run_id,
            comparison.withColumns({"run_id": F.lit(run_id), "is_best": rank == 1}),
        )
    return history.read([run_id])


def alert_explanations(
    spark: SparkSession, data_dir: str, model_name: str = "forest_v2"
) -> DataFrame:
    """Compute per-sensor contributions for each reading flagged by a deployed random forest.

    A reading's contributions sum to its probability minus that of the mean healthy sample.
    """
    deliveries = read_feed(spark, data_dir).filter(has_all_channels())
    return deployed.explain_alerts(
        deliveries.select("reading_id", "asset_id", *CHANNELS),
        read_table(spark, data_dir, "model_trees").filter(
            F.col("model_name") == model_name
        ),
        read_table(spark, data_dir, "healthy_readings"),
    )


def dead_sensor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each deployed model's recall with one sensor at a time stuck at zero.

    This helps prioritize repairs of stuck sensors. ``recall_lost`` is the drop in the share of
    damaged readings that the model detects.
    """
    feed = read_feed(spark, data_dir)
    damaged = deduplicate_readings(feed, has_all_channels(), encode_label() == 1)
    return deployed.recall_with_dead_sensors(
        damaged, read_table(spark, data_dir, "model_trees")
    )


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review queue of readings whose manual label every deployed model contradicts."""
    readings = deduplicate_readings(
        read_feed(spark, data_dir), has_all_channels(), has_label()
    )
    trees = read_table(spark, data_dir, "model_trees")
    scored = deployed.score_with_trees(readings, trees)
    n_models = deployed.model_names(trees).count()
    return find_contradicted_labels(
        scored, n_models, read_table(spark, data_dir, "label_reviews")
    )


def healthy_distance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by each fleet reading's Mahalanobis distance from the healthy samples."""
    healthy = read_table(spark, data_dir, "healthy_readings")
    deliveries = read_feed(spark, data_dir).filter(has_all_channels())
    scored = unsupervised.with_mahalanobis_distance(deliveries, healthy)
    return deduplicate_deliveries(
        scored.select("reading_id", "asset_id", "distance_sq", "is_anomaly")
    )


def vibration_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into low and high vibration with a two-component Gaussian mixture."""
    readings = _read_complete_readings(spark, data_dir).select("reading_id", *CHANNELS)
    return unsupervised.with_roughness(readings).drop(*CHANNELS)
