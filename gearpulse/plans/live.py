"""Structured Streaming jobs.

Each job processes all available files, stops, and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint. To run a job continuously, start its service from
:mod:`gearpulse.streaming` with a trigger interval.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gearpulse.ml.classifiers import with_probability
from gearpulse.ml.study import train_fleet_model
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.tables import read_samples, read_table, stream_table
from gearpulse.streaming.alerting import ProviderAlerts, SlidingAlerts
from gearpulse.streaming.ingestion import GatewayIngestion
from gearpulse.streaming.retraining import ChampionChallengerLoop
from gearpulse.streaming.runtime import await_all, has_checkpoint
from gearpulse.streaming.scoring import LiveScoring
from gearpulse.streaming.status import TurbineStatus
from gearpulse.streaming.verdicts import LiveMetrics


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "fleet_readings")


def stream_ingest_gateway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse gateway messages, store the deduplicated readings and quarantine invalid records."""
    service = GatewayIngestion(OutputStore(spark, output_dir))
    await_all(service.start(stream_table(spark, data_dir, "gateway_messages")))
    return service.readings.read()


def stream_score_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming readings with the same saved model that batch scoring uses.

    Without ``model_dir``, the first run trains a random forest on the samples and saves it as
    ``model`` for later runs to reuse. The result includes the batch probability ``p_batch``
    alongside the streaming probability.
    """
    outputs = OutputStore(spark, output_dir)
    if model_dir is None and not has_checkpoint(outputs):
        train_fleet_model(read_samples(spark, data_dir), outputs)
    model = PipelineModel.load(model_dir or outputs.path("model"))
    service = LiveScoring(outputs, current_model=lambda: (0, model))
    await_all(service.start(_read_feed_stream(spark, data_dir)))
    stream_predictions = service.predictions.read().withColumnRenamed(
        "prediction", "streamed"
    )
    return with_probability(stream_predictions, model, "p_batch").selectExpr(
        "reading_id", "asset_id", "ts", "p_damaged", "streamed AS prediction", "p_batch"
    )


def stream_damage_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts over sliding 24-hour windows so that flags around midnight are not missed."""
    service = SlidingAlerts(OutputStore(spark, output_dir))
    await_all(service.start(_read_feed_stream(spark, data_dir)))
    return service.alerts.read()


def stream_monitor_and_notify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "forest_v2",
) -> DataFrame:
    """Validate and score the live feed, and update daily alerts for the maintenance providers."""
    trees = read_table(spark, data_dir, "model_trees")
    read_asset_records = partial(read_table, spark, data_dir, "asset_records")
    service = ProviderAlerts(
        OutputStore(spark, output_dir), trees, model_name, read_asset_records
    )
    await_all(service.start(_read_feed_stream(spark, data_dir)))
    return service.addressed_alerts()


def stream_asset_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one status row per turbine: latest reading, flag counts and current flag streak."""
    service = TurbineStatus(OutputStore(spark, output_dir))
    await_all(service.start(_read_feed_stream(spark, data_dir)))
    return service.status.read().drop("last_unflagged")


def stream_live_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join readings with analysts' label reviews to track damage flag metrics per review date."""
    service = LiveMetrics(OutputStore(spark, output_dir))
    reviews = stream_table(spark, data_dir, "label_reviews")
    await_all(service.start(_read_feed_stream(spark, data_dir), reviews))
    return service.metrics.read()


def stream_retrain_and_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples_dir: str | None = None,
    *,
    expect_more: Callable[[], bool] = lambda: False,
) -> DataFrame:
    """Score the feed, train challengers from label reviews and promote any that beat the champion.

    Both queries run concurrently. Whenever all available input is processed, ``expect_more`` decides
    whether to keep them running. Set ``samples_dir`` if the labelled samples are stored separately
    from the streaming sources. Returns every scored reading with its model version and holdout AUROC.
    """
    loop = ChampionChallengerLoop(
        OutputStore(spark, output_dir), read_samples(spark, samples_dir or data_dir)
    )
    reviews = stream_table(spark, data_dir, "label_reviews")
    loop.run(_read_feed_stream(spark, data_dir), reviews, expect_more)
    return loop.predictions()
