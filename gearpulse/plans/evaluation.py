"""Jobs that evaluate simple amplitude scores and the damage flag against the fleet's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.readings import (
    ALERT_CHANNEL,
    CHANNELS,
    amplitude,
    has_all_channels,
    has_asset,
    has_label,
    has_time,
    is_finite,
    is_flagged,
    encode_label,
)
from gearpulse.functions.times import week_of
from gearpulse.operators import metrics
from gearpulse.operators.alerts import compute_detection_delays
from gearpulse.operators.assets import get_current_versions
from gearpulse.operators.feed import (
    build_channel_lookup,
    unpivot_channels,
    deduplicate_readings,
)
from gearpulse.sources.tables import read_feed, read_table


def _read_flag_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_readings(
        read_feed(spark, data_dir), is_finite(ALERT_CHANNEL), has_label()
    )


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUROC of each channel's amplitude as a damage score."""
    channel_values = unpivot_channels(
        deduplicate_readings(read_feed(spark, data_dir), has_label()), ["label"]
    )
    amplitudes = channel_values.withColumn("score", F.abs("value"))
    channel_aurocs = metrics.compute_exact_auroc(amplitudes, "score", ["channel_no"])
    all_channels = (
        build_channel_lookup(spark)
        .join(channel_aurocs, "channel_no", "left")
        .drop("channel_no")
    )
    return all_channels.fillna(0, ["n_damaged", "n_healthy"])


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly AUROC of signal energy summed over all channels, to within 0.2%."""
    feed = read_feed(spark, data_dir).filter(has_time() & has_all_channels())
    energy = sum(F.col(name) * F.col(name) for name in CHANNELS)
    scored = feed.withColumns({"week_start": week_of("ts"), "energy": energy})
    readings = deduplicate_readings(scored, has_label())
    return metrics.compute_binned_auroc(
        readings, "energy", ["week_start"], relative_error=0.002
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the damage flag and of a baseline that always predicts healthy.

    A reading with a non-finite alert channel has a null prediction, which counts as incorrect.
    """
    readings = deduplicate_readings(read_feed(spark, data_dir), has_label())
    prediction = F.when(is_finite(ALERT_CHANNEL), is_flagged().cast("double"))
    return metrics.compute_accuracy_metrics(
        readings.withColumn("prediction", prediction)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the damage flag's confusion matrix, precision, recall and F1 to complement accuracy."""
    predictions = _read_flag_examples(spark, data_dir).withColumn(
        "prediction", is_flagged().cast("int")
    )
    return metrics.compute_classification_metrics(predictions)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for the alert channel's amplitude."""
    scored = _read_flag_examples(spark, data_dir).withColumn("score", amplitude())
    return metrics.compute_roc_points(scored, "score")


def metrics_by_gearbox_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the damage flag's recall and false alarm rate per gearbox manufacturer."""
    manufacturer_col = "gearbox_manufacturer"
    readings = _read_flag_examples(spark, data_dir).withColumn(
        "is_flagged", is_flagged()
    )
    assets = get_current_versions(
        read_table(spark, data_dir, "asset_records"), manufacturer_col
    )
    return metrics.compute_alarm_metrics_by(
        readings,
        assets.withColumn(manufacturer_col, F.upper(manufacturer_col)),
        manufacturer_col,
    )


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each damaged turbine's detection delay and count early flags before damage onset."""
    is_flagged_or_damaged = is_flagged() | (encode_label() == 1)
    readings = deduplicate_readings(
        read_feed(spark, data_dir), has_asset(), has_time(), is_flagged_or_damaged
    )
    return compute_detection_delays(readings.withColumn("is_flagged", is_flagged()))
