"""Turbine condition monitoring jobs: alerts, vibration levels and trends.

A reading is flagged when its alert channel's amplitude exceeds the alert threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearpulse.functions.readings import has_asset, has_time, is_flagged
from gearpulse.operators import alerts, quality, vibration
from gearpulse.operators.assets import get_current_versions
from gearpulse.operators.baselines import compute_clipped_baselines
from gearpulse.operators.feed import build_flag_timeline, partition_readings_by_turbine
from gearpulse.sources.tables import read_feed, read_table


def damage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each turbine and calendar day with at least two flagged readings."""
    return alerts.compute_window_alerts(
        build_flag_timeline(read_feed(spark, data_dir))
    ).drop("window_end")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flags at most 24 hours apart into episodes, so each incident is reported once."""
    return alerts.sessionize_flags(
        build_flag_timeline(read_feed(spark, data_dir).filter(is_flagged()))
    )


def asset_daily_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed to RMS, peak and crest factor per turbine, day and channel."""
    feed = read_feed(spark, data_dir).filter(has_asset() & has_time())
    return vibration.compute_daily_indicators(partition_readings_by_turbine(feed).rows)


def rolling_vibration_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's trailing 24-hour RMS and flag count at every reading."""
    return vibration.compute_rolling_24h_rms(
        build_flag_timeline(read_feed(spark, data_dir))
    )


def degradation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each turbine's RMS trend and estimate when it will reach the alert threshold."""
    return vibration.fit_rms_trend(build_flag_timeline(read_feed(spark, data_dir)))


def clipped_asset_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline RMS per turbine and channel, removing outliers until convergence."""
    feed = read_feed(spark, data_dir).filter(has_asset())
    return compute_clipped_baselines(
        partition_readings_by_turbine(feed).rows, guide=feed
    )


def silent_turbines(
    spark: SparkSession, data_dir: str, min_hours: int = 48
) -> DataFrame:
    """List registered turbines that have no recent usable readings and so cannot raise alerts."""
    assets = get_current_versions(
        read_table(spark, data_dir, "asset_records"), "provider"
    )
    providers = assets.select("asset_id", "provider")
    return quality.find_silent_assets(read_feed(spark, data_dir), providers, min_hours)
