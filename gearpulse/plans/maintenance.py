"""Maintenance planning jobs: service priority, scheduling and effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.readings import has_asset, has_label, has_time
from gearpulse.functions.times import hours
from gearpulse.ml import prognosis
from gearpulse.operators import outages, servicing
from gearpulse.operators.alerts import rank_assets_for_service
from gearpulse.operators.assets import get_service_dates, with_current_record
from gearpulse.operators.feed import (
    deduplicate_readings,
    build_flag_timeline,
    filter_alertable_readings,
    partition_readings_by_turbine,
    with_clean_label,
)
from gearpulse.sources.tables import read_feed, read_table


def _read_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_service_dates(read_table(spark, data_dir, "asset_records"))


def _read_turbine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_readings = read_feed(spark, data_dir).filter(has_asset() & has_time())
    return partition_readings_by_turbine(with_clean_label(valid_readings)).rows


def maintenance_priority(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Return the top 20 turbines to service, ranked by their recent share of flagged readings."""
    feed = read_feed(spark, data_dir)
    cutoff_ts = (
        filter_alertable_readings(feed)
        .agg(F.max("ts") - hours(24 * lookback_days))
        .scalar()
    )
    return rank_assets_for_service(
        build_flag_timeline(feed.filter(F.col("ts") > cutoff_ts))
    )


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMS vibration in the week before and the week after each service."""
    timeline = build_flag_timeline(read_feed(spark, data_dir))
    return servicing.compute_service_effects(
        timeline, _read_service_dates(spark, data_dir)
    )


def damage_by_service_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the damage rate by time since the last service, in 90-day buckets."""
    labelled = deduplicate_readings(
        read_feed(spark, data_dir), has_asset(), has_time(), has_label()
    )
    return servicing.compute_damage_rate_by_age(
        labelled, _read_service_dates(spark, data_dir)
    )


def damage_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for each day, which still-healthy turbines will show damage within three days."""
    return prognosis.predict_damage_onset(_read_turbine_readings(spark, data_dir))


def remaining_life_forecast(
    spark: SparkSession, data_dir: str, window_days: int = 7, risk: float = 0.1
) -> DataFrame:
    """Estimate each turbine's days until damage and propose a maintenance window.

    The window starts after the feed's last day and ends when the damage probability reaches ``risk``.
    Overdue turbines are flagged, as are estimates that exceed the longest observed lifetime.
    """
    readings = _read_turbine_readings(spark, data_dir)
    return prognosis.plan_maintenance_windows(
        readings, _read_service_dates(spark, data_dir), window_days, risk
    )


def downtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, repairs, downtime and repair times per month and gearbox manufacturer.

    An outage runs from a logged failure to its repair, or to the end of the log. The manufacturer
    comes from the turbine's current record, uppercased; unknown manufacturers form their own group.
    """
    service_log = read_table(spark, data_dir, "service_log")
    manufacturer_col = "gearbox_manufacturer"
    records = read_table(spark, data_dir, "asset_records")
    enriched = with_current_record(
        outages.find_outages(service_log), records, manufacturer_col
    )
    end_of_log = service_log.agg(F.max("event_at")).scalar()
    return outages.compute_monthly_downtime(
        enriched.withColumn(manufacturer_col, F.upper(manufacturer_col)),
        end_of_log,
        manufacturer_col,
    )
