"""Vibration metrics per turbine: daily aggregates, rolling 24-hour RMS and linear trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.aggregates import root_mean_square
from gearpulse.functions.readings import ALERT_CHANNEL, ALERT_LEVEL
from gearpulse.functions.times import date_of, hours
from gearpulse.operators.feed import aggregate_channels
from gearpulse.operators.ordering import (
    reverse_running_sum,
    running_sum,
    with_running_aggregates,
)
from gearpulse.workspace import materialize

# Slopes below this magnitude are floating-point noise and are treated as zero.
FLAT_SLOPE = 1e-9

# Event types emitted per reading for the rolling sums. Timestamp ties sort in this order.
_ENTERS, _EXPIRES, _REPORTS = range(3)


def compute_daily_indicators(readings: DataFrame) -> DataFrame:
    """Compute RMS, peak and crest factor per turbine, date and channel."""

    def build_aggregates(value: Column) -> list[Column]:
        return [root_mean_square(value).alias("rms"), F.max(F.abs(value)).alias("peak")]

    dated_df = readings.withColumn("reading_date", date_of("ts"))
    daily_df = aggregate_channels(
        dated_df, ["asset_id", "reading_date"], build_aggregates
    )
    return daily_df.withColumn("crest_factor", F.try_divide("peak", "rms"))


def compute_daily_energy(timeline: DataFrame) -> DataFrame:
    """Compute the alert channel's count ``n`` and sum of squares ``energy`` per turbine and date."""
    value = F.col(ALERT_CHANNEL)
    return timeline.groupBy("asset_id", date_of("ts").alias("reading_date")).agg(
        F.count("*").alias("n"), F.sum(value * value).alias("energy")
    )


def fit_rms_trend(
    timeline: DataFrame, window_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Fit a rolling linear trend to each turbine's daily RMS and project days to the alert level."""
    day, level = F.col("day"), F.col("level")
    turbine_window = Window.partitionBy("asset_id")
    trailing_window = turbine_window.orderBy(day).rangeBetween(1 - window_days, 0)
    # Count days from each turbine's first date, since large day numbers reduce the fit's precision.
    first_date = F.min("reading_date").over(turbine_window)
    raw_slope = F.regr_slope(level, day).over(trailing_window)
    fitted_level = F.avg(level).over(trailing_window) + raw_slope * (
        day - F.avg(day).over(trailing_window)
    )
    slope = F.col("slope")
    headroom = ALERT_LEVEL - F.col("fitted_level")
    return (
        compute_daily_energy(timeline)
        .withColumn("day", F.datediff("reading_date", first_date))
        .withColumn("level", F.sqrt(F.col("energy") / F.col("n")))
        .select(
            "asset_id",
            "reading_date",
            F.count("*").over(trailing_window).cast("int").alias("n_days"),
            F.when(F.abs(raw_slope) < FLAT_SLOPE, 0.0)
            .otherwise(raw_slope)
            .alias("slope"),
            fitted_level.alias("fitted_level"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn(
            "days_to_limit",
            F.when(headroom <= 0, 0.0).when(slope > 0, headroom / slope),
        )
    )


def compute_rolling_24h_rms(timeline: DataFrame) -> DataFrame:
    """Compute each turbine's trailing 24-hour count, flagged count and RMS at every reading.

    The window covers the current day's readings so far plus the previous day's unexpired readings.
    Each reading is emitted at its own timestamp and again at its expiry 24 hours later, so within
    each turbine and date the window total is a forward running sum plus a reverse running sum.
    Unlike a sliding frame, this takes linear time regardless of the number of readings per day.
    Nothing is subtracted, so a spike leaves no residual floating-point error.
    """
    event_type = F.col("part")
    ts = F.col("ts")
    value = F.col(ALERT_CHANNEL)
    events = (
        materialize(timeline)
        .withColumn("part", F.explode(F.lit([_ENTERS, _EXPIRES, _REPORTS])))
        .withColumn("at", F.when(event_type == _EXPIRES, ts + hours(24)).otherwise(ts))
        .withColumn("date", date_of("at"))
    )
    metrics = {
        "n": F.lit(1),
        "n_flagged": F.col("is_flagged").cast("int"),
        "energy": value * value,
    }
    running_sums = {}
    for name, metric in metrics.items():
        running_sums[f"{name}_today"] = running_sum(
            F.when(event_type == _ENTERS, metric)
        )
        running_sums[f"{name}_yesterday"] = reverse_running_sum(
            F.when(event_type == _EXPIRES, metric)
        )

    def window_total(name: str) -> Column:
        return F.col(f"{name}_today") + F.zeroifnull(f"{name}_yesterday")

    order_cols = ["at", "part", "reading_id"]
    summed_df = with_running_aggregates(
        events, ["asset_id", "date"], order_cols, running_sums, is_stored=True
    )
    return summed_df.filter(event_type == _REPORTS).select(
        "reading_id",
        "asset_id",
        "ts",
        window_total("n").alias("n"),
        window_total("n_flagged").alias("n_flagged"),
        F.sqrt(window_total("energy") / window_total("n")).alias("rms"),
    )
