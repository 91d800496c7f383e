"""Derive alerts, episodes and service priorities from flagged readings.

A *timeline* is a table of deduplicated readings with ``reading_id``, ``asset_id``, ``ts``, the
alert channel and ``is_flagged``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gearpulse.functions.readings import MIN_FLAGS, amplitude
from gearpulse.functions.times import hours, seconds_between
from gearpulse.operators.joins import lookup_join
from gearpulse.operators.ordering import SLICE, slice_groups
from gearpulse.workspace import materialize


def flag_counts() -> list[Column]:
    """Return aggregate expressions for the total (``n``) and flagged (``n_flagged``) row counts."""
    return [F.count("*").alias("n"), F.count_if("is_flagged").alias("n_flagged")]


def compute_window_alerts(
    timeline: DataFrame,
    window_duration: str = "24 hours",
    slide: str | None = None,
    min_flags: int = MIN_FLAGS,
) -> DataFrame:
    """Return one row per turbine and time window with at least ``min_flags`` flagged readings.

    Supports both batch and streaming DataFrames.
    """
    return (
        timeline.groupBy("asset_id", F.window("ts", window_duration, slide))
        .agg(*flag_counts())
        .filter(F.col("n_flagged") >= min_flags)
        .select(
            "asset_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n",
            "n_flagged",
        )
    )


def sessionize_flags(flagged_df: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Sessionize each turbine's flagged readings into episodes, dropping single-flag sessions.

    ``notify_ts`` is the time of an episode's second flag. To limit skew, flags are sessionized
    within time slices first, so only a turbine's partial sessions, not all its readings, are
    shuffled to a single task.
    """

    def assign_session_ids(
        df: DataFrame, window: WindowSpec, start_col: str, end_col: str
    ) -> DataFrame:
        is_within_gap = F.col(start_col) <= F.lag(end_col).over(window) + hours(
            max_gap_hours
        )
        boundaries_df = df.withColumn("opens", ~F.coalesce(is_within_gap, F.lit(False)))
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return boundaries_df.withColumn(
            "chain", F.count_if("opens").over(cumulative_window)
        )

    peaks_df = flagged_df.select(
        "asset_id", "ts", "reading_id", amplitude().alias("peak")
    )
    sliced = slice_groups(peaks_df, ["asset_id"], ["ts", "reading_id"])
    partial_sessions_df = (
        assign_session_ids(sliced.rows, sliced.window(), "ts", "ts")
        .groupBy("asset_id", SLICE, "chain")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.min(F.when(~F.col("opens"), F.col("ts"))).alias("second_ts"),
            F.count("*").alias("n_flagged"),
            F.max("peak").alias("peak"),
        )
    )
    asset_window = Window.partitionBy("asset_id").orderBy(SLICE, "start_ts")
    candidate_notify_ts = F.when(F.col("opens"), F.col("second_ts")).otherwise(
        F.col("start_ts")
    )
    return (
        assign_session_ids(partial_sessions_df, asset_window, "start_ts", "end_ts")
        .groupBy("asset_id", "chain")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min(candidate_notify_ts).alias("notify_ts"),
            F.sum("n_flagged").alias("n_flagged"),
            F.max("peak").alias("peak"),
        )
        .dropna(subset="notify_ts")
        .drop("chain")
    )


def rank_assets_for_service(timeline: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` turbines by share of flagged readings, breaking ties by ``asset_id``."""
    priority_order = [F.desc("flagged_share"), F.asc("asset_id")]
    first_flag_ts = F.min(F.when(F.col("is_flagged"), F.col("ts")))
    return (
        timeline.groupBy("asset_id")
        .agg(*flag_counts(), first_flag_ts.alias("first_flag_ts"))
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n"))
        .orderBy(priority_order)
        .limit(top_n)
        .withColumn(
            "priority_rank", F.row_number().over(Window.orderBy(priority_order))
        )
        .select(
            "asset_id",
            "priority_rank",
            "n",
            "n_flagged",
            "flagged_share",
            "first_flag_ts",
        )
    )


def compute_detection_delays(readings: DataFrame, lead_hours: int = 72) -> DataFrame:
    """Compute the detection delay and count missed readings and early flags per damaged turbine.

    ``readings`` must have ``asset_id``, ``ts``, ``label`` and ``is_flagged``. Onset and detection
    times are aggregated and joined back, which avoids sorting or collecting a turbine's readings.
    """
    events_df = materialize(readings.select("asset_id", "ts", "label", "is_flagged"))
    ts = F.col("ts")
    is_damaged = F.col("label") == 1
    is_flagged = F.col("is_flagged")
    onset_ts = F.col("first_damaged_ts")
    first_flag_ts = F.col("first_flag_ts")

    onsets_df = (
        events_df.filter(is_damaged)
        .groupBy("asset_id")
        .agg(F.min(ts).alias("first_damaged_ts"))
    )
    is_early_flag = is_flagged & (ts < onset_ts) & (ts >= onset_ts - hours(lead_hours))
    detections_df = (
        lookup_join(events_df, onsets_df, ["asset_id"], "inner")
        .groupBy("asset_id", onset_ts)
        .agg(F.min(F.when(is_flagged & (ts >= onset_ts), ts)).alias("first_flag_ts"))
    )
    return (
        lookup_join(events_df, detections_df, ["asset_id"], "inner")
        .groupBy("asset_id", onset_ts, first_flag_ts)
        .agg(
            (seconds_between(onset_ts, first_flag_ts) / 3600).alias("delay_hours"),
            F.count_if(
                is_damaged & (first_flag_ts.isNull() | (ts < first_flag_ts))
            ).alias("n_missed"),
            F.count_if(is_early_flag).alias("n_early_flags"),
        )
    )
