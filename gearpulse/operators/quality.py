"""Data quality checks for the feed: validation, gaps, late arrivals and stuck sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.readings import (
    CHANNELS,
    non_finite_channels,
    finite_or_null,
    has_all_channels,
    has_asset,
    has_time,
    is_usable,
    rejection_reason,
)
from gearpulse.functions.times import hours, seconds_between
from gearpulse.operators.feed import partition_readings_by_turbine
from gearpulse.operators.ordering import IS_SLICED, SLICE, SlicedRows
from gearpulse.workspace import materialize

ACCEPTED = "accepted"


def with_validation_outcome(readings: DataFrame) -> DataFrame:
    """Add ``outcome`` (accepted or the rejection reason) and the ``bad_channels`` list."""
    outcome = F.coalesce(rejection_reason(), F.lit(ACCEPTED))
    return readings.withColumns(
        {"outcome": outcome, "bad_channels": non_finite_channels()}
    )


def compute_feed_quality(feed: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Count delivered, distinct, invalid and late readings, and find the longest gap per turbine."""
    is_late = F.col("sent_at") > F.col("ts") + hours(late_after_hours)
    quality_flags = {"has_bad_channel": ~has_all_channels(), "is_late": is_late}
    sliced = partition_readings_by_turbine(feed.withColumns(quality_flags))
    counts = {
        "n_rows": F.sum("deliveries"),
        "n_readings": F.count("*"),
        "n_no_time": F.count_if(F.isnull("ts")),
        "n_bad_channel": F.count_if("has_bad_channel"),
        "n_late": F.count_if("is_late"),
    }
    slice_stats = (
        sliced.rows.withColumn("previous_ts", F.lag("ts").over(sliced.window()))
        .groupBy("asset_id", SLICE)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(seconds_between(F.col("previous_ts"), F.col("ts"))).alias(
                "gap_within"
            ),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    prev_slice_end = F.lag("last_ts").over(
        Window.partitionBy("asset_id").orderBy(SLICE)
    )
    return (
        slice_stats.withColumn(
            "gap_before", seconds_between(prev_slice_end, F.col("first_ts"))
        )
        .groupBy("asset_id")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.max(F.greatest("gap_within", "gap_before")).alias("max_gap_seconds"),
        )
    )


def find_silent_assets(feed: DataFrame, assets: DataFrame, min_hours: int) -> DataFrame:
    """Return the ``assets`` with no usable reading within ``min_hours`` of the feed's latest one.

    ``last_ts`` and ``silent_hours`` are null for turbines that never sent a usable reading.
    Duplicates cannot change a maximum, so the feed is aggregated per turbine without deduplication.
    """
    latest_ts_df = (
        feed.filter(is_usable()).groupBy("asset_id").agg(F.max("ts").alias("last_ts"))
    )
    last_seen_df = materialize(latest_ts_df)
    max_feed_ts = last_seen_df.agg(F.max("last_ts")).scalar()
    return (
        assets.join(last_seen_df, "asset_id", "left")
        .withColumn(
            "silent_hours", seconds_between(F.col("last_ts"), max_feed_ts) / 3600
        )
        .filter(F.isnull("last_ts") | (F.col("silent_hours") > min_hours))
    )


def find_flatline_runs(feed: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least ``min_length`` readings in which a sensor reports the same value.

    Non-finite values are ignored. Runs are detected within time slices, then merged with adjacent
    runs across slice boundaries.
    """
    if min_length < 2:
        raise ValueError("It takes at least two readings to repeat a value.")
    finite_df = feed.withColumns(
        {channel: finite_or_null(channel) for channel in CHANNELS}
    )
    slice_runs = _find_runs_within_slices(
        partition_readings_by_turbine(finite_df.filter(has_asset() & has_time()))
    )
    candidates = slice_runs.filter(F.col("at_edge") | (F.col("n") >= min_length))
    return _merge_runs_across_slices(candidates).filter(F.col("n") >= min_length)


def _find_runs_within_slices(sliced: SlicedRows) -> DataFrame:
    """Find runs that repeat a value or touch a slice boundary, using one sort for all channels."""
    slice_window = sliced.window()
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def adjacent_value(func_name: str, channel: str) -> Column:
        return (
            F.expr(f"{func_name}({channel}) IGNORE NULLS")
            .over(slice_window)
            .alias(f"{func_name}_{channel}")
        )

    def build_channel_struct(channel: str) -> Column:
        return F.struct(
            F.lit(channel).alias("channel"),
            F.col(channel).alias("value"),
            F.col(f"lag_{channel}").alias("before"),
            F.col(f"lead_{channel}").alias("after"),
            F.count_if(F.col(channel) != F.col(f"lag_{channel}"))
            .over(running_window)
            .alias("run_no"),
        )

    lag_lead_cols = [
        adjacent_value(func_name, channel)
        for channel in CHANNELS
        for func_name in ("lag", "lead")
    ]
    id_cols = ["asset_id", SLICE, IS_SLICED, "ts", "reading_id"]
    value = F.col("value")
    prev_value = F.col("before")
    next_value = F.col("after")
    at_boundary = F.col(IS_SLICED) & (prev_value.isNull() | next_value.isNull())
    is_run_start = ~value.eqNullSafe(prev_value)
    # Nearly all values differ from both neighbours, so filter them out before aggregating.
    return (
        sliced.rows.select("*", *lag_lead_cols)
        .select(
            *id_cols, F.array(*map(build_channel_struct, CHANNELS)).alias("entries")
        )
        .select(*id_cols, F.inline("entries"))
        .filter(
            value.isNotNull()
            & ((value == prev_value) | (value == next_value) | at_boundary)
        )
        .groupBy("asset_id", SLICE, "channel", "run_no")
        .agg(
            F.max(F.when(is_run_start, F.col("reading_id"))).alias("first_reading_id"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n"),
            F.max(value).alias("value"),
            F.bool_or(at_boundary).alias("at_edge"),
        )
    )


def _merge_runs_across_slices(slice_runs: DataFrame) -> DataFrame:
    """Merge adjacent runs with the same value across slice boundaries.

    Only boundary runs, at most two per slice, share a window partition.
    """
    interior_run_key = F.when(~F.col("at_edge"), F.col("first_reading_id"))
    partition_cols = ["asset_id", "channel", "own_partition"]
    run_window = Window.partitionBy(partition_cols).orderBy(SLICE, "run_no")
    is_same_value = F.col("value").eqNullSafe(F.lag("value").over(run_window))
    return (
        slice_runs.withColumn("own_partition", interior_run_key)
        .withColumn("opens", ~(is_same_value & (F.col("run_no") == 0)))
        .withColumn("run", F.count_if("opens").over(run_window))
        .groupBy(*partition_cols, "run")
        .agg(
            F.max(F.when(F.col("opens"), F.col("first_reading_id"))).alias(
                "first_reading_id"
            ),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n").alias("n"),
            F.max("value").alias("frozen_value"),
        )
        .drop("own_partition", "run")
    )
