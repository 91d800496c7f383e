"""Estimate each turbine's baseline vibration RMS without labels by iterative outlier clipping."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS
from gearpulse.operators.feed import aggregate_channels, channel_name, unpivot_channels
from gearpulse.operators.joins import lookup_join
from gearpulse.workspace import materialize, materialize_and_measure

CLIP_FACTOR = 3.0
MAX_COLLECTED_READINGS = 50_000

_SENSOR_KEY = ["asset_id", "channel"]
_RESULT_COLUMNS = [*_SENSOR_KEY, "n", "n_kept", "baseline_rms", "n_rounds"]


def compute_clipped_baselines(
    readings: DataFrame,
    max_gathered: int = MAX_COLLECTED_READINGS,
    guide: DataFrame | None = None,
) -> DataFrame:
    """Compute the RMS per turbine and channel, dropping amplitudes above 3x RMS until convergence.

    Turbines with at most ``max_gathered`` readings are collected into one array per channel and
    clipped in a single step. Those with more (hot keys) are never collected: each iteration is a
    distributed aggregation. If given, ``guide`` is used to detect hot keys. It should be cheaper
    to scan than ``readings`` and must have at least as many rows per turbine.
    """
    readings, count_source_df = readings.select("asset_id", *CHANNELS), (
        readings if guide is None else guide
    )
    assets_df = count_source_df.groupBy("asset_id").agg(
        (F.count("*") > max_gathered).alias("is_busy")
    )
    hot_keys_df, n_hot_keys = materialize_and_measure(
        assets_df.filter("is_busy"), F.count("*")
    )
    if not n_hot_keys:
        return _clip_collected(readings)
    tagged_df = lookup_join(materialize(readings), hot_keys_df, ["asset_id"])
    low_volume_baselines_df = _clip_collected(tagged_df.filter(F.isnull("is_busy")))
    return low_volume_baselines_df.unionByName(
        _clip_distributed(tagged_df.filter("is_busy"))
    )


def _clip_collected(readings: DataFrame) -> DataFrame:
    def build_state(inliers: Column, n_rounds: Column) -> Column:
        sum_of_squares = F.aggregate(inliers, F.lit(0.0), lambda acc, x: acc + x * x)
        return F.struct(
            F.size(inliers).cast("bigint").alias("n_kept"),
            F.sqrt(sum_of_squares / F.size(inliers)).alias("baseline_rms"),
            F.array_max(inliers).alias("peak"),
            n_rounds.alias("n_rounds"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        threshold = state["baseline_rms"] * CLIP_FACTOR
        inliers = F.filter("sizes", lambda x: x <= threshold)
        return F.when(
            state["peak"] > threshold, build_state(inliers, state["n_rounds"] + 1)
        ).otherwise(state)

    collected_df = aggregate_channels(
        readings,
        ["asset_id"],
        lambda value: [F.collect_list(F.abs(value)).alias("sizes")],
    )
    # Every iteration before convergence drops a value, so one iteration per value is enough.
    final_state = F.aggregate("sizes", build_state(F.col("sizes"), F.lit(0)), clip_once)
    return collected_df.select(
        *_SENSOR_KEY, "n", F.inline(F.array(final_state))
    ).select(_RESULT_COLUMNS)


def _clip_distributed(readings: DataFrame) -> DataFrame:
    amplitude, count = F.col("size"), F.col("count")
    histogram_df = materialize(
        unpivot_channels(readings, ["asset_id"])
        .groupBy("asset_id", "channel_no", F.abs("value").alias("size"))
        .count()
        .select("asset_id", channel_name(), amplitude, count)
    )
    is_inlier = amplitude <= F.col("limit")
    n_inliers = F.sum(F.when(is_inlier, count))
    rms = F.sqrt(F.sum(F.when(is_inlier, amplitude * amplitude * count)) / n_inliers)
    has_outliers = F.max(F.when(is_inlier, amplitude)) > rms * CLIP_FACTOR

    with_threshold_df = histogram_df.withColumns(
        {"limit": F.lit(math.inf), "n_rounds": F.lit(0)}
    )
    while True:
        state_df, n_unconverged = materialize_and_measure(
            with_threshold_df.groupBy(_SENSOR_KEY).agg(
                F.sum(count).alias("n"),
                n_inliers.alias("n_kept"),
                rms.alias("baseline_rms"),
                (F.max("n_rounds") + has_outliers.cast("int")).alias("n_rounds"),
                F.least(F.max("limit"), rms * CLIP_FACTOR).alias("limit"),
                has_outliers.alias("drops_more"),
            ),
            F.count_if("drops_more"),
        )
        if not n_unconverged:
            return state_df.select(_RESULT_COLUMNS)
        with_threshold_df = lookup_join(
            histogram_df,
            state_df.select(*_SENSOR_KEY, "limit", "n_rounds"),
            _SENSOR_KEY,
            "inner",
        )
