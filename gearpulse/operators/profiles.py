"""Channel statistics built from mergeable aggregates: moments, histograms and quantile sketches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.aggregates import sample_stddev, has_multiple_values
from gearpulse.functions.readings import (
    CHANNELS,
    DAMAGED,
    HEALTHY,
    finite_or_null,
    is_finite,
)
from gearpulse.operators.feed import (
    aggregate_channels,
    build_channel_lookup,
    channel_name,
    unpivot_channels,
)
from gearpulse.operators.ordering import IS_SLICED, SLICE, SlicedRows

SKETCH_SALTS = 256


def count_labels(readings: DataFrame) -> DataFrame:
    """Count non-null labels (``n``) and rows (``n_rows``) per raw label value."""
    counts = F.count("reading_type").alias("n"), F.count("*").alias("n_rows")
    return readings.groupBy("reading_type").agg(*counts)


def _min_max(value: Column) -> list[Column]:
    return [F.min(value).alias("min_value"), F.max(value).alias("max_value")]


def describe_channels(
    readings: DataFrame, group_cols: Sequence[str] = ("reading_type",)
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max per group and channel in one pass."""

    def build_aggregates(value: Column) -> list[Column]:
        moments = F.avg(value).alias("mean"), sample_stddev(value).alias("stddev")
        return [*moments, *_min_max(value)]

    return aggregate_channels(readings, group_cols, build_aggregates)


def rank_channels_by_spread(samples: DataFrame) -> DataFrame:
    """Rank all channels by their damaged-to-healthy standard deviation ratio, highest first."""

    def stddev_for_label(reading_type: str) -> Column:
        return F.max(F.when(F.col("reading_type") == reading_type, F.col("stddev")))

    stddevs = (
        describe_channels(samples)
        .groupBy("channel")
        .agg(
            stddev_for_label(HEALTHY).alias("stddev_healthy"),
            stddev_for_label(DAMAGED).alias("stddev_damaged"),
        )
    )
    rank_window = Window.orderBy(F.desc_nulls_last("spread_ratio"), "channel")
    return (
        build_channel_lookup(samples.sparkSession)
        .drop("channel_no")
        .join(stddevs, "channel", "left")
        .withColumn("spread_ratio", F.try_divide("stddev_damaged", "stddev_healthy"))
        .withColumn("spread_rank", F.row_number().over(rank_window))
    )


def compute_histogram(samples: DataFrame, n_bins: int = 40) -> DataFrame:
    """Return non-empty bins per class and channel; classes share each channel's equal-width bins."""
    finite_cols = [finite_or_null(channel) for channel in CHANNELS]
    bounds = samples.agg(
        F.array(*map(F.min, finite_cols)), F.array(*map(F.max, finite_cols))
    ).first()
    lo, hi = (
        F.get(F.lit(values).cast("array<double>"), "channel_no") for values in bounds
    )
    bin_width = (hi - lo) / n_bins
    bin_no = F.col("bin_no")
    raw_bin_no = F.zeroifnull(F.floor(F.try_divide(F.col("value") - lo, bin_width)))
    class_size = F.sum("n").over(Window.partitionBy("reading_type", "channel_no"))
    return (
        unpivot_channels(samples, ["reading_type"])
        .groupBy(
            "reading_type",
            "channel_no",
            F.least(raw_bin_no, F.lit(n_bins - 1)).alias("bin_no"),
        )
        .agg(F.count("*").alias("n"))
        .select(
            "reading_type",
            channel_name(),
            bin_no.cast("int"),
            (lo + bin_no * bin_width).alias("bin_lo"),
            (lo + (bin_no + 1) * bin_width).alias("bin_hi"),
            "n",
            (F.col("n") / class_size).alias("share"),
        )
    )


def compute_pairwise_correlation(readings: DataFrame) -> DataFrame:
    """Compute Pearson correlation per class and channel pair, over rows where both are finite."""
    pairs = list(combinations(CHANNELS, 2))
    structs_sql = ", ".join(f"struct({a} AS x, {b} AS y)" for a, b in pairs)
    pairs_df = readings.select(
        "reading_type", F.posexplode(F.expr(f"array({structs_sql})"))
    )
    both_finite = is_finite("x", "y")
    masked_df = pairs_df.select("reading_type", "pos", "col.*").withColumns(
        {"x": F.when(both_finite, F.col("x")), "y": F.when(both_finite, F.col("y"))}
    )
    x, y = F.col("x"), F.col("y")
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped_corr = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    channels_a, channels_b = map(list, zip(*pairs))
    return (
        masked_df.groupBy("reading_type", "pos")
        .agg(
            F.count(x).alias("n"),
            F.when(has_multiple_values(x) & has_multiple_values(y), clamped_corr).alias(
                "correlation"
            ),
        )
        .select(
            "reading_type",
            F.get(F.lit(channels_a), "pos").alias("channel_a"),
            F.get(F.lit(channels_b), "pos").alias("channel_b"),
            "n",
            "correlation",
        )
    )


def sketch_quantiles(
    readings: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute quantile ``estimates`` and the exact count, min and max per group and channel.

    Each estimate is a value from the group whose rank is off by at most ``rank_error`` times the
    count. Partitions are sketched independently, so this scales to groups of any size.
    """
    probabilities_col = _double_array_literal(probabilities)
    accuracy = round(2 / rank_error)

    def build_aggregates(value: Column) -> list[Column]:
        return [
            *_min_max(value),
            F.percentile_approx(value, probabilities_col, accuracy).alias("estimates"),
        ]

    return aggregate_channels(readings, group_cols, build_aggregates)


def sketch_salted_quantiles(
    readings: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Like :func:`sketch_quantiles`, for a few groups that each span many input partitions.

    Sketches are merged into ``SKETCH_SALTS`` salt buckets, each of which is reduced to evenly spaced
    quantiles. These points, weighted by bucket size, approximate the whole group's distribution.
    The ``rank_error`` budget is split equally between the sketches and the point spacing.
    """
    n_points = math.ceil(1 / rank_error)
    midpoints = [(i + 0.5) / n_points for i in range(n_points)]
    salted_df = readings.withColumn("salt", F.spark_partition_id() % SKETCH_SALTS)
    weighted_quantiles = F.percentile(
        "point", _double_array_literal(probabilities), F.col("n")
    )
    return (
        sketch_quantiles(salted_df, [*group_cols, "salt"], midpoints, rank_error / 2)
        .select("*", F.posexplode("estimates").alias("place", "point"))
        .groupBy(*group_cols, "channel")
        .agg(
            F.sum(F.when(F.col("place") == 0, F.col("n"))).alias("n"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            weighted_quantiles.alias("estimates"),
        )
    )


def sketch_sliced_quantiles(
    sliced: SlicedRows, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Sketch unsliced groups within their partitions and sliced groups with salted aggregation."""
    df, group_cols = sliced.rows, sliced.group
    unsliced_quantiles = sketch_quantiles(
        df.filter(~F.col(IS_SLICED)), [*group_cols, SLICE], probabilities, rank_error
    )
    if not sliced.cuts:
        return unsliced_quantiles.drop(SLICE)
    sliced_quantiles = sketch_salted_quantiles(
        df.filter(IS_SLICED), group_cols, probabilities, rank_error
    )
    return unsliced_quantiles.drop(SLICE).unionByName(sliced_quantiles)


def _double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array from a single string, because one literal per value is slow to plan."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")
