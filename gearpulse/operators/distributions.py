"""Exact quantiles and derived statistics: Q-Q points, box plots, KS distance and PSI drift.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here readings are
first aggregated to a count per distinct value, and those counts are ranked in slices, so neither
the number of readings nor the number of distinct values is limited by a single executor.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.readings import DAMAGED, HEALTHY
from gearpulse.operators.feed import (
    build_channel_lookup,
    channel_name,
    unpivot_channels,
)
from gearpulse.operators.joins import lookup_join
from gearpulse.operators.ordering import group_sum, running_sum, with_running_aggregates
from gearpulse.workspace import materialize

CLASS_CHANNEL = ("reading_type", "channel")

WHISKER_IQR_FACTOR = 1.5
RANK_STEPS = 256

# Floating-point tolerances: a value on a fence is not an outlier, and near-equal CDF gaps tie.
FENCE_TOLERANCE = 1e-9
GAP_TOLERANCE = 1e-12


def rank_channel_values(
    readings: DataFrame, by: Sequence[str] = ("reading_type",)
) -> DataFrame:
    """Return each distinct finite ``value`` per group and channel with its cumulative count.

    ``n`` is the value's frequency, ``n_up_to`` the count at or below it, ``n_all`` the group total.
    """
    group = [*by, "channel_no"]
    counts = (
        unpivot_channels(readings, by)
        .groupBy(*group, "value")
        .agg(F.count("*").alias("n"))
    )
    rank_aggs = {"n_up_to": running_sum("n"), "n_all": group_sum("n")}
    return with_running_aggregates(counts, group, ["value"], rank_aggs).select(
        "*", channel_name()
    )


def compute_quantiles(
    ranked: DataFrame,
    probabilities: Sequence[float],
    group: Sequence[str] = CLASS_CHANNEL,
) -> DataFrame:
    """Compute the ``quantile`` per group and probability, interpolated at rank ``p * (n - 1)``.

    ``probabilities`` must be ascending; ``point_no`` is their 1-based index. Each value is paired
    only with the probabilities that fall in its rank buckets.
    """
    target_rank = F.col("p") * (F.col("n_all") - 1)
    min_rank = F.col("n_up_to") - F.col("n")
    max_rank = F.col("n_up_to") - 1
    lower, upper = F.min("value"), F.max("value")
    offsets = [
        bisect_left(probabilities, bucket / RANK_STEPS)
        for bucket in range(RANK_STEPS + 2)
    ]
    bucket_offsets = F.expr(f"array{tuple(offsets)}")

    def to_bucket(rank: Column) -> Column:
        fraction = rank / F.greatest(F.col("n_all") - 1, F.lit(1))
        return (
            F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0)) * RANK_STEPS
        ).cast("int")

    start = bucket_offsets[to_bucket(min_rank - 1)]
    end = bucket_offsets[to_bucket(max_rank + 1) + 1]
    return (
        ranked.withColumn(
            "index", F.explode(F.when(start < end, F.sequence(start, end - 1)))
        )
        .withColumn("p", F.lit(list(probabilities))[F.col("index")])
        .filter((F.ceil(target_rank) >= min_rank) & (F.floor(target_rank) <= max_rank))
        .groupBy(*group, (F.col("index") + 1).alias("point_no"), "p")
        .agg(
            (lower + F.max(target_rank - F.floor(target_rank)) * (upper - lower)).alias(
                "quantile"
            )
        )
    )


def qq_points(ranked: DataFrame, n_points: int = 100) -> DataFrame:
    """Compute observed and standard normal quantiles at the midpoints of equal probability bins."""
    probabilities = [(index + 0.5) / n_points for index in range(n_points)]
    normal_quantiles = F.lit([NormalDist().inv_cdf(p) for p in probabilities])
    return compute_quantiles(ranked, probabilities).select(
        *CLASS_CHANNEL,
        "point_no",
        "p",
        F.element_at(normal_quantiles, F.col("point_no")).alias("theoretical"),
        F.col("quantile").alias("observed"),
    )


def compute_quartiles(ranked: DataFrame) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` per class and channel."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    columns = [
        F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
        for name, p in quartiles.items()
    ]
    return (
        compute_quantiles(ranked, list(quartiles.values()))
        .groupBy(*CLASS_CHANNEL)
        .agg(*columns)
    )


def _outlier_side() -> Column:
    """Classify ``value`` as a low or high outlier given ``q1`` and ``q3``; null if neither."""
    margin = (F.col("q3") - F.col("q1")) * WHISKER_IQR_FACTOR
    is_low = F.col("value") < F.col("q1") - margin - FENCE_TOLERANCE
    is_high = F.col("value") > F.col("q3") + margin + FENCE_TOLERANCE
    return F.when(is_low, "low").when(is_high, "high")


def compute_boxplot_stats(ranked: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per class and channel."""
    is_inlier = F.isnull("side")
    inlier_value = F.when(is_inlier, F.col("value"))
    return (
        lookup_join(ranked, compute_quartiles(ranked), CLASS_CHANNEL, "inner")
        .withColumn("side", _outlier_side())
        .groupBy(*CLASS_CHANNEL)
        .agg(
            F.sum("n").alias("n"),
            *[F.first(name).alias(name) for name in ("q1", "median", "q3")],
            F.min(inlier_value).alias("whisker_lo"),
            F.max(inlier_value).alias("whisker_hi"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def find_outliers(
    readings: DataFrame, quartiles: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return channel values outside their class's IQR fences, derived from ``q1`` and ``q3``."""
    values = unpivot_channels(readings, [*keep_cols, "reading_type"]).select(
        "*", channel_name()
    )
    return (
        lookup_join(
            values, quartiles.select(*CLASS_CHANNEL, "q1", "q3"), CLASS_CHANNEL, "inner"
        )
        .withColumn("side", _outlier_side())
        .dropna(subset="side")
        .select(
            *keep_cols, *CLASS_CHANNEL, F.col("value").alias("channel_value"), "side"
        )
    )


def compute_ks_statistic(samples: DataFrame) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic per channel.

    ``at_value`` is the smallest value at which the maximum CDF gap occurs.
    """
    counts = (
        unpivot_channels(samples, ["reading_type"])
        .groupBy("channel_no", "value")
        .agg(
            F.count_if(F.col("reading_type") == HEALTHY).alias("healthy"),
            F.count_if(F.col("reading_type") == DAMAGED).alias("damaged"),
        )
    )
    totals = {
        "healthy_up_to": running_sum("healthy"),
        "damaged_up_to": running_sum("damaged"),
        "healthy_all": group_sum("healthy"),
        "damaged_all": group_sum("damaged"),
    }
    healthy_cdf = F.try_divide("healthy_up_to", "healthy_all")
    damaged_cdf = F.try_divide("damaged_up_to", "damaged_all")
    gaps = with_running_aggregates(counts, ["channel_no"], ["value"], totals).select(
        "channel_no", "value", F.abs(healthy_cdf - damaged_cdf).alias("gap")
    )
    max_gaps = gaps.groupBy("channel_no").agg(F.max("gap").alias("distance"))
    ks_stats = (
        lookup_join(gaps, max_gaps, ["channel_no"], "inner")
        .filter(F.col("gap") >= F.col("distance") - GAP_TOLERANCE)
        .groupBy("channel_no", "distance")
        .agg(F.min("value").alias("at_value"))
    )
    return (
        build_channel_lookup(samples.sparkSession)
        .join(ks_stats, "channel_no", "left")
        .drop("channel_no")
    )


def compute_psi(
    baseline: DataFrame, readings: DataFrame, period: str, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per ``period`` and channel.

    Bin edges are the baseline's quantiles, and both sides use cumulative counts up to each edge.
    Adding a pseudocount of 0.5 to every bin keeps the logarithm finite for empty bins.
    """
    bins = materialize(_quantile_bins(baseline, n_bins))
    values = lookup_join(
        unpivot_channels(readings, [period]), bins.drop("base"), ["channel_no"]
    )
    n = F.count("*")
    cum_counts = [
        n - F.count_if(F.col("value") > F.get("cuts", k)) for k in range(n_bins - 1)
    ]
    observed = values.groupBy(period, "channel_no").agg(
        n.alias("n"), F.array(*cum_counts, n).alias("seen")
    )

    def bin_proportion(cum_counts_col: str, bin_no: Column) -> Column:
        up_to_bin, below_bin, total = (
            F.zeroifnull(F.get(cum_counts_col, index))
            for index in (bin_no, bin_no - 1, n_bins - 1)
        )
        return (up_to_bin - below_bin + 0.5) / (total + n_bins / 2)

    def add_psi_term(acc: Column, bin_no: Column) -> Column:
        actual = bin_proportion("seen", bin_no)
        expected = bin_proportion("base", bin_no)
        return acc + (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(F.lit(list(range(n_bins))), F.lit(0.0), add_psi_term).alias("psi")
    return observed.join(bins, "channel_no", "left").select(
        period, channel_name(), "n", psi
    )


def _quantile_bins(baseline: DataFrame, n_bins: int) -> DataFrame:
    """Compute equal-frequency bin edges (``cuts``) and cumulative counts (``base``) per channel."""

    def values_at_edges(column: str) -> list[Column]:
        conditions = [f"n_up_to * {n_bins:d} >= n_all * {k}" for k in range(1, n_bins)]
        return [
            F.expr(f"min({column}) FILTER (WHERE {condition})")
            for condition in conditions
        ]

    return (
        rank_channel_values(baseline, by=[])
        .groupBy("channel_no")
        .agg(
            F.array(*values_at_edges("value")).alias("cuts"),
            F.array(*values_at_edges("n_up_to"), F.max("n_all")).alias("base"),
        )
    )
