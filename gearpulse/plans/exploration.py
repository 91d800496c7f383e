"""Jobs that profile the channel distributions of healthy and damaged gearboxes.

Fleet jobs deduplicate labelled readings. An invalid value is excluded from its own channel only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.readings import has_asset, has_label, has_time
from gearpulse.functions.times import date_of
from gearpulse.operators import distributions, profiles
from gearpulse.operators.distributions import CLASS_CHANNEL, rank_channel_values
from gearpulse.operators.feed import (
    deduplicate_readings,
    partition_readings_by_turbine,
    with_clean_label,
)
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.tables import read_feed, read_samples
from gearpulse.workspace import materialize, run_steps_concurrently


def _read_labelled_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_readings(read_feed(spark, data_dir), has_label())


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the samples by class and channel, and write the chart data tables.

    Writes ``summary``, ``histogram``, ``qq_points``, ``box_ranges`` and ``outliers``. Returns an
    overview that joins the stored summary and box plot statistics.
    """
    outputs = OutputStore(spark, output_dir)
    samples = read_samples(spark, data_dir)

    def write_quantile_tables() -> DataFrame:
        ranked = materialize(rank_channel_values(samples))
        stored_tables = outputs.write_all(
            box_ranges=distributions.compute_boxplot_stats(ranked),
            qq_points=distributions.qq_points(ranked),
        )
        outputs.write(
            "outliers",
            distributions.find_outliers(samples, stored_tables["box_ranges"], ["id"]),
        )
        return stored_tables["box_ranges"]

    summary, boxplot_stats, _ = run_steps_concurrently(
        spark,
        lambda: outputs.report("summary", profiles.describe_channels(samples)),
        write_quantile_tables,
        lambda: outputs.write("histogram", profiles.compute_histogram(samples)),
    )
    return summary.join(
        boxplot_stats.drop("n", "whisker_lo", "whisker_hi"), list(CLASS_CHANNEL)
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per raw label to show class imbalance and inconsistent spellings."""
    return profiles.count_labels(read_feed(spark, data_dir))


def describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of the fleet's channels by class."""
    return profiles.describe_channels(_read_labelled_fleet(spark, data_dir))


def channel_spread_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by the ratio of their standard deviation in damaged to healthy samples."""
    return profiles.rank_channels_by_spread(read_samples(spark, data_dir))


def histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of the samples on 40 shared equal-width bins per channel."""
    return profiles.compute_histogram(read_samples(spark, data_dir))


def qq_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100 exact normal Q-Q points per class and channel of the samples."""
    return distributions.qq_points(rank_channel_values(read_samples(spark, data_dir)))


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's exact quartiles, whiskers and outlier counts per class and channel."""
    return distributions.compute_boxplot_stats(
        rank_channel_values(_read_labelled_fleet(spark, data_dir))
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's channel values that lie outside the box plot fences of their class."""
    quartiles = distributions.compute_quartiles(
        rank_channel_values(_read_labelled_fleet(spark, data_dir))
    )
    # Outliers are rare, so deduplicating them is cheaper than deduplicating the whole feed.
    feed = with_clean_label(read_feed(spark, data_dir))
    outliers = distributions.find_outliers(
        feed, quartiles, ["reading_id", "asset_id"]
    ).distinct()
    return outliers.select(
        "reading_id", "channel", "asset_id", "reading_type", "channel_value", "side"
    )


def class_distance_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between classes, and its location, per channel."""
    return distributions.compute_ks_statistic(read_samples(spark, data_dir))


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the fleet's channels, per class."""
    return profiles.compute_pairwise_correlation(_read_labelled_fleet(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet channel's daily population stability index against the training samples."""
    readings = deduplicate_readings(read_feed(spark, data_dir), has_time())
    readings_with_date = readings.withColumn("reading_date", date_of("ts"))
    return distributions.compute_psi(
        read_samples(spark, data_dir), readings_with_date, "reading_date"
    )


def approx_quantiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's percentiles per class and channel, with at most 0.1% rank error."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    quantiles = profiles.sketch_salted_quantiles(
        _read_labelled_fleet(spark, data_dir),
        ["reading_type"],
        probabilities,
        rank_error=0.001,
    )
    exploded = quantiles.select(
        "*", F.posexplode("estimates").alias("index", "estimate")
    )
    return exploded.select(
        *CLASS_CHANNEL, (F.col("index") + 1).alias("pct"), "n", "estimate"
    )


def approx_asset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per turbine and channel, with at most 0.5% rank error."""
    probabilities = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    readings = partition_readings_by_turbine(
        read_feed(spark, data_dir).filter(has_asset())
    )
    quantiles = profiles.sketch_sliced_quantiles(
        readings, list(probabilities.values()), rank_error=0.005
    )
    quantile_cols = [
        F.get("estimates", index).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return quantiles.select(
        "asset_id", "channel", "n", "min_value", *quantile_cols, "max_value"
    )
