"""Effects of servicing on gearboxes. Readings are aggregated by turbine and day before any join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.times import date_of
from gearpulse.operators.joins import as_of_join
from gearpulse.operators.vibration import compute_daily_energy


def compute_service_effects(
    timeline: DataFrame, services: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare vibration RMS in the days before and after each service, excluding the service date."""
    offsets = [offset for offset in range(-window_days, window_days + 1) if offset]
    service_windows = services.withColumn(
        "offset", F.explode(F.lit(offsets))
    ).withColumn("reading_date", F.date_add("service_date", "offset"))
    periods = {"before": F.col("offset") < 0, "after": F.col("offset") > 0}

    def sum_for_period(col_name: str, period: str) -> Column:
        return F.sum(F.when(periods[period], F.col(col_name)))

    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    return (
        service_windows.hint("merge")
        .join(compute_daily_energy(timeline), ["asset_id", "reading_date"])
        .groupBy("asset_id", "service_date")
        .agg(
            *[
                F.zeroifnull(sum_for_period("n", period)).alias(f"n_{period}")
                for period in periods
            ],
            *[
                F.sqrt(
                    sum_for_period("energy", period) / sum_for_period("n", period)
                ).alias(f"rms_{period}")
                for period in periods
            ],
        )
        .withColumn("rms_ratio", F.try_divide("rms_after", "rms_before"))
    )


def with_service_age(
    daily_df: DataFrame, services: DataFrame, as_recorded: bool = False
) -> DataFrame:
    """Add ``service_age``, the days since the last service strictly before ``reading_date``.

    If ``as_recorded`` is true, only services recorded by that date are considered.
    """
    effective_services = services.withColumn(
        "counts_from", F.date_add("service_date", 1)
    )
    if as_recorded:
        recorded_services = effective_services.withColumn(
            "counts_from", F.greatest("counts_from", "recorded_on")
        )
        running_window = Window.partitionBy("asset_id").orderBy("counts_from")
        effective_services = recorded_services.withColumn(
            "service_date", F.max("service_date").over(running_window)
        )
    joined_df = as_of_join(
        daily_df, effective_services, "asset_id", "reading_date", ["counts_from"]
    )
    service_age = F.datediff("reading_date", "service_date")
    return joined_df.select(*daily_df.columns, service_age.alias("service_age"))


def compute_damage_rate_by_age(
    labelled_readings: DataFrame, services: DataFrame, bucket_days: int = 90
) -> DataFrame:
    """Compute the damage rate per service age bucket; a null bucket means no prior service."""
    daily_counts = labelled_readings.groupBy(
        "asset_id", date_of("ts").alias("reading_date")
    ).agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_damaged"))
    age = F.col("service_age")
    return (
        with_service_age(daily_counts, services)
        .groupBy((age - age % bucket_days).alias("age_from_days"))
        .agg(
            F.sum("n").alias("n_readings"),
            F.count_distinct("asset_id").alias("n_assets"),
            F.sum("n_damaged").alias("n_damaged"),
        )
        .withColumn("damaged_share", F.col("n_damaged") / F.col("n_readings"))
    )
