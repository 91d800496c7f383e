"""Derive gearbox outages, downtime metrics and reading labels from the service log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.readings import DAMAGED, HEALTHY
from gearpulse.functions.times import date_of, seconds_between
from gearpulse.operators.ordering import reverse_running_min, with_running_aggregates

FAILURE, REPAIR = "FAILURE", "REPAIR"


def find_outages(service_log: DataFrame) -> DataFrame:
    """Return one row per outage with ``failure_id``, ``opened_at`` and ``closed_at``.

    A failure opens an outage unless one is already open, and a repair closes it; ``closed_at`` is
    null until then. Failures with the same next repair therefore form one outage, which starts at
    the earliest of them. Each turbine's events are ordered by timestamp, then event ID.
    ``service_log`` must be a stored table.
    """
    order_cols = ["event_at", "event_id"]
    event_type = F.upper(F.trim("event_type"))
    next_repair = {
        "repair": reverse_running_min(
            F.when(event_type == REPAIR, F.struct(*order_cols))
        )
    }
    events = service_log.filter(event_type.isin(FAILURE, REPAIR))
    return (
        with_running_aggregates(
            events, ["asset_id"], order_cols, next_repair, is_stored=True
        )
        .filter(event_type == FAILURE)
        .groupBy("asset_id", "repair")
        .agg(F.min(F.struct(*order_cols)).alias("failure"))
        .select(
            "asset_id",
            F.col("failure.event_id").alias("failure_id"),
            F.col("failure.event_at").alias("opened_at"),
            F.col("repair.event_at").alias("closed_at"),
        )
    )


def with_log_label(readings: DataFrame, service_log: DataFrame) -> DataFrame:
    """Label readings using the outages in ``service_log``.

    Readings must be deduplicated and have a non-null ``asset_id`` and ``ts``. ``log_label`` is
    damaged during an outage, healthy otherwise, and null for turbines absent from the log.
    ``failure_id`` and ``hours_to_failure`` refer to the ongoing outage, or else the next one.
    ``disagrees`` flags a mismatch with ``reading_type``.
    """
    outage = F.struct(
        F.isnull("failure_id").alias("is_none"), "opened_at", "failure_id"
    )
    # Place each outage at its close time and end each logged turbine's timeline with a sentinel row.
    # Each reading then belongs to the first outage row that follows it.
    outage_ends = (
        find_outages(service_log)
        .unionByName(
            service_log.select("asset_id").distinct(), allowMissingColumns=True
        )
        .select("asset_id", F.col("closed_at").alias("ts"), outage.alias("outage"))
    )
    timeline = with_running_aggregates(
        readings.unionByName(outage_ends, allowMissingColumns=True).withColumn(
            "is_last", F.isnull("ts")
        ),
        group=["asset_id"],
        order=["is_last", "ts", "reading_id"],
        columns={"ahead": reverse_running_min("outage")},
    )
    ts = F.col("ts")
    opened_at = F.col("ahead.opened_at")
    label = F.when(opened_at <= ts, DAMAGED).when(F.isnotnull("ahead"), HEALTHY)
    return timeline.filter(F.isnull("outage")).select(
        *readings.columns,
        label.alias("log_label"),
        "ahead.failure_id",
        (seconds_between(ts, opened_at) / 3600).alias("hours_to_failure"),
        (F.col("reading_type") != label).alias("disagrees"),
    )


def label_agreement(labelled_readings: DataFrame) -> DataFrame:
    """Count readings and label mismatches per ``log_label``."""
    counts = F.count("*").alias("n_readings"), F.count_if("disagrees").alias(
        "n_disagreeing"
    )
    return labelled_readings.groupBy("log_label").agg(*counts)


def compute_monthly_downtime(
    outages: DataFrame, now: Column, group_col: str
) -> DataFrame:
    """Aggregate affected turbines, failures, repairs, downtime and repair time by group and month.

    An outage counts in every month it spans; open outages are treated as ending at ``now``.
    Its full duration contributes to the mean repair time of the month in which it closes.
    """
    month = F.col("month_start")

    def truncate_to_month(col_name: str) -> Column:
        return F.trunc(date_of(col_name), "month")

    def days_between(start: Column, end: Column) -> Column:
        return seconds_between(start, end) / (24 * 3600)

    max_month_offset = F.months_between(
        truncate_to_month("ended_at"), truncate_to_month("opened_at")
    ).cast("int")
    month_start, month_end = (
        day.cast("timestamp_ntz") for day in (month, F.add_months(month, 1))
    )
    overlap_days = days_between(
        F.greatest("opened_at", month_start), F.least("ended_at", month_end)
    )
    is_repaired = truncate_to_month("closed_at") == month
    repair_days = F.when(
        is_repaired, days_between(F.col("opened_at"), F.col("closed_at"))
    )
    return (
        outages.withColumn("ended_at", F.coalesce("closed_at", now))
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn(
            "month_start", F.add_months(truncate_to_month("opened_at"), "month_no")
        )
        .groupBy(group_col, month)
        .agg(
            F.count_distinct("asset_id").alias("n_assets"),
            F.count_if(F.col("month_no") == 0).alias("n_failures"),
            F.count_if(is_repaired).alias("n_repairs"),
            F.sum(overlap_days).alias("downtime_days"),
            F.avg(repair_days).alias("mean_repair_days"),
        )
    )
