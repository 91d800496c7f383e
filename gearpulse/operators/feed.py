"""Deduplicate the raw feed into readings and unpivot readings into per-channel rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.readings import (
    ALERT_CHANNEL,
    CHANNELS,
    decode_label,
    finite_or_null,
    has_asset,
    has_time,
    is_finite,
    is_flagged,
    encode_label,
)
from gearpulse.operators.ordering import SLICE, SlicedRows, slice_groups
from gearpulse.workspace import create_small_df


def deduplicate_deliveries(deliveries: DataFrame, key: str = "reading_id") -> DataFrame:
    """Keep one delivery per integer ``key`` in a batch or streaming DataFrame.

    Deliveries with the same key are identical, so apply filters before this step, where they can
    be pushed down to the scan. Partial deduplication before the shuffle keeps a sender stuck in a
    loop from overloading one task. Spark does this automatically for batch but not for streaming.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    if deliveries.isStreaming:
        deliveries = deliveries.mapInArrow(deduplicate_batches, deliveries.schema)
    return deliveries.dropDuplicates([key])


def with_clean_label(feed: DataFrame) -> DataFrame:
    """Normalize ``reading_type`` to HEALTHY, DAMAGED or null, and add ``label`` as 0, 1 or null."""
    labelled = feed.withColumn("label", encode_label())
    return labelled.withColumn("reading_type", decode_label(F.col("label")))


def deduplicate_readings(feed: DataFrame, *conditions: Column) -> DataFrame:
    """Return the distinct readings that meet all ``conditions``.

    Labels are normalized as in :func:`with_clean_label`. Only the numeric label is shuffled:
    without a string column, Spark can deduplicate without sorting.
    """
    for condition in conditions:
        feed = feed.filter(condition)
    readings = deduplicate_deliveries(
        feed.withColumn("label", encode_label()).drop("reading_type")
    )
    return readings.withColumn("reading_type", decode_label(F.col("label")))


def partition_readings_by_turbine(feed: DataFrame) -> SlicedRows:
    """Deduplicate a stored feed and partition its readings by turbine and time slice.

    ``deliveries`` counts each reading's input rows. Duplicates share a turbine and timestamp, so
    one shuffle both deduplicates and co-locates a turbine's readings for windows and aggregates.
    An extra pre-aggregation shuffle runs only if the sample shows a heavily duplicated reading.
    """
    sliced = slice_groups(feed, ["asset_id"], ["ts", "reading_id"], guide=feed)
    keys = ["asset_id", SLICE, "reading_id"]
    first_values = [
        F.first(name).alias(name) for name in sliced.rows.columns if name not in keys
    ]

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(
            *first_values, F.sum("deliveries").alias("deliveries")
        )

    deliveries = sliced.rows.withColumn("deliveries", F.lit(1))
    if sliced.has_oversized_tie():
        deliveries = merge_duplicates(deliveries)
    # With no boundaries the slice is a constant. Catalyst folds it and would then shuffle again.
    partition_cols = ["asset_id", SLICE] if sliced.cuts else ["asset_id"]
    return replace(
        sliced, rows=merge_duplicates(deliveries.repartition(*partition_cols))
    )


def filter_alertable_readings(feed: DataFrame) -> DataFrame:
    """Keep deliveries that have a turbine, a timestamp and a finite alert channel value."""
    alertable = feed.filter(has_asset() & has_time() & is_finite(ALERT_CHANNEL))
    return alertable.select("reading_id", "asset_id", "ts", ALERT_CHANNEL)


def build_flag_timeline(feed: DataFrame) -> DataFrame:
    """Deduplicate the alertable readings and add ``is_flagged``."""
    return deduplicate_deliveries(filter_alertable_readings(feed)).withColumn(
        "is_flagged", is_flagged()
    )


def unpivot_channels(readings: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per reading and finite channel: ``keep_cols``, ``channel_no`` and ``value``.

    Channel indices are cheaper to group and join on; :func:`channel_name` maps them back to names.
    """
    values = F.posexplode(F.array(*CHANNELS)).alias("channel_no", "value")
    return readings.select(*keep_cols, values).filter(is_finite("value"))


def channel_name() -> Column:
    """Map ``channel_no`` to its ``channel`` name."""
    return F.get(F.lit(list(CHANNELS)), "channel_no").alias("channel")


def aggregate_channels(
    readings: DataFrame,
    group: Sequence[str],
    measures: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Compute ``n`` and the aliased ``measures`` for each group and channel with a finite value.

    All channels are aggregated in wide format and unpivoted afterwards, so each reading costs one
    hash lookup instead of eight.
    """
    finite = readings.select(
        *group, *[finite_or_null(name).alias(name) for name in CHANNELS]
    )
    summaries = [
        F.struct(
            F.lit(name).alias("channel"),
            F.count(name).alias("n"),
            *measures(F.col(name)),
        )
        for name in CHANNELS
    ]
    wide = finite.groupBy(*group).agg(F.array(*summaries).alias("_channels"))
    return wide.select(*group, F.inline("_channels")).filter(F.col("n") > 0)


def build_channel_lookup(spark: SparkSession) -> DataFrame:
    """Build a ``channel_no`` to ``channel`` lookup so reports can list channels with no data."""
    return create_small_df(spark, enumerate(CHANNELS), "channel_no int, channel string")
