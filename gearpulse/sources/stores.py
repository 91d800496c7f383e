"""Persistent tables maintained by batch jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.times import date_of, week_of
from gearpulse.operators.assets import (
    VERSION_ORDER,
    get_malformed_records,
    get_valid_versions,
)
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.operators.labels import (
    REVIEW_ORDER,
    get_latest_reviews,
    find_invalid_reviews,
)
from gearpulse.schemas import (
    ASSET_RECORDS_SCHEMA,
    FLEET_READINGS_SCHEMA,
    LABEL_REVIEWS_SCHEMA,
)
from gearpulse.sources.increments import IncrementalTable, KeyedTable
from gearpulse.sources.outputs import OutputStore, temporary_outputs
from gearpulse.workspace import run_steps_concurrently


class WeeklyArchive:
    """Deduplicated fleet readings, loaded by ``sent_at`` week and partitioned by reading date."""

    def __init__(self, outputs: OutputStore) -> None:
        schema = f"{FLEET_READINGS_SCHEMA}, load_week date, reading_date date"
        self.readings = IncrementalTable(
            outputs, "readings", schema, partition_by=["reading_date"]
        )

    def load(self, feed_df: DataFrame) -> None:
        """Append new readings from a full or partial feed, oldest week first.

        An increment is named after its week and a checksum of that week's deliveries. A week with
        new deliveries therefore gets another increment, and an unchanged one is skipped. Regardless
        of the number of weeks, the feed is scanned twice: for checksums and to partition by week.
        """
        dated_df = feed_df.withColumns(
            {"load_week": week_of("sent_at"), "reading_date": date_of("ts")}
        )
        id_hash_sum = F.sum(F.xxhash64("reading_id").cast("decimal(28)"))
        checksums_df = dated_df.groupBy("load_week").agg(
            F.hex(F.xxhash64(F.count("*"), id_hash_sum))
        )
        increments = {
            week: f"{week}_{checksum}"
            for week, checksum in sorted(checksums_df.collect())
        }
        pending = {
            week: name
            for week, name in increments.items()
            if not self.readings.has(name)
        }
        if not pending:
            return
        with temporary_outputs(feed_df.sparkSession) as staging:
            new_df = self._missing_readings(dated_df, list(pending)).hint(
                "rebalance", "load_week"
            )
            new_df.write.partitionBy("load_week").parquet(staging.path("weeks"))
            staged_df = feed_df.sparkSession.read.schema(new_df.schema).parquet(
                staging.path("weeks")
            )
            for week, name in pending.items():
                week_df = staged_df.filter(F.col("load_week") == week)
                self.readings.add(name, week_df.hint("rebalance", "reading_date"))

    def _missing_readings(self, dated_df: DataFrame, weeks: list[date]) -> DataFrame:
        """Return the distinct readings in ``weeks`` that are not archived yet.

        Duplicates have the same ``sent_at``, so only increments for these weeks need checking.
        """
        readings_df = dated_df.filter(F.col("load_week").isin(weeks)).distinct()
        prefixes = tuple(map(str, weeks))
        increments = [
            name for name in self.readings.increments() if name.startswith(prefixes)
        ]
        if increments:
            readings_df = readings_df.join(
                self.readings.read(increments), "reading_id", "left_anti"
            )
        return readings_df


class ReviewedReadings:
    """Fleet readings with labels updated from the latest analyst reviews."""

    def __init__(self, outputs: OutputStore) -> None:
        self.readings = KeyedTable(
            outputs,
            "readings",
            f"{FLEET_READINGS_SCHEMA}, reviewed_at timestamp_ntz, review_id bigint",
            keys=["reading_id"],
        )
        self.unusable = KeyedTable(
            outputs,
            "unusable_reviews",
            f"{LABEL_REVIEWS_SCHEMA}, reason string",
            keys=["review_id"],
        )

    def add_readings(self, feed_df: DataFrame) -> None:
        """Insert new readings with their source labels normalized."""
        review_defaults = [
            "CAST(NULL AS timestamp_ntz) reviewed_at",
            "CAST(NULL AS bigint) review_id",
        ]
        self.readings.insert_new(
            deduplicate_readings(feed_df).selectExpr("*", *review_defaults)
        )

    def merge_reviews(self, reviews_df: DataFrame) -> None:
        """Relabel the reviewed readings and quarantine invalid reviews.

        Each reading tracks its latest applied review, so batches may be replayed or out of order.
        """
        existing_df = self.readings.read()
        review = F.struct(*REVIEW_ORDER, "reading_type")
        latest_df = get_latest_reviews(reviews_df).select(
            "reading_id", review.alias("offered")
        )
        relabelled_df = (
            existing_df.join(latest_df, "reading_id")
            .filter(F.col("offered") > review)
            .drop(*REVIEW_ORDER, "reading_type")
            .select("*", "offered.*")
        )
        run_steps_concurrently(
            reviews_df.sparkSession,
            lambda: self.readings.upsert(relabelled_df),
            lambda: self.unusable.upsert(find_invalid_reviews(reviews_df, existing_df)),
        )


class AssetMaster:
    """Each turbine's ``current`` master record, with malformed records in ``quarantine``."""

    COLUMNS = ("provider", "gearbox_manufacturer", "last_maintenance_date")

    def __init__(self, outputs: OutputStore) -> None:
        self.current = KeyedTable(
            outputs,
            "assets",
            "asset_id bigint, record_id bigint, modified_at timestamp_ntz, provider string, "
            "gearbox_manufacturer string, last_maintenance_date date",
            keys=["asset_id"],
        )
        self.quarantine = KeyedTable(
            outputs, "quarantine", ASSET_RECORDS_SCHEMA, keys=["record_id"]
        )

    def apply(self, df: DataFrame) -> None:
        """Merge a batch of asset records, ignoring versions older than the stored one."""
        run_steps_concurrently(
            df.sparkSession,
            lambda: self.current.merge_newer(
                get_valid_versions(df, *self.COLUMNS), VERSION_ORDER
            ),
            lambda: self.quarantine.upsert(get_malformed_records(df)),
        )
