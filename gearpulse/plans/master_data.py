"""Jobs that process turbine master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS
from gearpulse.functions.times import date_of
from gearpulse.operators import assets
from gearpulse.operators.feed import deduplicate_deliveries
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.stores import AssetMaster
from gearpulse.sources.tables import read_feed, read_table

_READING_COLUMNS = ["reading_id", "asset_id", "ts"]


def asset_master_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every version of the nested master records into a typed row.

    Writes valid versions to ``records`` and malformed ones, with their raw text, to ``quarantine``.
    Returns the union of both with an ``is_valid`` flag.
    """
    records = read_table(spark, data_dir, "asset_records")
    tables = OutputStore(spark, output_dir).write_all(
        records=assets.get_valid_versions(records),
        quarantine=assets.get_malformed_records(records),
    )
    valid = tables["records"].withColumn("is_valid", F.lit(True))
    malformed = tables["quarantine"].withColumn("is_valid", F.lit(False))
    all_versions = valid.unionByName(malformed, allowMissingColumns=True)
    return all_versions.select(*assets.VERSION_KEY, "is_valid", *assets.FLAT_COLUMNS)


def asset_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_increments: int = 2,
) -> DataFrame:
    """Upsert record versions into the asset master and return each turbine's current record.

    Versions are applied in arrival order, in ``n_increments`` batches of roughly equal size. Late,
    duplicate and malformed versions do not affect the result.
    """
    master = AssetMaster(OutputStore(spark, output_dir))
    pending = read_table(spark, data_dir, "asset_records")
    percentiles = F.lit([i / n_increments for i in range(1, n_increments + 1)])
    batch_end_ids = (
        pending.agg(F.percentile_approx("record_id", percentiles)).first()[0] or []
    )
    for end_id in batch_end_ids[:-1]:
        master.apply(pending.filter(F.col("record_id") <= end_id))
        pending = pending.filter(F.col("record_id") > end_id)
    master.apply(pending)
    return master.current.read()


def enrich_with_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join readings to current master data; readings of unknown turbines get nulls."""
    asset_cols = ["oem", "gearbox_manufacturer", "hub_height", "turbine_capacity"]
    readings = deduplicate_deliveries(
        read_feed(spark, data_dir).select(*_READING_COLUMNS, *CHANNELS)
    )
    records = read_table(spark, data_dir, "asset_records")
    age_days = F.datediff(date_of("ts"), "installation_date").alias("age_days")
    enriched = assets.with_current_record(
        readings, records, *asset_cols, "installation_date"
    )
    return enriched.select(*readings.columns, "record_id", *asset_cols, age_days)


def enrich_as_of_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the latest master record at or before its timestamp."""
    readings = deduplicate_deliveries(
        read_feed(spark, data_dir).select(_READING_COLUMNS)
    )
    records = read_table(spark, data_dir, "asset_records")
    enriched = assets.with_record_as_of(readings, records, "provider")
    return enriched.select(
        *_READING_COLUMNS, "record_id", "provider", "days_since_maintenance"
    )
