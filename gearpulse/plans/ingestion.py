"""Jobs that ingest and store readings, and report on their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.readings import is_usable
from gearpulse.operators import quality, uploads
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.operators.profiles import count_labels
from gearpulse.sources.database import load_bronze
from gearpulse.sources.files import read_validated_lines, read_labelled_files
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.stores import ReviewedReadings, WeeklyArchive
from gearpulse.sources.tables import (
    read_samples_by_class,
    read_feed,
    read_table,
    table_path,
)


def bronze_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "gearpulse_bronze",
    table_format: str = "parquet",
) -> DataFrame:
    """Reset the database and write the labelled samples to its bronze table in random order.

    Also registers a SQL view for each class and reports the stored row count per class as
    ``class_counts``. Returns the stored table.
    """
    outputs = OutputStore(spark, output_dir)
    samples_by_class = read_samples_by_class(spark, data_dir)
    bronze = load_bronze(
        *samples_by_class, database, outputs.uri("warehouse"), table_format
    )
    outputs.report("class_counts", count_labels(bronze))
    return bronze


def ingest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Load labelled sample files and quarantine rows that are invalid for model training.

    If ``file_format`` is set (csv, json, orc or parquet), ``data_dir`` points to custom exports with
    columns id, AN3 to AN10 and ReadingType. Otherwise its two sample tables are read. Writes
    ``samples`` and ``quarantine``, and returns the stored samples.
    """
    if file_format:
        samples = read_labelled_files(
            spark, data_dir, file_format, uploads.EXPORT_COLUMNS
        )
    else:
        paths = [
            table_path(data_dir, name)
            for name in ("healthy_readings", "damaged_readings")
        ]
        samples = read_labelled_files(spark, paths)
    accepted, rejected = uploads.validate_samples(samples)
    return OutputStore(spark, output_dir).write_all(
        samples=accepted, quarantine=rejected
    )["samples"]


def ingest_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Parse labelled CSV uploads into typed samples and quarantine invalid lines.

    If ``file_format`` is csv or json, ``data_dir`` points to the uploaded files. Overwrites
    ``samples`` and ``quarantine``, and returns the stored samples. Duplicate lines and ids are
    retained.
    """
    outputs = OutputStore(spark, output_dir)
    with uploads.sorted_out(read_validated_lines(spark, data_dir, file_format)) as (
        accepted,
        rejected,
    ):
        outputs.write("quarantine", rejected)
        return outputs.write("samples", accepted.drop("line_no"))


def upload_validation_report(
    spark: SparkSession, data_dir: str, file_format: str | None = None
) -> DataFrame:
    """Count the lines of each uploaded file by validation outcome.

    If ``file_format`` is csv or json, ``data_dir`` points to the uploaded files.
    """
    return uploads.count_outcomes_per_file(
        read_validated_lines(spark, data_dir, file_format)
    )


def ingest_fleet_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate fleet readings and write each to ``clean``, or to ``quarantine`` with a reason.

    A reading is rejected for a missing asset id or timestamp, or a null or non-finite channel, never
    for its label or late arrival. Returns the outcome of every reading, read back from both tables.
    """
    feed = read_feed(spark, data_dir)
    stored_tables = OutputStore(spark, output_dir).write_all(
        clean=deduplicate_readings(feed, is_usable()).drop("label"),
        quarantine=quality.with_validation_outcome(
            deduplicate_readings(feed, ~is_usable()).drop("label")
        ),
    )
    accepted_outcome_cols = {
        "outcome": F.lit(quality.ACCEPTED),
        "bad_channels": F.lit(None),
    }
    all_readings = stored_tables["quarantine"].unionByName(
        stored_tables["clean"].withColumns(accepted_outcome_cols)
    )
    return all_readings.select(
        "reading_id", "asset_id", "ts", "reading_type", *accepted_outcome_cols
    )


def incremental_fleet_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed into the ``readings`` archive by week. The load is idempotent and resumable.

    Returns a summary of the archive per load week and reading date, which shows late-arriving data.
    """
    archive = WeeklyArchive(OutputStore(spark, output_dir))
    archive.load(read_feed(spark, data_dir))
    return (
        archive.readings.read()
        .groupBy("load_week", "reading_date")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("asset_id").alias("n_assets"),
            F.min("reading_id").alias("min_reading_id"),
            F.max("reading_id").alias("max_reading_id"),
        )
    )


def label_review_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the readings, then merge analysts' corrections and withdrawals into their labels.

    Maintains ``readings`` and ``unusable_reviews``. Returns each reading's label and the id of its
    latest valid review.
    """
    store = ReviewedReadings(OutputStore(spark, output_dir))
    store.add_readings(read_feed(spark, data_dir))
    store.merge_reviews(read_table(spark, data_dir, "label_reviews"))
    return store.readings.read().select("reading_id", "reading_type", "review_id")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values, late arrivals and the longest reading gap per turbine."""
    return quality.compute_feed_quality(read_feed(spark, data_dir))


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor flatlines of five or more readings, which would otherwise appear healthy."""
    return quality.find_flatline_runs(read_feed(spark, data_dir))
