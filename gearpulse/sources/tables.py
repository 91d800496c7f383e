"""Readers for a data directory, where each table is a Parquet file or directory ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearpulse.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fleet feed, including duplicate deliveries."""
    return read_table(spark, data_dir, "fleet_readings")


def read_samples_by_class(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the healthy and damaged samples as separate DataFrames."""
    healthy_df = read_table(spark, data_dir, "healthy_readings")
    return healthy_df, read_table(spark, data_dir, "damaged_readings")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the labelled samples of both classes, without deduplication."""
    healthy_df, damaged_df = read_samples_by_class(spark, data_dir)
    return healthy_df.unionByName(damaged_df)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(pattern)
