"""Catalog objects: the SQL views of the samples and the bronze table."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gearpulse.operators.sampling import shuffle_randomly
from gearpulse.schemas import SAMPLE_KEY

# View and table names that analysts use to query the samples and their predictions in SQL.
HEALTHY_VIEW = "turbine_healthy"
DAMAGED_VIEW = "turbine_damaged"
BRONZE_TABLE = "bronze_wt_data"
PREDICTIONS_VIEW = "predictions"

_OWNERSHIP_COMMENT = "Created by gearpulse and dropped again by its next load"


def register_sample_views(healthy_df: DataFrame, damaged_df: DataFrame) -> None:
    """Create or replace the temporary views for healthy and damaged samples."""
    healthy_df.createOrReplaceTempView(HEALTHY_VIEW)
    damaged_df.createOrReplaceTempView(DAMAGED_VIEW)


def reset_database(spark: SparkSession, name: str, parent_dir: str) -> None:
    """Drop a database owned by this library, including its tables, and recreate it.

    Raises ``ValueError`` if the database exists but was not created by this library. The new
    database gets a unique location under ``parent_dir`` to avoid conflicts with files left by an
    interrupted run.
    """
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain database name.")
    catalog = spark.catalog
    if (
        catalog.databaseExists(name)
        and catalog.getDatabase(name).description != _OWNERSHIP_COMMENT
    ):
        raise ValueError(
            f"Database {name} was not created by this library; choose another name."
        )
    location = re.sub(r"['\\]", r"\\\g<0>", f"{parent_dir}/{name}-{uuid.uuid4().hex}")
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    spark.sql(
        f"CREATE DATABASE `{name}` COMMENT '{_OWNERSHIP_COMMENT}' LOCATION '{location}'"
    )


def load_bronze(
    healthy_df: DataFrame,
    damaged_df: DataFrame,
    database: str,
    parent_dir: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Register a view for each class and write their union with :func:`write_bronze`."""
    register_sample_views(healthy_df, damaged_df)
    samples_df = healthy_df.unionByName(damaged_df)
    return write_bronze(samples_df, SAMPLE_KEY, database, parent_dir, table_format)


def write_bronze(
    samples_df: DataFrame,
    keys: Sequence[str],
    database: str,
    parent_dir: str,
    table_format: str,
) -> DataFrame:
    """Reset the database, write samples to the bronze table in random order, and read it back."""
    spark = samples_df.sparkSession
    table = f"`{database}`.{BRONZE_TABLE}"
    reset_database(spark, database, parent_dir)
    shuffle_randomly(samples_df, keys).write.format(table_format).mode(
        "overwrite"
    ).saveAsTable(table)
    return spark.table(table)
