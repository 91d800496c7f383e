"""Readers for user-supplied files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gearpulse.operators.ordering import running_sum, with_running_aggregates
from gearpulse.operators.uploads import check_json_lines, check_lines
from gearpulse.schemas import SAMPLES_SCHEMA
from gearpulse.sources.tables import read_table

LINE_VALIDATORS = {"csv": check_lines, "json": check_json_lines}


def read_labelled_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "parquet",
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read Parquet, ORC, JSON or CSV files as samples; unparseable values become null.

    ``columns`` gives the source column names for id, channels and label, such as
    ``EXPORT_COLUMNS``, if they differ from the library's. CSV files must have a header, and their
    columns are mapped by position.
    """
    target_schema = StructType.fromDDL(SAMPLES_SCHEMA)
    file_schema = StructType()
    for name, field in zip(columns or target_schema.names, target_schema, strict=True):
        file_schema.add(name, field.dataType)
    return spark.read.load(path, file_format, file_schema, header=True).toDF(
        *target_schema.names
    )


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the ``upload_lines`` schema; large files are split across tasks."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    line_no_agg = {"line_no": running_sum(F.lit(1))}
    numbered_df = with_running_aggregates(
        lines_df, ["file_name"], ["block", "place"], line_no_agg
    )
    return numbered_df.select("file_name", "line_no", "line_text")


def read_validated_lines(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Parse and validate CSV or JSON lines, or the ``upload_lines`` table if no format is given."""
    if file_format is None:
        return check_lines(read_table(spark, path, "upload_lines"))
    if file_format not in LINE_VALIDATORS:
        raise ValueError(
            f"Lines are read as {' or '.join(LINE_VALIDATORS)}, not as {file_format!r}."
        )
    return LINE_VALIDATORS[file_format](read_upload_lines(spark, path))
