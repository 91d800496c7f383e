"""Validate user-uploaded labelled files line by line, so a malformed line cannot affect others."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gearpulse.functions.parsing import parse_as, parse_json_object
from gearpulse.functions.readings import (
    CHANNELS,
    decode_label,
    has_all_channels,
    has_label,
    encode_label,
)
from gearpulse.operators.joins import lookup_join
from gearpulse.schemas import LINE_KEY, SAMPLES_SCHEMA
from gearpulse.workspace import cached

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTION_REASONS = ("bad_shape", "bad_id", "bad_channel", "bad_label")

# Column names of a labelled export, in sample schema order.
EXPORT_COLUMNS = ("id", *(name.upper() for name in CHANNELS), "ReadingType")

# A CSV field is either fully double-quoted and may contain commas, or unquoted, in which case any
# quotes are literal. Possessive quantifiers prevent backtracking.
_QUOTED = r' *+"([^"]*+(?:""[^"]*+)*+)" *+'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"


def sample_outcome() -> Column:
    """Return the first rejection reason for a typed sample, or accepted if it is valid."""
    return (
        F.when(F.isnull("id"), "bad_id")
        .when(~has_all_channels(), "bad_channel")
        .when(~has_label(), "bad_label")
        .otherwise(ACCEPTED)
    )


def validate_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split samples into valid rows with normalized labels and rejected rows with a ``reason``."""
    is_accepted = sample_outcome() == ACCEPTED
    accepted_df = samples.filter(is_accepted).withColumn(
        "reading_type", decode_label(encode_label())
    )
    return accepted_df, samples.filter(~is_accepted).withColumn(
        "reason", sample_outcome()
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed sample columns and add a validation ``outcome``.

    The outcome is the first that applies: skipped (blank, or equal to its file's header), one of
    ``REJECTION_REASONS``, or accepted.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", "line_text", F.lit(True).alias("is_header")
    )
    flagged_df = lookup_join(lines, headers, ["file_name", "line_text"])
    return _validate_fields(
        flagged_df, _parse_csv_fields(F.col("line_text")), F.col("is_header")
    )


def check_json_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`check_lines`, for JSON Lines files with ``EXPORT_COLUMNS`` as keys."""
    record = parse_json_object(
        F.col("line_text"), dict.fromkeys(EXPORT_COLUMNS, "string")
    )
    fields = F.when(F.isnotnull("record"), F.array("record.*"))
    parsed_df = lines.withColumn("record", record)
    return _validate_fields(
        parsed_df, F.slice(fields, 1, len(EXPORT_COLUMNS)), F.lit(False)
    )


@contextmanager
def sorted_out(checked: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted samples and the rejected lines with their text and ``reason``.

    The input is cached for the duration of the ``with`` block, so lines are parsed only once.
    """
    is_rejected = F.col("outcome").isin(*REJECTION_REASONS)
    with cached(
        checked.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    ) as lines:
        reason = F.col("outcome").alias("reason")
        yield (
            lines.filter(F.col("outcome") == ACCEPTED).drop("line_text", "outcome"),
            lines.filter(is_rejected).select(*LINE_KEY, "line_text", reason),
        )


def _parse_csv_fields(line: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, rf"\A{_QUOTED}\z", "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _validate_fields(lines: DataFrame, fields: Column, is_header: Column) -> DataFrame:
    schema = StructType.fromDDL(SAMPLES_SCHEMA)
    typed_cols = {
        field.name: parse_as(F.get("fields", index), field.dataType)
        for index, field in enumerate(schema)
    }
    outcome = (
        F.when(is_header | (F.trim("line_text") == ""), SKIPPED)
        .when(~F.array_size("fields").eqNullSafe(len(schema)), "bad_shape")
        .otherwise(sample_outcome())
    )
    return (
        lines.withColumn("fields", fields)
        .withColumns(typed_cols)
        .withColumns({"outcome": outcome, "reading_type": decode_label(encode_label())})
        .select(*LINE_KEY, "line_text", *schema.names, "outcome")
    )


def count_outcomes_per_file(checked: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by outcome."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in (SKIPPED, *REJECTION_REASONS, ACCEPTED)
    ]
    return checked.groupBy("file_name").agg(F.count("*").alias("n_lines"), *counts)
