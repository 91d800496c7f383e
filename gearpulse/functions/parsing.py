"""Strict parsers for manually entered text. Malformed input returns null instead of raising.

Spark's casts are lenient (they accept ``NaN``, ``1d`` or ``2025-3``), so each parser validates the
text against its expected format before casting.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

# Accepted formats for integers, decimals, dates and timestamps.
INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_INSTANT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)

_SECONDS_POSITION = len("yyyy-MM-ddTHH:mm") + 1
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_text(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional sign."""
    return _trimmed_if_matches(text, INTEGER).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number; a sign and exponent are allowed, commas and units are not."""
    number = _trimmed_if_matches(text, DECIMAL).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _trimmed_if_matches(text, ISO_DATE).try_cast("date")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as the given Spark data type."""
    parsers = {
        StringType: parse_text,
        LongType: parse_integer,
        DoubleType: parse_number,
        DateType: parse_date,
    }
    return parsers[type(data_type)](text)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset into a ``TIMESTAMP_NTZ`` in UTC."""
    has_seconds = F.substring(text, _SECONDS_POSITION, 1) == ":"
    padded = F.overlay(text, F.lit(":00"), _SECONDS_POSITION, 0)
    instant = F.when(
        text.rlike(ISO_INSTANT), F.when(has_seconds, text).otherwise(padded)
    )
    micros = F.unix_micros(instant.try_cast("timestamp_ltz"))
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def parse_json_object(text: Column, fields: Mapping[str, str] | None = None) -> Column:
    """Parse exactly one valid JSON object into a struct; ``fields`` maps field names to types.

    Spark's JSON readers stop after the first value and ignore trailing content. To detect it, the
    text is wrapped in a JSON array and followed by a sentinel containing its hash. The sentinel is
    parsed as the second element only if the text is a single complete object.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    fields_ddl = "".join(
        f"`{name}`: {data_type}, " for name, data_type in (fields or {}).items()
    )
    parsed = parse_json_fields(wrapped, f"array<struct<{fields_ddl}_seal: string>>")

    def unwrap_if_valid(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (F.get(elements, 1)["_seal"] == sentinel)
        return F.when(is_valid, F.get(elements, 0))

    # Bind the array to a lambda variable so the JSON is parsed once rather than once per reference.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer that fits in 64 bits; otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse JSON with ``schema``; fields of the wrong type, such as quoted numbers, become null."""
    return F.from_json(text, schema, _STRICT_JSON)


def _trimmed_if_matches(text: Column, pattern: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed)
