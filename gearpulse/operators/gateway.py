"""Parse readings from the JSON messages sent by turbine gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.functions import parsing
from gearpulse.functions.readings import CHANNELS, has_all_channels, has_time

# Schema of one element in a message's readings array.
ELEMENT_SCHEMA = ", ".join(
    ["ts string", *(f"{name.upper()} double" for name in CHANNELS)]
)

# Once decoded, a string containing a serialized reading looks like a real reading. No valid field
# contains a quote, so escaped quotes are replaced with full-width ones before splitting the array.
_ESCAPED_QUOTE = r'(?<!\\)((?:\\\\)*+)\\(?:"|u0022)'
_QUOTE_PLACEHOLDER = "$1\N{FULLWIDTH QUOTATION MARK}"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return one row per array element of a valid message, and one row per invalid message.

    Valid elements have typed ``asset_id``, ``ts`` and channels, and a null ``reason``. All other
    rows have a rejection ``reason`` and the offending ``raw_text``. ``reading_no`` is the element's
    array index, or null for an invalid message. Supports batch and streaming input.
    """
    element = parsing.parse_json_fields(F.col("element_text"), ELEMENT_SCHEMA)
    channels = {name: F.col(f"element.{name.upper()}") for name in CHANNELS}
    element_error = F.when(~has_time(), "bad_time").when(
        ~has_all_channels(), "bad_channel"
    )
    raw_text = F.when(F.isnotnull("reason"), F.coalesce("element_text", "payload"))
    return (
        _explode_json_elements(messages)
        .withColumn("element", element)
        .withColumns({"ts": parsing.parse_instant(F.col("element.ts")), **channels})
        .withColumn("reason", F.coalesce("message_fault", element_error))
        .withColumn("raw_text", raw_text)
        .select(
            "message_id",
            "reading_no",
            "asset_id",
            "ts",
            *CHANNELS,
            "reason",
            "raw_text",
        )
    )


def _explode_json_elements(messages: DataFrame) -> DataFrame:
    """Explode readings into separate JSON strings so a malformed one cannot invalidate the rest."""
    payload = F.col("payload")
    sanitized_payload = F.regexp_replace(payload, _ESCAPED_QUOTE, _QUOTE_PLACEHOLDER)
    body = parsing.parse_json_object(
        F.when(payload.contains("\\"), sanitized_payload).otherwise(payload),
        {"asset_id": "variant", "readings": "array<string>"},
    )
    body_fields = {
        "asset_id": parsing.json_integer(F.col("body.asset_id")),
        "elements": F.col("body.readings"),
    }
    message_error = (
        F.when(F.isnull("body"), "not_a_json_object")
        .when(F.isnull("asset_id"), "no_asset")
        .when(F.isnull("elements"), "no_readings_list")
    )
    is_valid = F.isnull("message_fault")
    placeholder = F.array(F.lit(None).cast("string"))
    return (
        messages.withColumn("body", body)
        .withColumns(body_fields)
        .withColumn("message_fault", message_error)
        .withColumn("payload", F.when(~is_valid, F.col("payload")))
        .select(
            "*",
            F.posexplode(F.when(is_valid, F.col("elements")).otherwise(placeholder)),
        )
        .withColumn("reading_no", F.when(is_valid, F.col("pos")))
        .withColumnRenamed("col", "element_text")
    )
