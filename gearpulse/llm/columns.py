"""Column expressions for documents, and struct-packing helpers that avoid column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Matches any whitespace sequence other than a single space.
IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

KEY = ("id", "variant")
KEY_SCHEMA = "id long, variant int"
MAX_ID = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def collapse_whitespace(text: Column | str = "text") -> Column:
    """Replace each ASCII whitespace sequence with a single space; null becomes an empty string."""
    return F.regexp_replace(text_or_empty(text), IRREGULAR_SPACE, " ")


def document_key() -> list[Column]:
    """Return the two ``KEY`` columns used to join results back to their documents.

    They are never null and sort by ``doc_id``, nulls last. Rows with the same id but different text
    get different keys, so offsets computed for one text are not used to edit another.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("id"),
        F.hash(text_or_empty(), F.isnull("doc_id")).alias("variant"),
    ]


def pack(rows: DataFrame, *temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return rows.select(F.struct("*").alias("row"), *temp_cols)


def unpack(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and add ``results``, overwriting columns of the same name."""
    columns = {name: F.col("row")[name] for name in rows.schema["row"].dataType.names}
    input_cols = {
        name.lower() if name.lower() in results else name: columns[name]
        for name in columns
    }
    return rows.select(
        *(column.alias(name) for name, column in (input_cols | results).items())
    )


def extract_struct_fields(struct_col: str, *field_names: str) -> dict[str, Column]:
    """Return the given struct fields keyed by name, for passing to :func:`unpack`."""
    return {name: F.col(struct_col)[name] for name in field_names}
