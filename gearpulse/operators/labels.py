"""Index free-text labels and apply subsequent analyst reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.readings import (
    decode_label,
    has_label,
    encode_label,
    predicted_label,
)
from gearpulse.operators.joins import get_latest_per_key, lookup_join
from gearpulse.operators.ordering import running_sum, with_running_aggregates

# The latest review takes precedence; ties are broken by the highest review id.
REVIEW_ORDER = ("reviewed_at", "review_id")


def with_label_index(readings: DataFrame) -> DataFrame:
    """Add ``label``, a 0-based index of non-null ``reading_type`` values by descending frequency.

    Ties are broken by code point. This matches MLlib's ``StringIndexer`` but avoids collecting all
    labels in one process, since manually entered text has unbounded cardinality.
    """
    negated_count = (-F.count("*")).alias("rarity")
    counts = (
        readings.dropna(subset="reading_type")
        .groupBy("reading_type")
        .agg(negated_count)
    )
    rank_agg = {"place": running_sum(F.lit(1))}
    label_index = with_running_aggregates(
        counts, [], ["rarity", "reading_type"], rank_agg
    ).select("reading_type", (F.col("place") - 1.0).alias("label"))
    indexed = lookup_join(readings, label_index, ["reading_type"], "inner")
    return indexed.select(*readings.columns, "label")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review per reading, with ``reading_type`` normalized.

    A null ``reading_type`` is valid and clears the reading's label.
    """
    valid_reviews = reviews.filter(has_label() | F.isnull("reading_type")).select(
        "reading_id", *REVIEW_ORDER, decode_label(encode_label()).alias("reading_type")
    )
    return get_latest_per_key(valid_reviews, ["reading_id"], REVIEW_ORDER)


def find_invalid_reviews(reviews: DataFrame, readings: DataFrame) -> DataFrame:
    """Return reviews with an unknown reading or an invalid label, along with the ``reason``."""
    unmatched_ids = (
        reviews.select("reading_id")
        .distinct()
        .join(readings, "reading_id", "left_anti")
        .withColumn("reason", F.lit("unknown_reading"))
    )
    label_error = F.when(F.isnotnull("reading_type") & ~has_label(), "invalid_label")
    joined = lookup_join(reviews, unmatched_ids, ["reading_id"])
    return joined.withColumn("reason", F.coalesce("reason", label_error)).dropna(
        subset="reason"
    )


def find_contradicted_labels(
    scored: DataFrame, n_models: int, reviews: DataFrame
) -> DataFrame:
    """Return readings whose label disagrees with every model and that have no valid review yet.

    ``scored`` has one row per labelled reading and model; only the disagreements are shuffled.
    ``p_label`` is the highest probability that any model assigns to the reading's current label.
    """
    p, label = F.col("p_damaged"), F.col("label")
    p_label = F.max(F.when(label == 1, p).otherwise(1 - p))
    return (
        scored.filter(predicted_label(p) != label)
        .groupBy("reading_id", "asset_id", "ts", "reading_type")
        .agg(F.count("*").alias("n_against"), p_label.alias("p_label"))
        .filter(F.col("n_against") == n_models)
        .drop("n_against")
        .join(get_latest_reviews(reviews), "reading_id", "left_anti")
    )
