"""Daily detection metrics, evaluated against analyst reviews."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearpulse.functions.readings import (
    ALERT_CHANNEL,
    has_label,
    is_finite,
    is_flagged,
    encode_label,
)
from gearpulse.functions.times import date_of
from gearpulse.operators.feed import deduplicate_deliveries
from gearpulse.operators.metrics import CONFUSION_CELLS, confusion_counts, count_ratio
from gearpulse.sources.increments import KeyedTable
from gearpulse.sources.outputs import OutputStore
from gearpulse.streaming.runtime import start_query


class LiveMetrics:
    """Maintains the damage flag's confusion matrix per review date in ``metrics``.

    A stream-stream join matches reviews to readings regardless of arrival order and emits each
    match once, so a micro-batch's counts can simply be added to the stored counts.
    """

    def __init__(self, outputs: OutputStore) -> None:
        self.outputs = outputs
        self.metrics = KeyedTable(
            outputs,
            "metrics",
            "review_date date, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double",
            keys=["review_date"],
        )

    def start(
        self, feed: DataFrame, reviews: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the metrics query on streams of fleet readings and their reviews."""
        valid_readings = feed.filter(is_finite(ALERT_CHANNEL))
        flags = deduplicate_deliveries(
            valid_readings.select("reading_id", is_flagged().alias("is_flagged"))
        )
        reviewed_flags = flags.join(_preaggregate_reviews(reviews), "reading_id")
        return [
            start_query(reviewed_flags, self._store, self.outputs, "metrics", interval)
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = confusion_counts(F.col("is_flagged"), weight=F.col("n_reviews"))
        totals = (
            batch_df.groupBy("review_date")
            .agg(*count_exprs)
            .unionByName(self.metrics.read().drop("accuracy"))
            .groupBy("review_date")
            .agg(*[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS])
            .withColumn("accuracy", count_ratio(["tp", "tn"], ["fp", "fn"]))
        )
        self.metrics.upsert(totals, batch_id)


def _preaggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Pre-aggregate valid reviews by reading, date and label before the shuffle.

    A stream cannot be aggregated before a join, but each Arrow batch can. This map-side combine
    keeps a hot reading ID from overloading a single task and its join state.
    """
    labeled_reviews = reviews.filter(has_label()).select(
        "reading_id",
        date_of("reviewed_at").alias("review_date"),
        encode_label().alias("label"),
    )
    keys = labeled_reviews.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select([*keys, "count_all"])
            yield from counts.rename_columns([*keys, "n_reviews"]).to_batches()

    schema = "reading_id bigint, review_date date, label double, n_reviews bigint"
    return labeled_reviews.mapInArrow(aggregate_batches, schema)
