"""Scoring readings as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearpulse.functions.readings import CHANNELS, non_finite_channels, has_all_channels
from gearpulse.ml.classifiers import score_readings
from gearpulse.operators.feed import deduplicate_deliveries
from gearpulse.schemas import CHANNELS_DDL
from gearpulse.sources.increments import IncrementalTable, numbered
from gearpulse.sources.outputs import OutputStore
from gearpulse.streaming.runtime import start_query


class LiveScoring:
    """Appends deduplicated readings to ``predictions``, or ``quarantine`` if a channel is invalid.

    ``current_model`` returns a version number and a model. It is called before each batch, so the
    model can change while the stream runs, and every batch is scored by a single model.
    """

    def __init__(
        self,
        outputs: OutputStore,
        current_model: Callable[[], tuple[int, PipelineModel]],
    ) -> None:
        self.outputs = outputs
        self.current_model = current_model
        reading_ddl = (
            f"reading_id bigint, asset_id bigint, ts timestamp_ntz, {CHANNELS_DDL}"
        )
        self.predictions = IncrementalTable(
            outputs,
            "predictions",
            f"{reading_ddl}, model_version int, p_damaged double, prediction double",
        )
        self.quarantine = IncrementalTable(
            outputs, "quarantine", f"{reading_ddl}, bad_channels string"
        )

    def start(
        self, feed_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the scoring query on a stream of fleet readings."""
        readings_df = deduplicate_deliveries(
            feed_df.select("reading_id", "asset_id", "ts", *CHANNELS)
        )
        return [
            start_query(readings_df, self._store, self.outputs, "scoring", interval)
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        version, model = self.current_model()
        scored_df = score_readings(batch_df.filter(has_all_channels()), model)
        self.predictions.add(
            numbered(batch_id), scored_df.withColumn("model_version", F.lit(version))
        )
        invalid_df = batch_df.filter(~has_all_channels()).withColumn(
            "bad_channels", non_finite_channels()
        )
        self.quarantine.add(numbered(batch_id), invalid_df)
