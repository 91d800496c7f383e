"""Streaming alerts. Counts only increase, so a late-arriving reading can only update or add an alert."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearpulse.functions.readings import CHANNELS, MIN_FLAGS, is_usable, predicted_label
from gearpulse.functions.times import date_of
from gearpulse.ml.deployed import score_with_trees
from gearpulse.operators.alerts import flag_counts, compute_window_alerts
from gearpulse.operators.assets import get_current_versions
from gearpulse.operators.feed import deduplicate_deliveries, build_flag_timeline
from gearpulse.operators.quality import with_validation_outcome
from gearpulse.schemas import FLEET_READINGS_SCHEMA
from gearpulse.sources.increments import IncrementalTable, KeyedTable, numbered
from gearpulse.sources.outputs import OutputStore
from gearpulse.streaming.runtime import start_query


class SlidingAlerts:
    """Maintains ``alerts`` over 24-hour windows that slide every six hours."""

    def __init__(self, outputs: OutputStore) -> None:
        self.outputs = outputs
        self.alerts = KeyedTable(
            outputs,
            "alerts",
            "asset_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
            "n bigint, n_flagged bigint",
            keys=["asset_id", "window_start"],
        )

    def start(
        self, feed_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the alert query on a stream of fleet readings."""
        alerts_df = compute_window_alerts(
            build_flag_timeline(feed_df), "24 hours", slide="6 hours"
        )
        return [
            start_query(
                alerts_df,
                self.alerts.upsert,
                self.outputs,
                "alerts",
                interval,
                "update",
            )
        ]


class ProviderAlerts:
    """Maintains daily ``alerts`` from a deployed model and assigns them to maintenance providers.

    Readings missing a turbine, timestamp or any channel go to ``quarantine``. The model's trees are
    read when the service starts. ``read_records`` returns the current master records on each call.
    """

    def __init__(
        self,
        outputs: OutputStore,
        trees_df: DataFrame,
        model_name: str,
        read_records: Callable[[], DataFrame],
    ) -> None:
        self.outputs = outputs
        self.trees = trees_df.filter(F.col("model_name") == model_name)
        self.read_records = read_records
        self.alerts = KeyedTable(
            outputs,
            "alerts",
            "asset_id bigint, alert_date date, n bigint, n_flagged bigint, max_p double",
            keys=["asset_id", "alert_date"],
        )
        self.quarantine = IncrementalTable(
            outputs,
            "quarantine",
            f"{FLEET_READINGS_SCHEMA}, outcome string, bad_channels string",
        )

    def start(
        self, feed_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the alert and quarantine queries on a stream of fleet readings."""
        valid_df = feed_df.filter(is_usable()).withColumn("alert_date", date_of("ts"))
        readings_df = deduplicate_deliveries(
            valid_df.select("reading_id", "asset_id", "alert_date", *CHANNELS)
        )
        alerts_df = (
            score_with_trees(readings_df, self.trees)
            .withColumn("is_flagged", predicted_label(F.col("p_damaged")) == 1)
            .groupBy("asset_id", "alert_date")
            .agg(*flag_counts(), F.max("p_damaged").alias("max_p"))
            .filter(F.col("n_flagged") >= MIN_FLAGS)
        )
        invalid_df = with_validation_outcome(
            deduplicate_deliveries(feed_df.filter(~is_usable()))
        )
        return [
            start_query(
                alerts_df,
                self.alerts.upsert,
                self.outputs,
                "alerts",
                interval,
                "update",
            ),
            start_query(
                invalid_df, self._set_aside, self.outputs, "quarantine", interval
            ),
        ]

    def addressed_alerts(self) -> DataFrame:
        """Return all alerts, including historical ones, with the turbine's current ``provider``."""
        providers_df = get_current_versions(self.read_records(), "provider").select(
            "asset_id", "provider"
        )
        return self.alerts.read().join(providers_df, "asset_id", "left")

    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(numbered(batch_id), batch_df)
