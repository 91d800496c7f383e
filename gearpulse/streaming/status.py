"""Streaming job that maintains the current status of each turbine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearpulse.functions.readings import ALERT_CHANNEL
from gearpulse.operators.feed import build_flag_timeline
from gearpulse.operators.joins import lookup_join
from gearpulse.sources.increments import IncrementalTable, KeyedTable, numbered
from gearpulse.sources.outputs import OutputStore
from gearpulse.streaming.runtime import start_query
from gearpulse.workspace import cached, materialize_and_measure

# Sort key that orders the readings of a turbine.
_SORT_KEY_TYPE = "struct<ts: timestamp_ntz, reading_id: bigint>"
_LATEST_READING_COLUMNS = ("last_ts", "last_reading_id", f"last_{ALERT_CHANNEL}")


class TurbineStatus:
    """Maintains each turbine's totals, latest reading and current flag streak in ``status``.

    Each micro-batch is aggregated by turbine and merged into the stored rows. A late unflagged
    reading can split a streak at any point, so a counter is not enough: flags that extend a streak
    are also appended to a history table, which is read only for turbines whose streak is split.
    """

    def __init__(self, outputs: OutputStore) -> None:
        self.outputs = outputs
        self.status = KeyedTable(
            outputs,
            "status",
            "asset_id bigint, n bigint, n_flagged bigint, last_reading_id bigint, "
            f"last_ts timestamp_ntz, last_{ALERT_CHANNEL} double, flag_streak bigint, "
            f"last_unflagged {_SORT_KEY_TYPE}",
            keys=["asset_id"],
        )
        self._flags = IncrementalTable(
            outputs, "flags", f"asset_id bigint, place {_SORT_KEY_TYPE}"
        )

    def start(
        self, feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the status query on a stream of fleet readings."""
        return [
            start_query(
                build_flag_timeline(feed), self._store, self.outputs, "status", interval
            )
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The status table is written last, so any batch committed to it is fully processed.
        if self.status.version() >= batch_id:
            return
        readings = batch_df.withColumn("place", F.struct("ts", "reading_id"))
        with cached(_aggregate_by_turbine(readings)) as batch_totals:
            totals, n_split_streaks = materialize_and_measure(
                self._add_up(batch_totals), F.count_if("is_cut")
            )

        increment_name = numbered(batch_id)
        self._flags.add(
            increment_name,
            _filter_current_streak(readings.filter("is_flagged"), totals),
        )
        streak_flags = self._flags.read([increment_name])
        if n_split_streaks:
            previous_flags = self._flags.read(
                [name for name in self._flags.increments() if name < increment_name]
            )
            streak_flags = streak_flags.union(
                _filter_current_streak(previous_flags, totals.filter("is_cut"))
            )
        status = totals.join(
            streak_flags.groupBy("asset_id").count(), "asset_id", "left"
        )
        streak_length = F.zeroifnull("intact_streak") + F.zeroifnull("count")
        self.status.upsert(status.withColumn("flag_streak", streak_length), batch_id)

    def _add_up(self, batch_totals: DataFrame) -> DataFrame:
        """Merge batch totals with stored totals and mark stored streaks that are intact or split."""
        stored_status = lookup_join(
            self.status.read(), batch_totals.select("asset_id"), ["asset_id"], "inner"
        )
        old_status = stored_status.select("asset_id", F.struct("*").alias("old"))
        old_latest = F.struct(*(f"old.{name}" for name in _LATEST_READING_COLUMNS))
        old_latest_key = F.struct("old.last_ts", "old.last_reading_id").cast(
            _SORT_KEY_TYPE
        )
        last_unflagged = F.greatest("last_unflagged", "old.last_unflagged")
        is_intact = last_unflagged.eqNullSafe(F.col("old.last_unflagged"))
        return batch_totals.join(old_status, "asset_id", "left").select(
            "asset_id",
            (F.col("n") + F.zeroifnull("old.n")).alias("n"),
            (F.col("n_flagged") + F.zeroifnull("old.n_flagged")).alias("n_flagged"),
            *(
                F.greatest("latest", old_latest)[name].alias(name)
                for name in _LATEST_READING_COLUMNS
            ),
            last_unflagged.alias("last_unflagged"),
            F.when(is_intact, F.col("old.flag_streak")).alias("intact_streak"),
            (~is_intact & (last_unflagged < old_latest_key)).alias("is_cut"),
        )


def _aggregate_by_turbine(readings: DataFrame) -> DataFrame:
    latest_columns = [
        F.col(name.removeprefix("last_")).alias(name)
        for name in _LATEST_READING_COLUMNS
    ]
    return readings.groupBy("asset_id").agg(
        F.count("*").alias("n"),
        F.count_if("is_flagged").alias("n_flagged"),
        F.max(F.struct(*latest_columns)).alias("latest"),
        F.max(F.when(~F.col("is_flagged"), F.col("place"))).alias("last_unflagged"),
    )


def _filter_current_streak(flags: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the flags after the last unflagged reading of each turbine in ``totals``."""
    streak_boundaries = totals.select("asset_id", "last_unflagged")
    in_current_streak = F.isnull("last_unflagged") | (
        F.col("place") > F.col("last_unflagged")
    )
    joined = lookup_join(
        flags.select("asset_id", "place"), streak_boundaries, ["asset_id"], "inner"
    )
    return joined.filter(in_current_streak).select("asset_id", "place")
