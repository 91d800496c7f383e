"""Streaming ingestion of readings from gateway messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearpulse.operators.feed import deduplicate_deliveries
from gearpulse.operators.gateway import parse_messages
from gearpulse.schemas import CHANNELS_DDL
from gearpulse.sources.increments import IncrementalTable, numbered
from gearpulse.sources.outputs import OutputStore
from gearpulse.streaming.runtime import start_query


class GatewayIngestion:
    """Appends each message's valid elements to ``readings`` and the rest to ``quarantine``."""

    def __init__(self, outputs: OutputStore) -> None:
        self.outputs = outputs
        key_ddl = "message_id bigint, reading_no int"
        self.readings = IncrementalTable(
            outputs,
            "readings",
            f"{key_ddl}, asset_id bigint, ts timestamp_ntz, {CHANNELS_DDL}",
        )
        self.quarantine = IncrementalTable(
            outputs, "quarantine", f"{key_ddl}, reason string, raw_text string"
        )

    def start(
        self, messages_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start ingesting a message stream, dropping duplicates however late they arrive."""
        parsed_df = parse_messages(
            deduplicate_deliveries(messages_df.drop("received_at"), "message_id")
        )
        return [start_query(parsed_df, self._store, self.outputs, "messages", interval)]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.add(numbered(batch_id), batch_df.filter(F.isnull("reason")))
        self.quarantine.add(numbered(batch_id), batch_df.filter(F.isnotnull("reason")))
