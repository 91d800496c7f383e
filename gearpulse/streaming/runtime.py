"""Lifecycle helpers for streaming queries.

Readings must be processed however late they arrive, so no query sets a watermark. State, such as
deduplication ids, therefore grows with the feed and is kept in RocksDB rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gearpulse.sources.outputs import OutputStore
from gearpulse.workspace import cached, is_local_mode

PROGRESS_DIR = "progress"

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A batch is cached only until it is written, so selecting a compression scheme is not worth the cost.
UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def start_query(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    outputs: OutputStore,
    name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each non-empty micro-batch and its id to ``write_batch``, which must be idempotent.

    With a trigger ``interval`` such as "1 minute" the query keeps running; without one it stops
    after processing all available data. Checkpoints are stored under ``outputs``, so a restarted
    query resumes where it left off.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition, committing its state even if there is nothing to write.
        with cached(batch_df):
            if batch_df.count():
                write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _default_streaming_conf(rows.sparkSession):
        return writer.start(checkpointLocation=outputs.path(f"{PROGRESS_DIR}/{name}"))


def has_checkpoint(outputs: OutputStore) -> bool:
    """Return whether ``outputs`` contains a checkpoint from a previous run."""
    return outputs.exists(PROGRESS_DIR)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        pending = list(queries)
        while pending:
            pending = [query for query in pending if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _default_streaming_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = ROCKSDB_STATE_STORE_CONF | UNCOMPRESSED_CACHE_CONF
    if is_local_mode(spark):
        # Streaming queries never coalesce shuffle partitions, and each one needs a state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
