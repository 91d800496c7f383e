"""Execution helpers for multi-step jobs: intermediate tables, Arrow batch sizing and skew joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.workspace import materialize, get_shared_dir

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**19

# Shuffle files are not read again once a step's table is written, so Spark can clean them up.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Intermediate columns are mostly hashes and text, which do not benefit from dictionary encoding.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}


class ScratchSpace:
    """Temporary storage for one operator call's intermediate tables, under the shared directory.

    Use it as a context manager; its subdirectory is deleted on exit. If an executor is lost, only
    the running step has to be recomputed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a Parquet table that is deleted on exit, and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _step_settings(self._spark):
            rows.write.options(**TABLE_OPTIONS).parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`store` that are no longer needed."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def result(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` so the result remains valid after the context exits."""
        with _step_settings(self._spark):
            return materialize(rows.select("*"))

    def _remove(self, scratch_path: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    for name, value in STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 512 KiB, unless the session already configures a size.

    Spark's default suits narrow rows. Text expands severalfold when a worker hashes or tokenizes
    it, and output that exceeds the socket buffer blocks the worker while its input accumulates.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def skew_join(
    rows: DataFrame,
    aggregates: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with per-key aggregates, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The aggregates are already partitioned by key, which would force each key into one
    task, so they are repartitioned by a different hash of the key, deterministic across retries.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    return rows.join(aggregates.repartition(F.xxhash64(*join_keys)), join_keys, how)
