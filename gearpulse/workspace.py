"""Helpers for checkpointing and caching intermediate results and running concurrent jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 9


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gearpulse-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and evaluate ``metric``, a count or an integer sum, in the same pass.

    The value is read from the executed plan. An ``Observation`` would do the same, but would leave
    the session unable to send MLlib models to executors.
    """
    observed = rows.observe("measure", F.zeroifnull(metric))
    checkpointed = materialize(observed)
    metric_option = observed._jdf.queryExecution().observedMetrics().get("measure")
    if metric_option.isEmpty():
        return checkpointed, checkpointed.agg(F.zeroifnull(metric)).first()[0]
    return checkpointed, metric_option.get().getLong(0)


def storage_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of the current executors, in bytes."""
    memory_status = spark._jsc.sc().getExecutorMemoryStatus().values().toVector()
    sizes = [memory_status.apply(i)._1() for i in range(memory_status.size())]
    # On a cluster, the driver is listed alongside the executors, which are all the same size.
    return median_low(sizes) * max(1, len(sizes) - 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame embedded in the plan from a few records, such as model parameters."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return run_concurrently(spark, lambda step: step(), steps)
