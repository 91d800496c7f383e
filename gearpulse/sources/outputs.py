"""The output directory for a job's tables, reports and models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from gearpulse.workspace import run_concurrently, get_shared_dir

log = logging.getLogger(__name__)


class OutputStore:
    """Named outputs under one root directory. A supplied root is never replaced or deleted."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Use ``folder`` as the root, defaulting to a new one in the cluster's shared directory."""
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_dir(spark)}/gearpulse/{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder.rstrip('/')}/{name}"

    def uri(self, name: str) -> str:
        """Return :meth:`path` as a fully qualified URI, including the file system scheme."""
        fs, path = self._locate(name)
        return fs.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def names_in(self, name: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._locate(name)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        fs, path = self._locate(name)
        fs.createNewFile(path)

    def section(self, name: str) -> OutputStore:
        """Return a store rooted at a subdirectory, for one step of a larger job."""
        return OutputStore(self.spark, self.path(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a Parquet table, overwriting any existing one, and read it back."""
        rows.write.mode("overwrite").parquet(self.path(name))
        log.info("Wrote %s", self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back, keyed by name."""
        written_dfs = run_concurrently(
            self.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def report(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Write a small summary table and log its first rows."""
        written_df = self.write(name, summary_df)
        if log.isEnabledFor(logging.INFO):
            for row in written_df.take(20):
                log.info("%s: %s", name, row.asDict())
        return written_df

    def _locate(self, name: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop FileSystem and Path, which support any storage Spark can write to."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@contextmanager
def temporary_outputs(spark: SparkSession) -> Iterator[OutputStore]:
    """Yield a temporary store under the shared directory and delete it on exit."""
    outputs = OutputStore(spark)
    try:
        yield outputs
    finally:
        fs, temp_dir = outputs._locate("")
        fs.delete(temp_dir, True)
