"""SparkSession setup for the CLI."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The library does not require these settings. They clean up unreferenced checkpoints, enlarge the
# codegen cache for jobs with many stages, and disable DataFrame call-site capture.
SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Return the active session or create one; master and memory come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()
