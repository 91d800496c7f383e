"""Shared fixtures for the Spark session and test data directories."""

import math
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gearpulse.operators import ordering
from gearpulse.sources.outputs import OutputStore
from tests.awkward_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone enters DST within the data; results must be unaffected."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def default_slices():
    """Opt out of ``small_slices`` and use the default slice sizes."""


@pytest.fixture(autouse=True)
def small_slices(spark, monkeypatch, request):
    """Force small test tables to be sliced like large ones, regardless of core count."""
    if "default_slices" in request.fixturenames:
        return
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ordering, "SLICES_PER_CORE", math.ceil(32 / cores))
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 1)


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the path of a sample dataset just large enough to evaluate a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    """Return the path of the smallest sample dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputStore(spark, str(tmp_path / "outputs"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write edge-case tables with hot keys, ties, duplicates, nulls and malformed text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def sparse_dir(spark, tmp_path_factory):
    """Write tables that are empty except for one healthy sample and the deployed model trees."""
    tables = make_edge_case_tables()
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        healthy_readings=tables["healthy_readings"][:1],
        model_trees=tables["model_trees"],
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def filled_dir(request):
    """Parametrize a test over the data directories that have no empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["data_dir", "awkward_dir", "sparse_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and sparse data directories."""
    return request.getfixturevalue(request.param)
