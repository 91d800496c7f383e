"""Test intermediate result storage and cache cleanup."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gearpulse.functions.readings import is_finite
from gearpulse.sources.outputs import OutputStore
from gearpulse.workspace import (
    cached,
    materialize_and_measure,
    run_steps_concurrently,
    get_shared_dir,
)


def make_mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_shared_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    store_a = OutputStore(session)
    store_b = OutputStore(session)
    assert (
        store_a.folder.startswith("hdfs:///shared/")
        and store_a.folder != store_b.folder
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_cluster_session({}))


@pytest.mark.parametrize("n_rows, total", [(0, 0), (100, 4950)])
def test_metric_is_computed_during_materialization(spark, n_rows, total):
    materialized_df, metric = materialize_and_measure(
        spark.range(n_rows).distinct(), F.sum("id")
    )
    assert (materialized_df.count(), metric) == (n_rows, total)


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(10)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        run_steps_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.storageLevel.useMemory


def test_nan_is_detected_when_cached_batch_statistics_omit_it(spark):
    df = spark.range(2, numPartitions=1).selectExpr(
        "id", "IF(id = 1, double('nan'), 1D) AS x"
    )
    with cached(df):
        assert [row.id for row in df.filter(~is_finite("x")).collect()] == [1]
