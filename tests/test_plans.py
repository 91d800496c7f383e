"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from gearpulse.functions.readings import CHANNELS
from gearpulse.operators.feed import partition_readings_by_turbine
from gearpulse.plans import (
    datasets,
    evaluation,
    exploration,
    ingestion,
    master_data,
    monitoring,
)
from gearpulse.sources.tables import read_feed
from tests.compare import get_physical_plan


def test_damage_alerts_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = get_physical_plan(monitoring.damage_alerts(spark, small_dir))
    assert (
        "struct<reading_id:bigint,asset_id:bigint,ts:timestamp_ntz,an9:double>" in plan
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert all(
        f"IsNotNull({name})" in pushed_filters for name in ("asset_id", "ts", "an9")
    )


@pytest.mark.parametrize(
    "job", [exploration.describe_by_label, evaluation.classification_metrics]
)
def test_labelled_readings_are_aggregated_without_sort_or_python_udfs(
    spark, small_dir, job
):
    assert not re.search("Sort|Python|Arrow", get_physical_plan(job(spark, small_dir)))


@pytest.mark.parametrize("job", [datasets.generate_healthy, datasets.kfold_assign])
def test_random_sampling_does_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        ingestion.feed_quality_report,
        ingestion.frozen_sensor_runs,
        master_data.enrich_as_of_reading,
        monitoring.alert_episodes,
        monitoring.rolling_vibration_level,
    ],
)
def test_skewed_turbine_is_partitioned_by_slice(spark, awkward_dir, job):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert re.search(r"hashpartitioning\(asset_id#\w+, (date#\w+, )?_slice", plan)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_deduplication_adds_shuffle_only_for_heavily_duplicated_feed(
    spark, small_dir, awkward_dir
):
    for input_dir, n_shuffles in ((small_dir, 1), (awkward_dir, 2)):
        plan = get_physical_plan(
            partition_readings_by_turbine(read_feed(spark, input_dir)).rows
        )
        assert len(re.findall(r"\) Exchange", plan)) == n_shuffles


@pytest.mark.parametrize("is_skewed", [False, True])
def test_full_feed_is_shuffled_once(spark, default_slices, tmp_path, is_skewed):
    spark.range(300_000).selectExpr(
        "id AS reading_id",
        f"IF({is_skewed} AND id % 2 = 0, -1, id % 1000) AS asset_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-03-03') AS ts",
        *(f"double(id % 7) AS {name}" for name in CHANNELS),
    ).write.parquet(str(tmp_path / "fleet_readings.parquet"))
    sliced = partition_readings_by_turbine(read_feed(spark, str(tmp_path)))
    assert bool(sliced.cuts) == is_skewed
    assert len(re.findall(r"\) Exchange", get_physical_plan(sliced.rows))) == 1
    for job in (ingestion.frozen_sensor_runs, ingestion.feed_quality_report):
        plan_tree = get_physical_plan(job(spark, str(tmp_path))).split("\n\n")[0]
        assert plan_tree.rpartition("Window")[2].count("Exchange") == 1
