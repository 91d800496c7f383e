"""Tests that scoring matches MLlib's probabilities exactly, with less per-row overhead."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS
from gearpulse.ml.classifiers import (
    boosted_trees,
    fit_stages,
    random_forest,
    score_readings,
    train_model,
    with_probability,
)
from gearpulse.ml.features import build_feature_stages
from gearpulse.streaming.runtime import await_all, start_query


@pytest.fixture(scope="module")
def rows(spark):
    """Return labelled readings with small integer values, many zeros and one constant channel."""
    values = {
        name: (F.xxhash64(F.lit(name), "id") % 3).cast("double") for name in CHANNELS
    }
    label = (F.abs("an9") + F.col("id") % 3 > 2).cast("double")
    readings = spark.range(0, 400, 1, 2).withColumns(values | {"an4": F.lit(7.0)})
    return readings.withColumn("label", label)


@pytest.fixture(scope="module")
def forest(rows):
    return train_model(rows, ["id"], random_forest())


@pytest.mark.parametrize(
    "learner, centred",
    [(random_forest, False), (boosted_trees, False), (random_forest, True)],
)
def test_probabilities_match_mllib_pipeline(rows, learner, centred):
    assembler, scaler = build_feature_stages()
    model = PipelineModel(
        fit_stages(rows, [assembler, scaler.setWithMean(centred), learner(3)])
    )
    boundary_readings = rows.withColumns({name: F.col(name) / 2 for name in CHANNELS})
    readings = rows.union(boundary_readings)
    expected = [row.probability[1] for row in model.transform(readings).collect()]
    assert [
        row.p_damaged for row in score_readings(readings, model).collect()
    ] == expected


def test_scoring_uses_at_most_three_udfs(rows, forest):
    plan = score_readings(rows, forest)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("UDF(") <= 3


@pytest.mark.parametrize("unknown", [None, math.nan])
def test_reading_with_null_or_nan_feature_is_not_scored(rows, forest, unknown):
    invalid_df = rows.withColumn(
        "an3", F.when(F.col("id") == 5, unknown).otherwise(F.col("an3"))
    )
    with pytest.raises(Exception, match="an3 is null or NaN"):
        with_probability(invalid_df, forest).collect()
    assert score_readings(invalid_df, forest).filter("p_damaged IS NULL").count() == 1


@pytest.mark.parametrize("chosen, expected", [(None, "false"), ("true", "true")])
def test_micro_batch_cache_is_uncompressed_unless_session_overrides(
    spark, outputs, chosen, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    observed = []
    if chosen:
        session.conf.set(conf_key, chosen)

    def record_conf(batch, _batch_id):
        observed.append(batch.sparkSession.conf.get(conf_key))

    outputs.write("numbers", spark.range(3))
    stream = session.readStream.schema("id bigint").parquet(outputs.path("numbers"))
    await_all([start_query(stream, record_conf, outputs, "numbers")])
    assert observed == [expected] and session.conf.get(conf_key, None) == chosen
