"""Tests for data generation, shuffles, splits and features, including partitioning independence."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS, DAMAGED, HEALTHY
from gearpulse.ml.features import fit_featurizer, expand_scaled_channels
from gearpulse.operators import sampling
from gearpulse.operators.generation import PROFILES, ChannelProfile, generate_readings
from gearpulse.plans import datasets, datasets_sql
from gearpulse.schemas import SAMPLE_KEY, SAMPLES_SCHEMA
from gearpulse.sources.tables import read_samples, read_table
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, to_pandas


def assert_fraction_close(values, expected_fraction, tolerance_factor):
    assert abs(values.mean() - expected_fraction) <= tolerance_factor / math.sqrt(
        len(values)
    )


@pytest.mark.parametrize(
    "job, reading_type",
    [(datasets.generate_damaged, DAMAGED), (datasets.generate_healthy, HEALTHY)],
)
def test_generated_readings_match_channel_profiles(spark, data_dir, job, reading_type):
    generated_df = job(spark, data_dir)
    source_df = read_table(spark, data_dir, f"{reading_type.lower()}_readings")
    assert_same_rows(
        generated_df.select(*SAMPLE_KEY).collect(),
        source_df.select(*SAMPLE_KEY).collect(),
    )
    rows = to_pandas(generated_df)[list(CHANNELS)]
    tolerance = 5 / math.sqrt(len(rows))
    for channel, profile in PROFILES[reading_type].items():
        values = rows[channel]
        assert values.between(profile.minimum, profile.maximum).all()
        assert (values == values.round(3)).all()
        assert values.mean() == pytest.approx(
            profile.mean, abs=tolerance * profile.stddev
        )
        assert values.std() == pytest.approx(
            profile.stddev, abs=tolerance * profile.stddev
        )
    assert np.abs(rows.corr().to_numpy() - np.eye(len(CHANNELS))).max() < tolerance


def test_generated_values_are_clamped_to_profile_range(spark):
    narrow_profiles = {"an3": ChannelProfile(-0.5, 0.25, 0, 10)}
    values = to_pandas(
        generate_readings(spark.range(500), HEALTHY, narrow_profiles)
    ).an3
    assert (values.min(), values.max()) == (-0.5, 0.25)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: generate_readings(df, HEALTHY, seed=seed),
        lambda df, seed: sampling.with_random_position(df, SAMPLE_KEY, seed),
        lambda df, seed: sampling.with_split(df, SAMPLE_KEY, seed=seed),
        lambda df, seed: sampling.with_fold(df, SAMPLE_KEY, seed=seed),
        lambda df, seed: sampling.with_group_fold(df, "id", seed=seed),
    ],
    ids=["generate", "shuffle", "split", "fold", "group_fold"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, small_dir, draw):
    samples = read_samples(spark, small_dir)
    baseline = draw(samples, 1).collect()
    assert_same_rows(
        draw(samples.repartition(5).sortWithinPartitions("an5"), 1).collect(), baseline
    )
    assert set(draw(samples, 2).collect()) != set(baseline)


def test_shuffle_is_permutation_uncorrelated_with_row_values(spark, data_dir):
    shuffled_df = datasets.shuffle_rows(spark, data_dir)
    assert_matches_sql(
        shuffled_df.drop("row_position"), data_dir, datasets_sql.ALL_SAMPLES
    )
    rows = to_pandas(shuffled_df)
    assert sorted(rows.row_position) == list(range(1, len(rows) + 1))
    for _, class_rows in rows.groupby("reading_type"):
        assert_fraction_close(class_rows.row_position / len(rows), 0.5, 1.5)
        correlations = class_rows[["id", *CHANNELS]].corrwith(class_rows.row_position)
        assert correlations.abs().max() < 5 / math.sqrt(len(class_rows))


def test_fleet_split_includes_each_valid_reading_once(spark, data_dir, outputs):
    split_df = datasets.train_test_split(spark, data_dir, outputs.folder)
    assert_matches_sql(split_df.drop("split"), data_dir, datasets_sql.READINGS_TO_SPLIT)
    rows = to_pandas(split_df)
    for _, class_rows in rows.groupby("reading_type"):
        assert_fraction_close(class_rows.split == "test", 0.2, 2)
    reported_counts = spark.read.parquet(outputs.path("split_counts")).collect()
    assert dict(reported_counts) == rows.split.value_counts().to_dict()


def test_folds_divide_training_rows_evenly(spark, data_dir):
    rows = to_pandas(datasets.kfold_assign(spark, data_dir))
    assert_fraction_close(rows.split == "test", 0.2, 2)
    assert (rows.fold.isna() == (rows.split == "test")).all()
    for _, class_rows in rows.dropna().groupby("reading_type"):
        for fold in range(3):
            assert_fraction_close(class_rows.fold == fold, 1 / 3, 2.5)
    folds_by_id = rows.pivot(index="id", columns="reading_type", values="fold").dropna()
    assert_fraction_close(folds_by_id[HEALTHY] == folds_by_id[DAMAGED], 1 / 3, 2.5)
    counts = datasets.split_counts(spark, data_dir).collect()
    assert dict(counts) == rows.split.value_counts().to_dict()


@pytest.mark.parametrize(
    "n_keys, sizes", [(1, [1]), (3, [1, 1, 1]), (1000, [334, 333, 333])]
)
def test_group_folds_have_balanced_key_counts(spark, n_keys, sizes):
    df = spark.range(3000).select((F.col("id") % n_keys).alias("key"))
    folds = to_pandas(sampling.with_group_fold(df, "key")).drop_duplicates()
    assert folds.groupby("fold").size().tolist() == sizes


def test_featurizer_scales_without_centering_and_breaks_label_ties_alphabetically(
    spark,
):
    rows = [
        (n, 2.0 * n, *[5.0] * 7, name)
        for n, name in enumerate([HEALTHY, DAMAGED, "WORN"], 1)
    ]
    samples = spark.createDataFrame(rows, SAMPLES_SCHEMA)
    features = expand_scaled_channels(
        fit_featurizer(samples).transform(samples), ["id"], "label"
    )
    actual = features.select("id", "scaled_an3", "scaled_an4", "label").collect()
    assert_same_rows(
        actual, [(1, 1.0, 0.0, 1.0), (2, 2.0, 0.0, 0.0), (3, 3.0, 0.0, 2.0)]
    )


def test_features_are_zero_without_samples(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, fleet_readings=make_edge_case_tables()["fleet_readings"]
    )
    features = datasets.featurize_new_readings(spark, input_dir)
    assert_matches_sql(features, input_dir, datasets_sql.FLEET_FEATURES)
    assert datasets.featurize_readings(spark, input_dir).collect() == []
