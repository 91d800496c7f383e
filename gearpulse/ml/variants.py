"""Damage model variants: class weighting, master data features and logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.aggregates import sample_stddev, has_multiple_values
from gearpulse.functions.readings import CHANNELS
from gearpulse.ml.classifiers import random_forest, train_model
from gearpulse.ml.validation import train_and_score
from gearpulse.operators.assets import with_record_as_of
from gearpulse.operators.joins import lookup_join
from gearpulse.operators.sampling import TRAIN, in_split, with_split
from gearpulse.schemas import SAMPLE_KEY
from gearpulse.workspace import materialize, create_small_df

# Pseudo-count of readings used to shrink a manufacturer's damage rate towards the fleet average.
SMOOTHING_WEIGHT = 20

# Lower than any real value, so a tree can isolate missing master data with a single split.
MISSING_VALUE_SENTINEL = -1e9


def with_class_weight(rows: DataFrame) -> DataFrame:
    """Add a balanced ``class_weight`` to training rows so both classes have equal total weight."""
    train_df = rows.filter(in_split(TRAIN))
    n_rows, n_damaged = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    class_size = F.when(F.col("label") == 1, n_damaged).otherwise(n_rows - n_damaged)
    return rows.withColumn(
        "class_weight", F.when(in_split(TRAIN), n_rows / (2.0 * class_size))
    )


def score_with_asset_features(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Split labelled readings and score them using vibration and point-in-time master data."""
    projected_df = readings.select("reading_id", "asset_id", "ts", "label", *CHANNELS)
    enriched_df = with_record_as_of(
        projected_df, records, "gearbox_manufacturer", "turbine_capacity"
    )
    numeric_cols = ["turbine_capacity", "days_since_maintenance"]
    features_df = enriched_df.select(
        "reading_id",
        "record_id",
        "label",
        *CHANNELS,
        *[
            F.coalesce(name, F.lit(MISSING_VALUE_SENTINEL)).alias(name)
            for name in numeric_cols
        ],
        F.upper("gearbox_manufacturer").alias("maker"),
    )
    encoded_df = _target_encode_manufacturer(
        with_split(materialize(features_df), ["reading_id"])
    )
    feature_cols = [*CHANNELS, *numeric_cols, "maker_rate"]
    train_df = encoded_df.filter(in_split(TRAIN))
    return train_and_score(
        train_df, encoded_df, ["reading_id"], random_forest(), feature_cols
    )


def _target_encode_manufacturer(rows: DataFrame) -> DataFrame:
    """Target-encode each manufacturer as its smoothed damage rate on the training split.

    This supports any number of manufacturers. Those unseen in training get the fleet-wide rate,
    and a null manufacturer gets the sentinel value.
    """
    train_df = rows.filter(in_split(TRAIN))
    fleet_rate = train_df.agg(F.zeroifnull(F.avg("label"))).first()[0]
    smoothed_rate = (F.sum("label") + SMOOTHING_WEIGHT * fleet_rate) / (
        F.count("*") + SMOOTHING_WEIGHT
    )
    rates_df = (
        train_df.dropna(subset="maker")
        .groupBy("maker")
        .agg(smoothed_rate.alias("maker_rate"))
    )
    fallback_rate = F.when(F.isnull("maker"), MISSING_VALUE_SENTINEL).otherwise(
        fleet_rate
    )
    joined_df = lookup_join(rows, rates_df, ["maker"])
    return joined_df.withColumn("maker_rate", F.coalesce("maker_rate", fallback_rate))


def fit_amplitude_coefficients(
    rows: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on scaled amplitudes and return its intercept and coefficients.

    Damage changes a channel's variance rather than its mean, so a linear model needs absolute
    values. The fit minimises the mean log loss plus ``l2_penalty`` times the sum of squared
    coefficients. Unless both classes are present, no minimum exists and the result is empty.
    """
    spark = rows.sparkSession
    schema = "term string, coefficient double"
    stddev_exprs = [sample_stddev(F.col(name)) for name in CHANNELS]
    has_both_classes, *stddevs = rows.agg(
        has_multiple_values(F.col("label")), *stddev_exprs
    ).first()
    if not has_both_classes:
        return create_small_df(spark, [], schema)
    amplitudes = {
        name: F.abs(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(CHANNELS, stddevs)
    }
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-12, maxIter=500
    )
    model = train_model(
        rows.withColumns(amplitudes), SAMPLE_KEY, estimator, scale=False
    ).stages[-1]
    coefficients = zip(CHANNELS, model.coefficients.toArray().tolist())
    return create_small_df(
        spark, [("intercept", model.intercept), *coefficients], schema
    )
