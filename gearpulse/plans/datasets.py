"""Jobs that build training data: generate, combine, shuffle, split and featurize."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.readings import (
    DAMAGED,
    HEALTHY,
    has_all_channels,
    has_label,
    is_usable,
)
from gearpulse.ml.classifiers import save_model
from gearpulse.ml.features import fit_featurizer, expand_scaled_channels
from gearpulse.operators import outages, sampling
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.operators.generation import generate_readings
from gearpulse.operators.labels import with_label_index
from gearpulse.schemas import SAMPLE_KEY
from gearpulse.sources.database import DAMAGED_VIEW, HEALTHY_VIEW, register_sample_views
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.tables import (
    read_samples_by_class,
    read_feed,
    read_samples,
    read_table,
)


def generate_damaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic damaged reading per damaged sample ID."""
    return generate_readings(read_table(spark, data_dir, "damaged_readings"), DAMAGED)


def generate_healthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic healthy reading per healthy sample ID."""
    return generate_readings(read_table(spark, data_dir, "healthy_readings"), HEALTHY)


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the healthy and damaged samples without deduplicating."""
    return read_samples(spark, data_dir)


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view for each sample class and return the row count of each view."""
    register_sample_views(*read_samples_by_class(spark, data_dir))
    count_queries = [
        f"SELECT '{view}' AS view_name, count(*) AS n_rows FROM {view}"
        for view in (HEALTHY_VIEW, DAMAGED_VIEW)
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 100) -> DataFrame:
    """Return the ``n_rows`` samples with the lowest IDs in each class, for inspection."""
    healthy_df, damaged_df = (
        df.orderBy("id").limit(n_rows) for df in read_samples_by_class(spark, data_dir)
    )
    return healthy_df.unionByName(damaged_df)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the samples in a reproducible random order that mixes both classes evenly."""
    return sampling.with_random_position(read_samples(spark, data_dir), SAMPLE_KEY)


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled fleet readings about 80/20, with no duplicates across train and test.

    Writes ``assignments`` and reports ``split_counts``.
    """
    outputs = OutputStore(spark, output_dir)
    readings = deduplicate_readings(
        read_feed(spark, data_dir), has_all_channels(), has_label()
    )
    split_df = sampling.with_split(
        readings.select("reading_id", "reading_type"), ["reading_id"]
    )
    assignments = outputs.write("assignments", split_df)
    outputs.report("split_counts", sampling.count_by_split(assignments))
    return assignments


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in the train and test splits used by the training jobs."""
    return sampling.count_by_split(
        sampling.with_split(read_samples(spark, data_dir), SAMPLE_KEY)
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's split and cross-validation fold, as used by the training jobs.

    ``fold`` is null for test rows.
    """
    samples = read_samples(spark, data_dir).select(*SAMPLE_KEY)
    assignments = sampling.with_fold(
        sampling.with_split(samples, SAMPLE_KEY), SAMPLE_KEY
    )
    return assignments.withColumn(
        "fold", F.when(sampling.in_split(sampling.TRAIN), F.col("fold"))
    )


def featurize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the featurizer and return each sample's scaled channels and numeric label."""
    samples = read_samples(spark, data_dir)
    return expand_scaled_channels(
        fit_featurizer(samples).transform(samples), SAMPLE_KEY, "label"
    )


def featurize_new_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the featurizer on the samples, save and reload it, and apply it to the fleet readings."""
    fitted_model = fit_featurizer(read_samples(spark, data_dir))
    featurizer = PipelineModel.load(
        save_model(fitted_model, OutputStore(spark, output_dir), "featurizer")
    )
    readings = deduplicate_readings(read_feed(spark, data_dir), has_all_channels())
    features_df = featurizer.transform(readings.drop("reading_type", "label"))
    return expand_scaled_channels(features_df, ["reading_id", "asset_id"])


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw labels of the fleet readings by descending frequency."""
    labelled_readings = (
        read_feed(spark, data_dir).select("reading_id", "reading_type").dropna()
    )
    return with_label_index(labelled_readings.distinct())


def label_from_service_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the feed from logged failures and repairs, for fleets without manual labels.

    Overwrites ``training_readings`` with the deduplicated usable readings and their channels, and
    reports ``label_agreement`` against any manual labels. Returns each reading's label and its
    ongoing or next failure.
    """
    outputs = OutputStore(spark, output_dir)
    service_log = read_table(spark, data_dir, "service_log")
    readings = deduplicate_readings(
        read_feed(spark, data_dir).drop("sent_at"), is_usable()
    )
    training_readings = outputs.write(
        "training_readings", outages.with_log_label(readings.drop("label"), service_log)
    )
    outputs.report("label_agreement", outages.label_agreement(training_readings))
    return training_readings.select(
        "reading_id",
        "asset_id",
        "ts",
        "log_label",
        "failure_id",
        "hours_to_failure",
        "disagrees",
    )
