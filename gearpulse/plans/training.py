"""Jobs that train, tune and explain damage models on labelled samples.

Tuning jobs cross-validate ``depths`` over ``folds`` folds and are deterministic for a given ``seed``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED
from gearpulse.functions.readings import DAMAGED
from gearpulse.ml.classifiers import (
    BOOSTING_ROUNDS,
    run_fits,
    save_model,
    score_readings,
    with_probability,
)
from gearpulse.ml.deployed import count_leaf_readings, extract_leaf_rules
from gearpulse.ml.explain import importance_table
from gearpulse.ml.export import export_trees
from gearpulse.ml.features import with_label
from gearpulse.ml.study import (
    FINAL_CONFIG,
    FOREST_CONFIG,
    GBT_CONFIG,
    TrainingSpec,
    StudySettings,
    register_predictions_view,
    run_experiments,
    run_experiment,
)
from gearpulse.ml.tuning import DEPTHS, depth_scores_to_df
from gearpulse.operators import uploads
from gearpulse.operators.profiles import count_labels, describe_channels
from gearpulse.operators.sampling import N_FOLDS, TEST, in_split
from gearpulse.schemas import LINE_KEY, SAMPLE_KEY
from gearpulse.sources.database import load_bronze, write_bronze
from gearpulse.sources.files import read_validated_lines
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.tables import read_samples_by_class, read_samples


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "gearpulse_study",
    table_format: str = "parquet",
    depths: Sequence[int] = DEPTHS,
    rounds: int = BOOSTING_ROUNDS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the study end to end: load, profile, tune both classifiers and save the deployable model.

    Resets ``database``, reports ``class_counts`` and ``class_summaries``, and writes a model, its
    predictions and its explanations under each of ``gbt``, ``forest`` and ``final``. A rerun
    overwrites them. Registers the test rows as the SQL view ``predictions``. Returns one row per model.
    """
    outputs = OutputStore(spark, output_dir)
    settings = StudySettings(depths, rounds, folds, seed)
    samples_by_class = read_samples_by_class(spark, data_dir)
    bronze = load_bronze(
        *samples_by_class, database, outputs.uri("warehouse"), table_format
    )
    class_counts = dict(
        outputs.report("class_counts", count_labels(bronze)).drop("n").collect()
    )
    outputs.report("class_summaries", describe_channels(bronze))

    experiments = run_experiments(
        bronze,
        [spec.using(settings) for spec in (GBT_CONFIG, FOREST_CONFIG, FINAL_CONFIG)],
        outputs,
    )
    register_predictions_view(*experiments)
    summaries = reduce(
        DataFrame.union, [experiment.summary for experiment in experiments]
    )
    overview = summaries.select(
        "model_name",
        F.lit(sum(class_counts.values())).cast("bigint").alias("n_rows"),
        F.lit(class_counts.get(DAMAGED, 0)).cast("bigint").alias("n_damaged"),
        *summaries.drop("model_name").columns,
    )
    return outputs.report("overview", overview)


def own_data_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str | None = None,
    database: str = "gearpulse_own_data",
    table_format: str = "parquet",
    depths: Sequence[int] = DEPTHS,
    rounds: int = BOOSTING_ROUNDS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune GBT and random forest models on user-supplied labelled files and score every valid line.

    If ``file_format`` is csv or json, ``data_dir`` points to the files; otherwise its
    ``upload_lines`` table is read. Invalid lines go to ``quarantine``. Valid lines overwrite the
    bronze table in ``database``, and both models train on the same split of it. Each model is saved
    with its scaler and reports under ``gbt`` or ``forest``, and the test rows are registered as the
    SQL view ``predictions``. Returns one row per valid line and model.
    """
    outputs = OutputStore(spark, output_dir)
    settings = StudySettings(depths, rounds, folds, seed)
    with uploads.sorted_out(read_validated_lines(spark, data_dir, file_format)) as (
        valid_lines,
        invalid_lines,
    ):
        outputs.write("quarantine", invalid_lines)
        bronze = write_bronze(
            valid_lines, LINE_KEY, database, outputs.uri("warehouse"), table_format
        )

    specs = [spec.using(settings, LINE_KEY) for spec in (GBT_CONFIG, FOREST_CONFIG)]
    experiments = run_experiments(bronze, specs, outputs)
    accuracy_exprs = [
        F.when(
            F.col("model_name") == experiment.name, experiment.summary.first().accuracy
        )
        for experiment in experiments
    ]
    return register_predictions_view(*experiments).select(
        *LINE_KEY,
        "model_name",
        *experiments[0].predictions.drop(*LINE_KEY).columns,
        F.coalesce(*accuracy_exprs).cast("double").alias("test_accuracy"),
    )


def _train_and_score_samples(
    samples: DataFrame, spec: TrainingSpec, output_dir: str | None
) -> DataFrame:
    experiment = run_experiment(
        samples, spec, OutputStore(samples.sparkSession, output_dir)
    )
    register_predictions_view(experiment)
    return experiment.predictions


def gbt_tune_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    rounds: int = BOOSTING_ROUNDS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune, save, evaluate and explain a GBT model, then score all samples with it.

    Also registers the test rows as the SQL view ``predictions``.
    """
    spec = GBT_CONFIG.using(StudySettings(depths, rounds, folds, seed))
    return _train_and_score_samples(read_samples(spark, data_dir), spec, output_dir)


def forest_tune_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune, save, evaluate and explain a random forest, then score all samples with it.

    Also registers the test rows as the SQL view ``predictions``.
    """
    spec = FOREST_CONFIG.using(StudySettings(depths, folds=folds, seed=seed))
    return _train_and_score_samples(read_samples(spark, data_dir), spec, output_dir)


def final_model_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a scaler and random forest pipeline, save it as ``model``, reload it and score raw samples.

    ``p_damaged`` comes from the reloaded model and ``p_before_save`` from the in-memory one.
    """
    spec = FINAL_CONFIG.using(StudySettings(depths, folds=folds, seed=seed))
    samples = read_samples(spark, data_dir)
    tuning_result = spec.tune(samples)
    loaded_model = PipelineModel.load(
        save_model(tuning_result.model, OutputStore(spark, output_dir))
    )
    raw_samples = spec.split(samples).drop("label")
    scored = score_readings(
        with_probability(raw_samples, tuning_result.model, "p_before_save"),
        loaded_model,
    )
    best_depth = F.lit(tuning_result.scores.best()).alias("best_depth")
    return with_label(scored).select(
        *SAMPLE_KEY,
        "label",
        "split",
        best_depth,
        "p_damaged",
        "p_before_save",
        "prediction",
    )


def _run_depth_search(
    samples: DataFrame, spec: TrainingSpec, output_dir: str | None
) -> DataFrame:
    tuning_result = spec.tune(samples)
    save_model(tuning_result.model, OutputStore(samples.sparkSession, output_dir))
    return depth_scores_to_df(samples.sparkSession, tuning_result.scores)


def gbt_grid_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    rounds: int = BOOSTING_ROUNDS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report GBT AUROC per depth and fold, and save the refitted best model as ``model``."""
    spec = GBT_CONFIG.using(StudySettings(depths, rounds, folds, seed))
    return _run_depth_search(read_samples(spark, data_dir), spec, output_dir)


def rf_grid_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report random forest AUROC per depth and fold, and save the refitted best model as ``model``."""
    spec = FOREST_CONFIG.using(StudySettings(depths, folds=folds, seed=seed))
    return _run_depth_search(read_samples(spark, data_dir), spec, output_dir)


def _score_holdout(samples: DataFrame, spec: TrainingSpec) -> DataFrame:
    scored = score_readings(
        spec.split(samples).filter(in_split(TEST)), spec.train(samples)
    )
    return scored.select(*SAMPLE_KEY, "label", "p_damaged", "prediction")


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GBT model of depth 5 without tuning, and score the held-out samples."""
    return _score_holdout(read_samples(spark, data_dir), GBT_CONFIG)


def rf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest of depth 5 without tuning, and score the held-out samples."""
    return _score_holdout(read_samples(spark, data_dir), FOREST_CONFIG)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the channels by feature importance in the tuned GBT and random forest models."""
    samples = read_samples(spark, data_dir)

    def tune_model(spec: TrainingSpec) -> tuple[str, PipelineModel]:
        return spec.name, spec.tune(samples).model

    return importance_table(
        spark,
        dict(run_fits(spark, tune_model, [GBT_CONFIG, FOREST_CONFIG], samples.count())),
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both ensembles' leaf rules in sensor units, with sample counts per rule."""
    samples = read_samples(spark, data_dir)

    def train_and_extract_rules(spec: TrainingSpec) -> DataFrame:
        trees = export_trees(spark, spec.train(samples, scale=False), spec.name)
        counts = count_leaf_readings(with_label(samples), trees)
        return counts.join(extract_leaf_rules(trees), ["tree_id", "node_no"])

    tree_no = F.col("tree_id").cast("int").alias("tree_no")
    rules = run_fits(
        spark, train_and_extract_rules, [GBT_CONFIG, FOREST_CONFIG], samples.count()
    )
    return reduce(DataFrame.union, rules).select(
        "model_name", tree_no, "leaf_no", "rule_text", "leaf_value", "n", "n_damaged"
    )
