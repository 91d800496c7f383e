"""Model training workflow: split, tune, save, score, evaluate and explain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED
from gearpulse.ml.classifiers import (
    BOOSTING_ROUNDS,
    boosted_trees,
    random_forest,
    run_fits,
    save_model,
    score_readings,
    train_model,
)
from gearpulse.ml.explain import importance_table, ranked_importances
from gearpulse.ml.export import export_trees
from gearpulse.ml.features import with_label
from gearpulse.ml.tuning import DEPTHS, SearchResult, depth_scores_to_df, tune
from gearpulse.operators.metrics import compute_model_metrics
from gearpulse.operators.sampling import (
    N_FOLDS,
    TEST,
    TRAIN,
    in_split,
    count_by_split,
    with_split,
)
from gearpulse.schemas import SAMPLE_KEY
from gearpulse.sources.database import PREDICTIONS_VIEW
from gearpulse.sources.outputs import OutputStore
from gearpulse.workspace import run_steps_concurrently, create_small_df

SUMMARY_SCHEMA = (
    "model_name string, n_train bigint, n_test bigint, best_depth int, auroc double, "
    "accuracy double, top_feature string"
)


@dataclass(frozen=True)
class StudySettings:
    """Tuning settings: candidate depths, boosting rounds, number of folds and random seed."""

    depths: Sequence[int] = DEPTHS
    rounds: int = BOOSTING_ROUNDS
    folds: int = N_FOLDS
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not self.depths or self.rounds < 1 or self.folds < 2:
            raise ValueError(
                "Tuning needs a depth, a boosting round and two folds at least."
            )


@dataclass(frozen=True)
class TrainingSpec:
    """Configuration for training a model on samples uniquely identified by ``keys``."""

    name: str
    is_boosted: bool = False
    has_own_split: bool = False
    scale_per_fold: bool = False
    cut_deepest: bool = False
    settings: StudySettings = StudySettings()
    keys: Sequence[str] = SAMPLE_KEY

    def using(
        self, settings: StudySettings, keys: Sequence[str] = SAMPLE_KEY
    ) -> TrainingSpec:
        """Return a copy with the given settings and keys.

        If any depth exceeds the default maximum, every depth is fitted separately.
        """
        cut_deepest = self.cut_deepest and max(settings.depths) <= max(DEPTHS)
        return replace(self, settings=settings, keys=keys, cut_deepest=cut_deepest)

    def learner(self) -> Estimator:
        """Build the untuned estimator."""
        seed = self.settings.seed
        rounds = self.settings.rounds
        if self.is_boosted:
            return boosted_trees(seed=seed, rounds=rounds)
        return random_forest(seed=seed)

    def split(self, samples: DataFrame) -> DataFrame:
        """Add the ``label`` and ``split`` columns to the samples."""
        return with_split(with_label(samples), self.keys, seed=self._sampling_seed)

    def train(self, samples: DataFrame, scale: bool = True) -> PipelineModel:
        """Fit the estimator on the training split without tuning."""
        train_df = self.split(samples).filter(in_split(TRAIN))
        return train_model(train_df, self.keys, self.learner(), scale=scale)

    def tune(self, samples: DataFrame) -> SearchResult:
        """Tune the estimator's maximum depth on the training split."""
        return tune(
            self.split(samples).filter(in_split(TRAIN)),
            self.keys,
            self.learner(),
            candidates=sorted(set(self.settings.depths)),
            n_folds=self.settings.folds,
            seed=self._sampling_seed,
            scale_per_fold=self.scale_per_fold,
            cut_deepest=self.cut_deepest,
        )

    @property
    def _sampling_seed(self) -> int:
        return self.settings.seed + self.has_own_split


# GBT and random forest are compared on the same split. The deployable model is evaluated on a
# separate split, and its scaler is refitted within each fold during tuning.
GBT_CONFIG = TrainingSpec("gbt", is_boosted=True)
FOREST_CONFIG = TrainingSpec("forest", cut_deepest=True)
FINAL_CONFIG = TrainingSpec(
    "final", has_own_split=True, scale_per_fold=True, cut_deepest=True
)


@dataclass(frozen=True)
class ExperimentResult:
    """A tuned model, its stored prediction for every sample, and a one-row summary."""

    name: str
    model: PipelineModel
    predictions: DataFrame
    summary: DataFrame


def train_fleet_model(samples: DataFrame, outputs: OutputStore) -> str:
    """Train the default random forest on all samples, save it as ``model``, and return its path."""
    return save_model(
        train_model(with_label(samples), SAMPLE_KEY, random_forest()), outputs
    )


def run_experiment(
    samples: DataFrame, spec: TrainingSpec, outputs: OutputStore
) -> ExperimentResult:
    """Tune a tree ensemble and save the model and its artifacts.

    Writes ``model`` and the tables ``predictions``, ``cross_validation``, ``importances``,
    ``trees`` and ``summary`` to ``outputs``. Test rows are excluded from training and tuning, and
    are held out for the summary's AUROC and accuracy.
    """
    spark, name = samples.sparkSession, spec.name
    split_df = spec.split(samples)
    search = spec.tune(samples)
    model, depth = search.model, search.scores.best()

    def write_diagnostics() -> None:
        outputs.write("trees", export_trees(spark, model, name))
        outputs.report("cross_validation", depth_scores_to_df(spark, search.scores))
        outputs.report("importances", importance_table(spark, {name: model}))

    def evaluate() -> ExperimentResult:
        scored_df = score_readings(split_df, model).withColumn(
            "best_depth", F.lit(depth)
        )
        columns = [
            *spec.keys,
            "label",
            "split",
            "best_depth",
            "p_damaged",
            "prediction",
        ]
        predictions = outputs.write("predictions", scored_df.select(columns))
        counts = dict(count_by_split(predictions).collect())
        metrics = compute_model_metrics(predictions.filter(in_split(TEST))).first()
        top_feature, _ = ranked_importances(model)[0]
        record = (
            name,
            counts[TRAIN],
            metrics.n,
            depth,
            metrics.auroc,
            metrics.accuracy,
            top_feature,
        )
        summary = outputs.report(
            "summary", create_small_df(spark, [record], SUMMARY_SCHEMA)
        )
        return ExperimentResult(name, model, predictions, summary)

    result, *_ = run_steps_concurrently(
        spark, evaluate, write_diagnostics, lambda: save_model(model, outputs)
    )
    return result


def run_experiments(
    samples: DataFrame, specs: Sequence[TrainingSpec], outputs: OutputStore
) -> list[ExperimentResult]:
    """Run one experiment per spec, writing to an output section named after the spec."""

    def run_spec(spec: TrainingSpec) -> ExperimentResult:
        return run_experiment(samples, spec, outputs.section(spec.name))

    return run_fits(samples.sparkSession, run_spec, specs, samples.count())


def register_predictions_view(*results: ExperimentResult) -> DataFrame:
    """Register test predictions as a temp view and return all predictions with ``model_name``."""
    dfs = [
        result.predictions.withColumn("model_name", F.lit(result.name))
        for result in results
    ]
    predictions = reduce(DataFrame.union, dfs)
    predictions.filter(in_split(TEST)).createOrReplaceTempView(PREDICTIONS_VIEW)
    return predictions
