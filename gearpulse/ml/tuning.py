"""Hyperparameter tuning by cross-validated AUROC."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.aggregates import has_multiple_values
from gearpulse.functions.randomness import DEFAULT_SEED
from gearpulse.ml.classifiers import fit_stages, run_fits, repartition_for_training
from gearpulse.ml.deployed import score_with_trees
from gearpulse.ml.export import export_truncated_forests
from gearpulse.ml.features import build_feature_stages
from gearpulse.operators.metrics import compute_exact_auroc
from gearpulse.operators.sampling import N_FOLDS, with_fold
from gearpulse.workspace import cached, create_small_df

DEPTHS = (4, 5, 6)

# A (candidate value, validation fold) pair.
Trial = tuple[Any, int]


@dataclass(frozen=True)
class CrossValidationScores:
    """The validation AUROC of each candidate on each fold; None where it is undefined."""

    fold_sizes: list[int]
    aurocs: dict[Any, list[float | None]]

    def mean(self, candidate: Any) -> float | None:
        """Return the candidate's mean AUROC, ignoring folds where it is undefined."""
        valid_aurocs = [auroc for auroc in self.aurocs[candidate] if auroc is not None]
        return fmean(valid_aurocs) if valid_aurocs else None

    def best(self) -> Any:
        """Return the candidate with the highest mean AUROC; the first if tied or all undefined."""
        return max(self.aurocs, key=lambda candidate: self.mean(candidate) or 0.0)


@dataclass(frozen=True)
class SearchResult:
    """The best model, refitted on all training rows, and the cross-validation scores."""

    model: PipelineModel
    scores: CrossValidationScores


def tune(
    train_df: DataFrame,
    keys: Sequence[str],
    estimator: Estimator,
    param_name: str = "maxDepth",
    candidates: Sequence[Any] = DEPTHS,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    scale_per_fold: bool = False,
    cut_deepest: bool = False,
) -> SearchResult:
    """Grid-search one hyperparameter, ``param_name``, of any probabilistic MLlib classifier.

    All candidates use the same folds. The scaler is fitted once on ``train_df``, or within each
    fold if ``scale_per_fold`` is set. Unlike MLlib's ``CrossValidator``, this reads all folds from
    one cached DataFrame, keeps per-fold scores, and excludes single-class folds from the mean.

    ``cut_deepest`` fits only the deepest forest per fold and truncates it to score every depth.
    See :func:`export_truncated_forests` for when this is equivalent to separate fits.
    """
    if cut_deepest and not (
        isinstance(estimator, RandomForestClassifier) and param_name == "maxDepth"
    ):
        raise ValueError(
            "Only the depths of a forest can be scored by cutting off the deepest."
        )
    assembler, scaler = build_feature_stages()
    readings = with_fold(train_df, keys, n_folds, seed)
    repartitioned_df = repartition_for_training(readings, keys)
    if scale_per_fold:
        shared_stages, fold_stages = [assembler], [scaler]
    else:
        shared_stages, fold_stages = fit_stages(train_df, [assembler, scaler]), []
    stages = {
        value: [*fold_stages, estimator.copy({estimator.getParam(param_name): value})]
        for value in candidates
    }
    features_df = PipelineModel(shared_stages).transform(repartitioned_df)

    with cached(
        features_df.select(shared_stages[-1].getOutputCol(), "label", "fold")
    ) as prepared_df:
        fold_stats = (
            prepared_df.groupBy("fold")
            .agg(F.count("*"), has_multiple_values(F.col("label")))
            .collect()
        )
        fold_sizes = {fold: size for fold, size, _ in fold_stats}
        usable_folds = [
            fold for fold, _, has_both in fold_stats if has_both and len(fold_stats) > 1
        ]

        evaluator = _TrialEvaluator(readings, shared_stages, prepared_df, stages)
        score_fn, values_to_fit = evaluator.score_one, candidates
        if cut_deepest:
            score_fn, values_to_fit = evaluator.score_all_depths, [max(candidates)]
        rows_per_fit = sum(fold_sizes.values()) - min(fold_sizes.values())
        results = run_fits(
            train_df.sparkSession,
            score_fn,
            product(values_to_fit, usable_folds),
            rows_per_fit,
        )

        auroc_by_trial = ChainMap(*results)
        folds = range(n_folds)
        scores = CrossValidationScores(
            [fold_sizes.get(fold, 0) for fold in folds],
            {
                value: [auroc_by_trial.get((value, fold)) for fold in folds]
                for value in candidates
            },
        )
        best_stages = fit_stages(prepared_df, stages[scores.best()])
    return SearchResult(PipelineModel([*shared_stages, *best_stages]), scores)


@dataclass(frozen=True)
class _TrialEvaluator:
    """Fits a candidate's ``stages`` on the training folds and scores it on the validation fold.

    ``prepared`` is ``readings`` transformed by ``shared``, the fitted stages all candidates use.
    """

    readings: DataFrame
    shared: list[Transformer]
    prepared: DataFrame
    stages: dict[Any, list[Estimator]]

    def score_one(self, trial: Trial) -> dict[Trial, float]:
        """Compute the validation AUROC for a single trial."""
        _, fold = trial
        validation_df = self.prepared.filter(F.col("fold") == fold)
        return {trial: model_auroc(PipelineModel(self._fit(trial)), validation_df)}

    def score_all_depths(self, trial: Trial) -> dict[Trial, float]:
        """Compute the validation AUROC at each candidate depth by truncating the trial's forest."""
        _, fold = trial
        forest = PipelineModel([*self.shared, *self._fit(trial)])
        trees = export_truncated_forests(
            self.readings.sparkSession, forest, list(self.stages)
        )
        scored_df = score_with_trees(self.readings.filter(F.col("fold") == fold), trees)
        auroc_rows = compute_exact_auroc(
            scored_df, "p_damaged", ["model_name"]
        ).collect()
        return {(int(row.model_name), fold): row.auroc for row in auroc_rows}

    def _fit(self, trial: Trial) -> list[Transformer]:
        candidate, fold = trial
        return fit_stages(
            self.prepared.filter(F.col("fold") != fold), self.stages[candidate]
        )


def has_both_classes(rows: DataFrame) -> bool:
    """Return whether the labelled rows contain both classes, as AUROC requires."""
    return bool(rows.agg(has_multiple_values(F.col("label"))).first()[0])


def model_auroc(model: PipelineModel, rows: DataFrame) -> float:
    """Compute a model's exact AUROC on labelled rows containing both classes."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return evaluator.evaluate(model.transform(rows))


def depth_scores_to_df(spark: SparkSession, scores: CrossValidationScores) -> DataFrame:
    """Convert tree depth search scores to a DataFrame with one row per depth and fold."""
    records = [
        (depth, fold, size, auroc, scores.mean(depth), depth == scores.best())
        for depth, aurocs in scores.aurocs.items()
        for fold, (size, auroc) in enumerate(zip(scores.fold_sizes, aurocs))
    ]
    schema = (
        "max_depth int, fold int, n_validation bigint, auroc double, mean_auroc double, "
        "is_best boolean"
    )
    return create_small_df(spark, records, schema)
