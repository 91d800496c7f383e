"""Evaluate scores and predictions against ``label``, where 1 is damaged and 0 is healthy.

Ranking metrics aggregate rows to class counts per distinct score and accumulate those in slices.
They are exact and avoid pairwise row comparisons.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.readings import predicted_label
from gearpulse.operators.joins import lookup_join
from gearpulse.operators.ordering import group_sum, running_sum, with_running_aggregates
from gearpulse.workspace import materialize_and_measure

# The (alarm, label) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (True, 1), "fp": (True, 0), "fn": (False, 1), "tn": (False, 0)}

# Scores within about 0.4% of each other share a bin; all doubles fit in 400,000 bins.
BINS_PER_LOG_UNIT = 256


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("damaged"),
        F.count_if(F.col("label") == 0).alias("healthy"),
    ]


def confusion_counts(is_alarm: Column, weight: Column | int = 1) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, weighting each row by ``weight``."""

    def count_cell(alarm: bool, label: int) -> Column:
        in_cell = (is_alarm == alarm) & (F.col("label") == label)
        return F.zeroifnull(F.sum(F.when(in_cell, weight)))

    return [count_cell(*cell).alias(name) for name, cell in CONFUSION_CELLS.items()]


def count_ratio(numerator_cols: Sequence[str], other_cols: Sequence[str]) -> Column:
    """Divide the sum of ``numerator_cols`` by the sum of both column lists; null if that is 0."""
    numerator, other_sum = (
        reduce(operator.add, map(F.col, names))
        for names in (numerator_cols, other_cols)
    )
    return F.try_divide(numerator, numerator + other_sum)


def compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for ``prediction`` as a single row."""
    return predictions.agg(*confusion_counts(F.col("prediction") == 1)).withColumns(
        {
            "precision": count_ratio(["tp"], ["fp"]),
            "recall": count_ratio(["tp"], ["fn"]),
            "f1": count_ratio(["tp", "tp"], ["fp", "fn"]),
        }
    )


def compute_accuracy_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and the fraction of healthy rows; null predictions count as incorrect."""
    n = F.count("*")
    return predictions.agg(
        n.alias("n"),
        F.count_if(F.isnull("prediction")).alias("n_unscored"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")), n).alias(
            "accuracy"
        ),
        F.try_divide(F.count_if(F.col("label") == 0), n).alias("healthy_share"),
    )


def count_by_threshold(
    scored: DataFrame, score_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts per group, using each distinct score as a ``threshold``.

    ``damaged`` and ``healthy`` count the rows with that score, ``tp`` and ``fp`` those with at
    least that score, and ``n_damaged`` and ``n_healthy`` the whole group.
    """
    counts = scored.groupBy(*group, F.col(score_col).alias("threshold")).agg(
        *_class_counts()
    )
    totals = {
        "tp": running_sum("damaged"),
        "fp": running_sum("healthy"),
        "n_damaged": group_sum("damaged"),
        "n_healthy": group_sum("healthy"),
    }
    with_sort_key = counts.withColumn("_falling", -F.col("threshold"))
    return with_running_aggregates(with_sort_key, group, ["_falling"], totals).drop(
        "_falling"
    )


def _auroc() -> Column:
    """Build the AUROC aggregate from ``damaged``, ``healthy`` and cumulative ``tp`` counts."""
    u_statistic = F.sum(F.col("healthy") * (F.col("tp") - F.col("damaged") / 2))
    return F.try_divide(u_statistic, _pair_count())


def _pair_count() -> Column:
    """Count damaged-healthy pairs as a double, since the count can overflow a 64-bit integer."""
    return F.sum("damaged").cast("double") * F.sum("healthy")


def _class_totals() -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(f"n_{name}") for name in ("damaged", "healthy")
    ]


def compute_exact_auroc(
    scored: DataFrame, score_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Compute exact AUROC per group, with ties counting half; null if either class is absent."""
    curve = count_by_threshold(scored, score_col, group)
    return curve.groupBy(*group).agg(*_class_totals(), _auroc().alias("auroc"))


def compute_model_metrics(scored: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, exact ``auroc`` and ``accuracy`` of ``p_damaged`` per group in one pass."""
    predicts_damaged = predicted_label(F.col("threshold")) == 1
    n = F.zeroifnull(F.sum(F.col("damaged") + F.col("healthy")))
    n_correct = F.sum(
        F.when(predicts_damaged, F.col("damaged")).otherwise(F.col("healthy"))
    )
    return (
        count_by_threshold(scored, "p_damaged", group)
        .groupBy(*group)
        .agg(
            n.alias("n"),
            _auroc().alias("auroc"),
            F.try_divide(n_correct, n).alias("accuracy"),
        )
    )


def compute_binned_auroc(
    scored: DataFrame, score_col: str, group: Sequence[str], relative_error: float
) -> DataFrame:
    """Estimate AUROC per non-null group from a histogram, guaranteed within ``relative_error``.

    Bins are logarithmic, so score spikes do not reduce their resolution. Only pairs with unequal
    scores in the same bin can be misranked, which bounds the error. Groups whose bound exceeds the
    tolerance fall back to the exact computation.
    """
    bins = scored.groupBy(
        *group, F.rint(F.log(score_col) * BINS_PER_LOG_UNIT).alias("bin")
    ).agg(*_class_counts(), (F.min(score_col) < F.max(score_col)).alias("is_mixed"))
    desc_window = Window.partitionBy(*group).orderBy(F.desc_nulls_last("bin"))
    ambiguous_pairs = F.sum(
        F.col("is_mixed").cast("double") * F.col("damaged") * F.col("healthy")
    )
    error_bound = F.try_divide(ambiguous_pairs / 2, _pair_count())
    is_coarse = F.coalesce(
        error_bound > (_auroc() - error_bound) * relative_error, F.lit(False)
    )
    estimates, n_coarse = materialize_and_measure(
        bins.withColumn("tp", F.sum("damaged").over(desc_window))
        .groupBy(*group)
        .agg(*_class_totals(), _auroc().alias("auroc"), is_coarse.alias("is_coarse")),
        F.count_if("is_coarse"),
    )
    within_tolerance = estimates.filter(~F.col("is_coarse")).drop("is_coarse")
    if not n_coarse:
        return within_tolerance
    fallback_rows = lookup_join(
        scored, estimates.filter("is_coarse").select(*group), group, "inner"
    )
    return within_tolerance.unionByName(
        compute_exact_auroc(fallback_rows, score_col, group)
    )


def compute_roc_points(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return count_by_threshold(scored, score_col).select(
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "n_damaged").alias("tpr"),
        F.try_divide("fp", "n_healthy").alias("fpr"),
        count_ratio(["tp"], ["fp"]).alias("precision"),
    )


def find_cutoffs_within_budget(
    scored: DataFrame, group: Sequence[str], budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Find the lowest ``p_damaged`` cutoff within each false-alarm budget; null if none exists."""
    budget = F.explode(F.lit(list(budgets_per_mille))).alias("budget_per_mille")
    within_budget = F.col("fp") * 1000 <= F.col("n_healthy") * F.col("budget_per_mille")
    tp, fp = (
        F.max(F.when(within_budget, F.col(name)).otherwise(0)) for name in ("tp", "fp")
    )
    return (
        count_by_threshold(scored, "p_damaged", group)
        .select("*", budget)
        .groupBy(*group, "budget_per_mille")
        .agg(
            F.min(F.when(within_budget, F.col("threshold"))).alias("cutoff"),
            tp.alias("tp"),
            fp.alias("fp"),
            F.try_divide(tp, F.max("n_damaged")).alias("recall"),
        )
    )


def compute_calibration(
    scored: DataFrame, group: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean ``p_damaged``, observed damage rate and Brier score per equal-width bin."""
    p, label = F.col("p_damaged"), F.col("label")
    bin_no = F.least(F.floor(p * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored.groupBy(*group, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg(p).alias("mean_p"),
        F.avg(label).alias("damaged_share"),
        F.avg((p - label) * (p - label)).alias("brier"),
    )


def compute_alarm_metrics_by(
    readings: DataFrame, assets: DataFrame, attribute: str
) -> DataFrame:
    """Compute confusion counts, recall and false-alarm rate of ``is_flagged`` by turbine attribute.

    Readings are aggregated per turbine first, so the join with ``assets`` is one-to-one.
    """
    totals = [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
    return (
        readings.groupBy("asset_id")
        .agg(*confusion_counts(F.col("is_flagged")))
        .join(assets.select("asset_id", attribute), "asset_id", "left")
        .groupBy(attribute)
        .agg(F.count("asset_id").alias("n_assets"), *totals)
        .withColumn("recall", count_ratio(["tp"], ["fn"]))
        .withColumn("false_alarm_rate", count_ratio(["fp"], ["tn"]))
    )
