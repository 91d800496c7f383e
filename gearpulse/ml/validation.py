"""Model validation: cross-validation by turbine, weekly backtesting and feature elimination."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS
from gearpulse.functions.times import week_of
from gearpulse.ml.classifiers import (
    NoTrainingRows,
    fit_stages,
    run_fits,
    train_model,
    repartition_for_training,
    with_probability,
)
from gearpulse.ml.explain import ranked_importances
from gearpulse.ml.features import build_feature_stages
from gearpulse.ml.tuning import has_both_classes, model_auroc
from gearpulse.operators.sampling import N_FOLDS, TEST, TRAIN, in_split, with_group_fold
from gearpulse.workspace import (
    cached,
    materialize,
    materialize_and_measure,
    run_concurrently,
    create_small_df,
)


def train_and_score(
    train_df: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    estimator: Estimator,
    feature_cols: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Fit on ``train_df`` and add ``p_damaged`` to ``rows``; null if ``train_df`` is empty."""
    try:
        return with_probability(
            rows, train_model(train_df, keys, estimator, feature_cols, scale=False)
        )
    except NoTrainingRows:
        return rows.withColumn("p_damaged", F.lit(None).cast("double"))


def cross_validate_by_asset(
    rows: DataFrame,
    keys: Sequence[str],
    estimator: Estimator,
    feature_cols: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Assign each turbine to a ``fold`` and add the out-of-fold prediction ``p_damaged``."""
    materialized_df, n_rows = materialize_and_measure(rows, F.count("*"))
    folds_df = with_group_fold(materialized_df, "asset_id")

    def score_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(F.col("fold") != fold)
        validation_df = folds_df.filter(F.col("fold") == fold)
        return train_and_score(train_df, validation_df, keys, estimator, feature_cols)

    return reduce(
        DataFrame.union, run_fits(rows.sparkSession, score_fold, range(N_FOLDS), n_rows)
    )


def backtest_weekly_training(readings: DataFrame, estimator: Estimator) -> DataFrame:
    """Score each week with a model trained on readings measured and sent before its Monday.

    Weeks whose training data does not contain both classes are skipped.
    """
    event_week = week_of("ts")
    sent_week = week_of("sent_at")
    week_cols = event_week.alias("week_start"), F.greatest(event_week, sent_week).alias(
        "last_week"
    )
    df = materialize(readings.select("reading_id", *week_cols, "label", *CHANNELS))
    weekly_counts = df.groupBy("week_start", "last_week", "label").count().collect()
    train_counts = {row.week_start: Counter() for row in weekly_counts}
    for week, class_counts in train_counts.items():
        for row in weekly_counts:
            if row.last_week < week:
                class_counts[row.label] += row["count"]

    def score_week(week: date) -> DataFrame:
        train_df = df.filter(F.col("last_week") < week)
        test_df = df.filter(F.col("week_start") == week)
        n_train = F.lit(train_counts[week].total()).cast("bigint").alias("n_train")
        scored_df = train_and_score(train_df, test_df, ["reading_id"], estimator)
        return scored_df.select(
            "reading_id", "week_start", n_train, "label", "p_damaged"
        )

    weeks = sorted(
        week for week, class_counts in train_counts.items() if len(class_counts) == 2
    )
    schema = "reading_id bigint, week_start date, n_train bigint, label double, p_damaged double"
    scored_dfs = run_fits(
        df.sparkSession, score_week, weeks, sum(row["count"] for row in weekly_counts)
    )
    return reduce(
        DataFrame.union, scored_dfs, create_small_df(df.sparkSession, [], schema)
    )


def eliminate_channels(
    rows: DataFrame, keys: Sequence[str], estimator: Estimator
) -> DataFrame:
    """Run recursive feature elimination down to one channel and report each step's test AUROC.

    ``rows`` must have ``label`` and ``split`` columns.
    """
    remaining, steps, models = list(CHANNELS), [], []
    train_df = repartition_for_training(rows.filter(in_split(TRAIN)), keys)
    test_df = rows.filter(in_split(TEST))
    with cached(train_df.select(*CHANNELS, "label")) as cached_train_df:
        while remaining:
            stages = [*build_feature_stages(remaining, scale=False), estimator]
            models.append(PipelineModel(fit_stages(cached_train_df, stages)))
            least_important, _ = ranked_importances(models[-1])[-1]
            dropped = least_important if len(remaining) > 1 else None
            steps.append((len(remaining), ",".join(remaining), dropped))
            remaining.remove(least_important)
    aurocs = [None] * len(models)
    with cached(test_df.select(*CHANNELS, "label")) as cached_test_df:
        if has_both_classes(cached_test_df):
            score_fn = partial(model_auroc, rows=cached_test_df)
            aurocs = run_concurrently(rows.sparkSession, score_fn, models)
    records = [(*step, auroc) for step, auroc in zip(steps, aurocs)]
    schema = "n_channels int, channels string, dropped string, auroc double"
    return create_small_df(rows.sparkSession, records, schema)
