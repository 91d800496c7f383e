"""Test that models meet minimum holdout metrics and that their reports are accurate."""

import math

import duckdb
import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS
from gearpulse.ml.classifiers import (
    NoTrainingRows,
    random_forest,
    score_readings,
    train_model,
)
from gearpulse.ml.deployed import score_with_trees
from gearpulse.ml.export import export_truncated_forests
from gearpulse.ml.features import with_label
from gearpulse.ml.study import FINAL_CONFIG, FOREST_CONFIG, GBT_CONFIG
from gearpulse.ml.tuning import CrossValidationScores, tune
from gearpulse.plans import training
from gearpulse.plans.training_sql import LINE_LABELS, SAMPLE_LABELS
from gearpulse.schemas import SAMPLE_KEY
from gearpulse.sources.tables import read_samples
from tests.compare import assert_matches_sql, assert_same_rows, auroc, to_pandas

CONDITION_PATTERN = r"an\d+ (?:<=|>) -?\d+\.\d+"
RULE_PATTERN = rf"TRUE|{CONDITION_PATTERN}(?: AND {CONDITION_PATTERN}){{0,4}}"


def validate_and_get_test_rows(scored_df, data_dir, min_auroc):
    """Run the shared assertions on scored samples and return the test split."""
    assert_matches_sql(scored_df.select(*SAMPLE_KEY, "label"), data_dir, SAMPLE_LABELS)
    rows = to_pandas(scored_df)
    test = rows[rows.split == "test"]
    assert not rows.isna().any().any() and rows.p_damaged.between(0, 1).all()
    assert (rows.prediction == (rows.p_damaged > 0.5)).all()
    assert rows.best_depth.nunique() == 1 and rows.best_depth[0] in (4, 5, 6)
    assert abs(len(test) / len(rows) - 0.2) < 2 / math.sqrt(len(rows))
    assert auroc(test.p_damaged, test.label) >= min_auroc
    assert (test.prediction == test.label).mean() >= (test.label == 0).mean() - 0.005
    return test


@pytest.mark.parametrize(
    "job, floor",
    [(training.gbt_tune_and_score, 0.85), (training.forest_tune_and_score, 0.88)],
)
def test_tuned_model_meets_min_auroc_and_matches_reports(
    spark, data_dir, outputs, job, floor
):
    scored_df = job(spark, data_dir, outputs.folder)
    test = validate_and_get_test_rows(scored_df, data_dir, floor)

    summary = spark.read.parquet(outputs.path("summary")).first()
    assert (summary.n_train, summary.n_test) == (
        scored_df.count() - len(test),
        len(test),
    )
    assert summary.auroc == pytest.approx(auroc(test.p_damaged, test.label))
    assert summary.accuracy == pytest.approx((test.prediction == test.label).mean())
    assert spark.sql("SELECT count(*) FROM predictions").first()[0] == len(test)
    importances_df = spark.read.parquet(outputs.path("importances"))
    assert (
        importances_df.where("weight_rank = 1").first().feature == summary.top_feature
    )

    trees_df = spark.read.parquet(outputs.path("trees"))
    rescored_df = score_with_trees(read_samples(spark, data_dir), trees_df)
    columns = [*SAMPLE_KEY, "p_damaged"]
    assert_same_rows(
        rescored_df.select(columns).collect(), scored_df.select(columns).collect()
    )


def test_final_model_reloads_as_pipeline_model_with_same_scores(
    spark, data_dir, outputs
):
    scored_df = training.final_model_build(spark, data_dir, outputs.folder)
    validate_and_get_test_rows(scored_df, data_dir, 0.88)
    assert scored_df.where("p_damaged <> p_before_save").isEmpty()
    raw_df = read_samples(spark, data_dir).select(*CHANNELS)
    assert (
        "probability"
        in PipelineModel.load(outputs.path("model")).transform(raw_df).first()
    )


@pytest.mark.parametrize(
    "job, floor", [(training.gbt_grid_cv, 0.83), (training.rf_grid_cv, 0.88)]
)
def test_grid_search_refits_depth_with_best_mean_auroc(
    spark, data_dir, outputs, job, floor
):
    grid = to_pandas(job(spark, data_dir, outputs.folder))
    means = grid.groupby("max_depth").auroc.mean()
    n_train = (
        GBT_CONFIG.split(read_samples(spark, data_dir)).where("split = 'train'").count()
    )
    assert len(grid) == 9 and set(grid.groupby("max_depth").n_validation.sum()) == {
        n_train
    }
    assert np.allclose(grid.mean_auroc, means[grid.max_depth])
    assert means.between(floor, 1, inclusive="left").all()
    assert (grid.is_best == (grid.max_depth == means.idxmax())).all()
    assert (
        PipelineModel.load(outputs.path("model")).stages[-1].getMaxDepth()
        == means.idxmax()
    )


def test_truncated_forest_matches_forest_trained_at_same_depth(spark, filled_dir):
    df = with_label(read_samples(spark, filled_dir))
    forests = {
        depth: train_model(df, SAMPLE_KEY, random_forest(depth))
        for depth in (1, 4, 5, 6)
    }
    truncated_df = score_with_trees(
        df, export_truncated_forests(spark, forests[6], list(forests))
    )
    for depth, forest in forests.items():
        results = truncated_df.where(f"model_name = '{depth}'"), score_readings(
            df, forest
        )
        assert_same_rows(
            *(result.select(*SAMPLE_KEY, "p_damaged").collect() for result in results)
        )


@pytest.mark.parametrize(
    "job, floor", [(training.gbt_train, 0.85), (training.rf_train, 0.88)]
)
def test_untuned_models_meet_min_auroc(spark, data_dir, job, floor):
    test = to_pandas(job(spark, data_dir))
    assert auroc(test.p_damaged, test.label) >= floor


def test_full_study_overwrites_previous_run(spark, awkward_dir, data_dir, outputs):
    options = {"table_format": "orc", "depths": [2], "rounds": 1, "folds": 2}
    first_run_df = training.full_study_run(
        spark, awkward_dir, outputs.folder, **options
    )
    assert {row.best_depth for row in first_run_df.collect()} == {2}
    assert (
        spark.table("gearpulse_study.bronze_wt_data").inputFiles()[0].endswith(".orc")
    )
    summary = to_pandas(training.full_study_run(spark, data_dir, outputs.folder))
    summary = summary.set_index("model_name")
    labels = to_pandas(with_label(read_samples(spark, data_dir))).label
    assert sorted(summary.index) == ["final", "forest", "gbt"]
    assert set(summary.n_rows) == set(summary.n_train + summary.n_test) == {len(labels)}
    assert set(summary.n_damaged) == {labels.sum()}
    assert summary.n_test["gbt"] == summary.n_test["forest"] != summary.n_test["final"]
    assert (summary.auroc >= 0.85).all() and (
        summary.accuracy >= 0.98 - labels.mean()
    ).all()
    assert set(summary.top_feature[["forest", "final"]]) <= {"an9", "an3", "an5"}
    assert spark.read.parquet(outputs.path("final/predictions")).count() == len(labels)


def test_upload_study_scores_all_valid_lines_with_shared_split(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored_df = training.own_data_study(spark, folder)
    labels_df = scored_df.select("file_name", "line_no", "model_name", "label")
    assert_matches_sql(labels_df, folder, LINE_LABELS)
    rows = to_pandas(scored_df)
    assert set(rows.groupby(["file_name", "line_no"]).split.nunique()) == {1}
    assert (rows.prediction == (rows.p_damaged > 0.5)).all() and set(
        rows.best_depth
    ) <= {4, 5, 6}
    accuracy_sql = (
        "SELECT model_name, avg(int(prediction = label)) FROM predictions GROUP BY 1"
    )
    accuracies = dict(spark.sql(accuracy_sql).collect())
    assert set(accuracies) == {"gbt", "forest"}
    for name, accuracy in accuracies.items():
        preds = rows[rows.model_name == name]
        test = preds[preds.split == "test"]
        assert abs(len(test) / len(preds) - 0.2) < 2 / math.sqrt(len(preds))
        assert auroc(test.p_damaged, test.label) >= 0.85
        assert np.allclose(
            [accuracy, *preds.test_accuracy], (test.prediction == test.label).mean()
        )


@pytest.mark.parametrize("recipe, n_scalers", [(FINAL_CONFIG, 4), (FOREST_CONFIG, 1)])
def test_only_final_model_refits_scaler_per_fold(
    spark, awkward_dir, monkeypatch, recipe, n_scalers
):
    stddevs, original_fit = set(), StandardScaler._fit

    def fit_spy(scaler, df):
        scaler_model = original_fit(scaler, df)
        stddevs.add(round(scaler_model.std[0], 9))
        return scaler_model

    monkeypatch.setattr(StandardScaler, "_fit", fit_spy)
    recipe.tune(read_samples(spark, awkward_dir))
    assert len(stddevs) == n_scalers


def test_feature_importances_sum_to_one_and_rank_an9_near_top(spark, data_dir):
    weights = to_pandas(training.feature_importance(spark, data_dir)).sort_values(
        "weight_rank"
    )
    for name, top_k in (("forest", 2), ("gbt", 4)):
        ranking = weights[weights.model_name == name]
        assert sorted(ranking.feature) == sorted(CHANNELS)
        assert (
            ranking.weight.sum() == pytest.approx(1)
            and ranking.weight.is_monotonic_decreasing
        )
        assert "an9" in list(ranking.feature[:top_k])


def test_tree_rules_match_reported_row_counts(spark, data_dir):
    rules = to_pandas(training.tree_rules(spark, data_dir))
    samples = to_pandas(with_label(read_samples(spark, data_dir)))
    assert rules.groupby("model_name").tree_no.nunique().to_dict() == {
        "forest": 20,
        "gbt": 5,
    }
    forest_score = np.zeros(len(samples))
    for (name, _), leaves in rules.groupby(["model_name", "tree_no"]):
        assert leaves.rule_text.str.fullmatch(RULE_PATTERN).all()
        assert sorted(leaves.leaf_no) == list(range(len(leaves)))
        matches = evaluate_rules(samples, leaves.rule_text)
        assert (matches.sum(axis=0) == 1).all()
        assert (matches.sum(axis=1) == leaves.n).all()
        assert (matches @ samples.label.to_numpy() == leaves.n_damaged).all()
        forest_score += (name == "forest") * (leaves.leaf_value.to_numpy() @ matches)
    assert auroc(forest_score, samples.label) >= 0.88


def evaluate_rules(samples, rule_texts):
    """Evaluate the rules in DuckDB and return a boolean matrix of shape (n_rules, n_samples)."""
    return duckdb.from_df(samples).project(", ".join(rule_texts)).df().to_numpy().T


def test_seeded_model_is_independent_of_input_partitioning(spark, small_dir):
    df = with_label(read_samples(spark, small_dir))
    models = [
        train_model(data, SAMPLE_KEY, random_forest())
        for data in (df, df.repartition(7))
    ]
    assert_same_rows(*(score_readings(df, model).collect() for model in models))


def test_seeded_model_is_independent_of_cluster_size(spark, data_root, monkeypatch):
    df = with_label(read_samples(spark, str(data_root / "sf0.1")))
    forests = set()
    for n_cores in (2, 4, 8):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        forest = train_model(df, SAMPLE_KEY, random_forest(), scale=False).stages[-1]
        forests.add(forest.toDebugString.partition("\n")[2])
    assert len(forests) == 1


def test_scoring_succeeds_after_session_uses_observation(spark, small_dir):
    df = with_label(read_samples(spark.newSession(), small_dir))
    df.observe(Observation(), F.count("*")).collect()
    assert (
        score_readings(df, train_model(df, SAMPLE_KEY, random_forest()))
        .first()
        .is_scored
    )


@pytest.mark.parametrize(
    "recipe", [GBT_CONFIG, FINAL_CONFIG], ids=lambda config: config.name
)
def test_single_class_yields_undefined_auroc_and_smallest_depth(
    spark, awkward_dir, recipe
):
    healthy_df = read_samples(spark, awkward_dir).where("reading_type = 'HEALTHY'")
    search = recipe.tune(healthy_df)
    assert search.scores.aurocs == dict.fromkeys((4, 5, 6), [None] * 3)
    assert search.scores.best() == 4
    assert score_readings(healthy_df, search.model).where("prediction = 1").isEmpty()


def test_training_raises_on_empty_input(spark, small_dir):
    empty_df = with_label(read_samples(spark, small_dir)).limit(0)
    with pytest.raises(NoTrainingRows):
        train_model(empty_df, SAMPLE_KEY, random_forest())


def test_cv_scores_skip_undefined_folds_and_select_first_on_tie():
    scores = CrossValidationScores(
        [5, 5], {4: [None, None], 5: [0.75, None], 6: [0.5, 1.0]}
    )
    assert [scores.mean(depth) for depth in (4, 5, 6)] == [None, 0.75, 0.75]
    assert scores.best() == 5


def test_tune_supports_arbitrary_classifier_and_hyperparameter(spark, data_dir):
    df = with_label(read_samples(spark, data_dir))
    estimator = DecisionTreeClassifier(seed=1)
    search = tune(
        df, SAMPLE_KEY, estimator, "minInstancesPerNode", [10**6, 5], n_folds=2
    )
    assert search.scores.aurocs[10**6] == [0.5, 0.5]
    assert search.model.stages[-1].getMinInstancesPerNode() == 5
