"""Tests that every job with an exact SQL equivalent matches its DuckDB reference query."""

import pytest

from gearpulse.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
    maintenance,
    maintenance_sql,
    master_data,
    master_data_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    ingestion.bronze_load: ingestion_sql.STORED_SAMPLES,
    ingestion.ingest_readings: ingestion_sql.STORED_SAMPLES,
    ingestion.ingest_csv_uploads: ingestion_sql.ACCEPTED_UPLOAD_ROWS,
    ingestion.upload_validation_report: ingestion_sql.UPLOAD_OUTCOMES,
    ingestion.ingest_fleet_readings: ingestion_sql.READING_OUTCOMES,
    ingestion.incremental_fleet_load: ingestion_sql.ARCHIVE_CONTENTS,
    ingestion.label_review_merge: ingestion_sql.REVIEWED_LABELS,
    ingestion.feed_quality_report: ingestion_sql.FEED_QUALITY,
    ingestion.frozen_sensor_runs: ingestion_sql.FLATLINE_RUNS,
    master_data.asset_master_flatten: master_data_sql.FLAT_RECORDS,
    master_data.asset_master_upsert: master_data_sql.CURRENT_ASSETS,
    master_data.enrich_with_assets: master_data_sql.READINGS_WITH_CURRENT_RECORD,
    master_data.enrich_as_of_reading: master_data_sql.READINGS_WITH_RECORD_AS_OF,
    datasets.union_labelled: datasets_sql.ALL_SAMPLES,
    datasets.temp_view_sql: datasets_sql.VIEW_SIZES,
    datasets.preview_rows: datasets_sql.FIRST_SAMPLES,
    datasets.featurize_readings: datasets_sql.SAMPLE_FEATURES,
    datasets.featurize_new_readings: datasets_sql.FLEET_FEATURES,
    datasets.index_label: datasets_sql.LABEL_NUMBERS,
    datasets.label_from_service_log: datasets_sql.LOGGED_LABELS,
    exploration.exploration_report: exploration_sql.SAMPLE_OVERVIEW,
    exploration.label_counts: exploration_sql.LABEL_COUNTS,
    exploration.describe_by_label: exploration_sql.CHANNEL_SUMMARIES,
    exploration.channel_spread_ranking: exploration_sql.SPREAD_RANKING,
    exploration.histogram_by_label: exploration_sql.HISTOGRAMS,
    exploration.qq_by_label: exploration_sql.QQ_POINTS,
    exploration.box_stats_by_label: exploration_sql.BOXPLOT_STATS,
    exploration.box_outliers: exploration_sql.OUTLIERS,
    exploration.class_distance_by_channel: exploration_sql.KS_STATISTICS,
    exploration.channel_correlation: exploration_sql.CORRELATIONS,
    exploration.feature_drift: exploration_sql.DAILY_DRIFT,
    evaluation.auroc: evaluation_sql.CHANNEL_AUROCS,
    evaluation.accuracy: evaluation_sql.FLAG_ACCURACY,
    evaluation.classification_metrics: evaluation_sql.FLAG_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.metrics_by_gearbox_maker: evaluation_sql.FLAG_METRICS_BY_MANUFACTURER,
    evaluation.detection_delay: evaluation_sql.DETECTION_DELAYS,
    monitoring.damage_alerts: monitoring_sql.DAILY_ALERTS,
    monitoring.alert_episodes: monitoring_sql.EPISODES,
    monitoring.asset_daily_condition: monitoring_sql.DAILY_INDICATORS,
    monitoring.rolling_vibration_level: monitoring_sql.ROLLING_RMS,
    monitoring.degradation_trend: monitoring_sql.RMS_TRENDS,
    monitoring.clipped_asset_baseline: monitoring_sql.CLIPPED_BASELINES,
    monitoring.silent_turbines: monitoring_sql.SILENT_TURBINES,
    maintenance.maintenance_priority: maintenance_sql.SERVICE_RANKING,
    maintenance.maintenance_effect: maintenance_sql.SERVICE_EFFECTS,
    maintenance.damage_by_service_age: maintenance_sql.DAMAGE_BY_SERVICE_AGE,
    maintenance.downtime_report: maintenance_sql.MONTHLY_DOWNTIME,
    scoring.stored_model_scores: scoring_sql.MODEL_SCORES,
    scoring.stored_model_leaf_counts: scoring_sql.LEAF_COUNTS,
    scoring.stored_model_calibration: scoring_sql.CALIBRATION,
    scoring.alert_threshold_choice: scoring_sql.ALERT_CUTOFFS,
    scoring.dead_sensor_impact: scoring_sql.DEAD_SENSOR_RECALL,
    scoring.suspect_labels: scoring_sql.SUSPECT_LABELS,
    live.stream_ingest_gateway: live_sql.GATEWAY_READINGS,
    live.stream_damage_alerts: live_sql.SLIDING_ALERTS,
    live.stream_monitor_and_notify: live_sql.PROVIDER_ALERTS,
    live.stream_asset_state: live_sql.TURBINE_STATUS,
    live.stream_live_metrics: live_sql.METRICS_BY_REVIEW_DATE,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), any_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    "job",
    [
        ingestion.feed_quality_report,
        ingestion.frozen_sensor_runs,
        monitoring.asset_daily_condition,
        monitoring.clipped_asset_baseline,
        datasets.label_from_service_log,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_when_no_turbine_is_sliced(
    spark, awkward_dir, default_slices, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL[job])


def test_exploration_report_writes_chart_tables(spark, awkward_dir, outputs):
    exploration.exploration_report(spark, awkward_dir, outputs.folder)
    tables = {
        name: spark.read.parquet(outputs.path(name))
        for name in ("histogram", "qq_points", "outliers")
    }
    assert_matches_sql(tables["histogram"], awkward_dir, exploration_sql.HISTOGRAMS)
    assert_matches_sql(tables["qq_points"], awkward_dir, exploration_sql.QQ_POINTS)
    outliers = tables["outliers"].select(
        "reading_type", "id", "channel", "channel_value", "side"
    )
    assert_matches_sql(outliers, awkward_dir, exploration_sql.SAMPLE_OUTLIERS)


def test_model_comparison_matches_sql(spark, any_dir):
    comparison = scoring.model_comparison(spark, any_dir)
    assert_matches_sql(comparison.drop("run_id"), any_dir, scoring_sql.MODEL_METRICS)
