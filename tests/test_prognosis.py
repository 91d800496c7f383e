"""Tests that forecasts use only past data and rank held-out turbines by time to failure."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gearpulse.functions.readings import has_asset, has_time
from gearpulse.ml import prognosis
from gearpulse.operators.assets import get_service_dates
from gearpulse.operators.feed import deduplicate_readings
from gearpulse.operators.sampling import with_group_fold
from gearpulse.plans import maintenance, maintenance_sql
from gearpulse.schemas import CHANNELS_DDL
from gearpulse.sources.tables import read_feed, read_table
from gearpulse.workspace import materialize
from tests.compare import assert_matches_sql, assert_same_rows, auroc, to_pandas

SERVICES_SCHEMA = "asset_id bigint, service_date date, recorded_on date"


@pytest.fixture
def readings(spark, data_dir):
    return deduplicate_readings(read_feed(spark, data_dir), has_asset(), has_time())


def make_single_turbine_data(spark, labels):
    """Return one turbine's daily readings with the given labels, and an empty services table."""
    start = datetime(2025, 3, 3)
    rows = [
        (1, start + timedelta(days=n), *[1.0] * 8, label)
        for n, label in enumerate(labels)
    ]
    schema = f"asset_id bigint, ts timestamp_ntz, {CHANNELS_DDL}, label int"
    empty_services = spark.createDataFrame([], SERVICES_SCHEMA)
    return spark.createDataFrame(rows, schema), empty_services


def test_early_warning_covers_days_with_known_outcome(spark, any_dir):
    warnings = maintenance.damage_early_warning(spark, any_dir).where(
        "p_onset BETWEEN 0 AND 1"
    )
    actual = warnings.drop("fold", "p_onset")
    assert_matches_sql(actual, any_dir, maintenance_sql.DAYS_BEFORE_DAMAGE)


def test_early_warning_predicts_damage_on_unseen_turbines(spark, data_dir):
    rows = to_pandas(maintenance.damage_early_warning(spark, data_dir))
    assert set(rows.groupby("asset_id").fold.nunique()) == {1}
    assert auroc(rows.p_onset, rows.label) >= 0.72


def test_onset_probability_defaults_to_half_for_single_turbine(spark):
    readings, _ = make_single_turbine_data(spark, [0] * 6)
    assert [
        row.p_onset for row in prognosis.predict_damage_onset(readings).collect()
    ] == [0.5] * 3


def test_features_do_not_leak_labels_or_future_readings(readings):
    columns = ["asset_id", "reading_date", *prognosis.VIBRATION_FEATURES]
    past_readings = readings.where("date(ts) <= '2025-03-15'").withColumn(
        "label", F.lit(1.0)
    )
    full_features = prognosis.build_daily_features(readings).where(
        "reading_date <= '2025-03-15'"
    )
    past_features = prognosis.build_daily_features(past_readings)
    assert_same_rows(
        full_features.select(columns).collect(), past_features.select(columns).collect()
    )


def test_survival_time_ends_at_next_failure_or_is_censored_at_last_reading(spark):
    history = prognosis.build_survival_histories(
        *make_single_turbine_data(spark, [None, 0, 1, None, 0, 0])
    )
    days = to_pandas(history.orderBy("reading_date"))
    assert days.is_damaged.tolist() == [False, False, True, True, False, False]
    assert days.failed.tolist() == [1, 1, 1, 0, 0, 0]
    assert days.days_survived.tolist() == [2, 1, 0, 2, 1, 0]


def test_remaining_life_ranks_held_out_turbines_by_time_to_failure(
    spark, data_dir, readings
):
    services = get_service_dates(read_table(spark, data_dir, "asset_records"))
    history = with_group_fold(
        materialize(prognosis.build_survival_histories(readings, services)), "asset_id"
    )
    holdout = history.where(
        "fold = 0 AND NOT is_damaged AND (failed = 1 OR days_survived > 5)"
    )
    forecast = to_pandas(
        prognosis.predict_remaining_life(history.where("fold > 0"), holdout)
    )
    assert auroc(-forecast.days_left, forecast.days_survived <= 5) >= 0.7


def test_every_turbine_gets_maintenance_window_ending_when_due(spark, any_dir):
    forecast = maintenance.remaining_life_forecast(spark, any_dir)
    actual = forecast.select("asset_id", "as_of_date")
    assert_matches_sql(actual, any_dir, maintenance_sql.LATEST_TURBINE_DAYS)
    asset_readings = read_feed(spark, any_dir).where(has_asset())
    first_day, today = asset_readings.selectExpr(
        "date(min(ts))", "date(max(ts))"
    ).first()
    for row in forecast.collect():
        assert (
            0 <= row.safe_days <= row.days_left
            and (row.days_left == 0) == row.is_damaged
        )
        assert row.is_extrapolated or row.days_left <= (today - first_day).days
        days_until_due = row.safe_days - (today - row.as_of_date).days
        assert row.is_overdue == (days_until_due < 1)
        assert (
            today < row.window_start <= row.window_end < row.window_start + timedelta(7)
        )
        assert (row.window_end - today).days == int(max(days_until_due, 1))


def test_holdout_failure_rate_within_safe_days_is_about_ten_percent(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    readings = deduplicate_readings(
        read_feed(spark, input_dir), has_asset(), has_time()
    )
    services = get_service_dates(read_table(spark, input_dir, "asset_records"))
    history = with_group_fold(
        materialize(prognosis.build_survival_histories(readings, services)), "asset_id"
    )
    holdout = history.where("fold = 0 AND NOT is_damaged AND days_survived > 0")
    forecast = to_pandas(
        prognosis.predict_remaining_life(history.where("fold > 0"), holdout)
    )
    # Kaplan-Meier estimate, with each survival time normalized by its predicted safe_days.
    forecast = forecast.assign(
        used=forecast.days_survived / forecast.safe_days
    ).sort_values("used")
    hazards = forecast.failed / range(len(forecast), 0, -1)
    assert 1 - (1 - hazards[forecast.used <= 1]).prod() == pytest.approx(0.1, abs=0.03)


def test_service_age_ignores_services_until_recorded(spark):
    readings, _ = make_single_turbine_data(spark, [0] * 5)
    services = [
        (1, date(2025, 3, 1), date(2025, 3, 5)),
        (1, date(2025, 1, 1), date(2025, 3, 6)),
    ]
    history = prognosis.build_survival_histories(
        readings, spark.createDataFrame(services, SERVICES_SCHEMA)
    )
    ages = [row.service_age for row in history.orderBy("reading_date").collect()]
    assert ages == [None, None, 4, 5, 6]


def test_forecast_is_null_without_observed_failures(spark):
    forecast = to_pandas(
        prognosis.plan_maintenance_windows(*make_single_turbine_data(spark, [0, 0, 0]))
    )
    assert (
        pd.isna(forecast[["days_left", "safe_days", "window_start", "window_end"]])
        .all()
        .all()
    )
