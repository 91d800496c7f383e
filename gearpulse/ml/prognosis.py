"""Predict damage onset and remaining useful life for each turbine.

Both models train on one row per turbine and day. Window functions run over those daily rows, so
partition size is bounded by the number of days regardless of reading volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.readings import ALERT_CHANNEL, CHANNELS, has_all_channels
from gearpulse.functions.times import date_of
from gearpulse.ml.classifiers import train_model
from gearpulse.ml.validation import cross_validate_by_asset
from gearpulse.operators.joins import get_latest_per_key
from gearpulse.operators.servicing import with_service_age
from gearpulse.workspace import materialize

# Start of each rolling average's window frame, in days relative to the current day.
_WINDOW_STARTS = {"day": 0, "3_days": -2, "week": -6, "ever": Window.unboundedPreceding}

VIBRATION_FEATURES = [
    *(f"{signal}_{span}" for signal in ("alert", "overall") for span in _WINDOW_STARTS),
    "log_daily_readings",
]
SURVIVAL_FEATURES = [*VIBRATION_FEATURES, "log_service_age", "was_serviced"]

_TURBINE_DAY_KEY = ["asset_id", "reading_date"]


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Return label counts and features per turbine and date, as of the end of that date.

    Features are mean log amplitudes, so that a single spike does not dominate a day. They use only
    readings with all channels present, counted in ``n``, and never use labels.
    """
    is_complete = F.col("is_complete")
    log_amplitudes = {name: F.log1p(F.abs(name)) for name in CHANNELS}
    signals = {
        "alert": log_amplitudes[ALERT_CHANNEL],
        "overall": sum(log_amplitudes.values()) / len(log_amplitudes),
    }
    daily = (
        readings.withColumn("is_complete", has_all_channels())
        .groupBy("asset_id", date_of("ts").alias("reading_date"))
        .agg(
            F.count_if(is_complete).alias("n"),
            F.count_if(F.col("label") == 1).alias("n_damaged"),
            F.count_if(F.col("label") == 0).alias("n_healthy"),
            *[
                F.sum(F.when(is_complete, value)).alias(name)
                for name, value in signals.items()
            ],
        )
    )
    asset_window = Window.partitionBy("asset_id").orderBy("day")

    def rolling_sum(value: Column | str, span: str) -> Column:
        return F.sum(value).over(asset_window.rangeBetween(_WINDOW_STARTS[span], 0))

    features = {
        f"{signal}_{span}": F.try_divide(
            rolling_sum(signal, span), rolling_sum("n", span)
        )
        for signal in signals
        for span in _WINDOW_STARTS
    }
    active_days = rolling_sum(F.signum("n"), "ever")
    features["log_daily_readings"] = F.log(
        F.try_divide(rolling_sum("n", "ever"), active_days)
    )
    with_epoch_day = daily.withColumn("day", F.unix_date("reading_date"))
    return with_epoch_day.withColumns(features).drop("day", *signals)


def predict_damage_onset(readings: DataFrame, horizon_days: int = 3) -> DataFrame:
    """Predict ``p_onset``, the probability of a turbine's first damage within ``horizon_days``.

    Returns one row per turbine-day that precedes any damage and has a known outcome ``label``.
    Predictions are out-of-fold by turbine, defaulting to 0.5 with no other turbine to train on.
    """
    reading_date = F.col("reading_date")
    onset = F.min(F.when(F.col("n_damaged") > 0, reading_date)).over(
        Window.partitionBy("asset_id")
    )
    daily = materialize(
        build_daily_features(readings).withColumn(
            "days_to_onset", F.datediff(onset, reading_date)
        )
    )
    days_to_onset = F.col("days_to_onset")
    has_outcome = (
        F.datediff(daily.agg(F.max(reading_date)).scalar(), reading_date)
        >= horizon_days
    )
    labelled = daily.filter(
        (F.col("n") > 0) & has_outcome & (days_to_onset.isNull() | (days_to_onset > 0))
    ).withColumn("label", F.when(days_to_onset <= horizon_days, 1.0).otherwise(0.0))
    learner = LogisticRegression(regParam=1e-3, tol=1e-4)
    scored = cross_validate_by_asset(
        labelled, _TURBINE_DAY_KEY, learner, VIBRATION_FEATURES
    )
    p_onset = F.coalesce("p_damaged", F.lit(0.5)).alias("p_onset")
    return scored.select(*_TURBINE_DAY_KEY, "label", "fold", p_onset)


def build_survival_histories(readings: DataFrame, services: DataFrame) -> DataFrame:
    """Return turbine-days with ``SURVIVAL_FEATURES``, ``is_damaged`` and survival outcomes.

    ``is_damaged`` is the majority vote of the day's labels, forward-filled over unlabelled days.
    ``days_survived`` runs to the next damaged day (``failed`` is 1) or is right-censored at the
    turbine's last reading (``failed`` is 0). A service counts only from the day it was recorded.
    """
    reading_date = F.col("reading_date")
    n_damaged = F.col("n_damaged")
    n_healthy = F.col("n_healthy")
    asset_window = Window.partitionBy("asset_id")
    past_window = asset_window.orderBy(reading_date)
    future_window = asset_window.orderBy(reading_date.desc())
    majority_damaged = F.when(n_damaged + n_healthy > 0, n_damaged > n_healthy)
    next_damage_date = F.min(F.when(majority_damaged, reading_date)).over(future_window)
    last_date = F.max(reading_date).over(future_window)
    outcomes = {
        "last_date": last_date,
        "is_damaged": F.coalesce(
            F.last(majority_damaged, ignorenulls=True).over(past_window), F.lit(False)
        ),
        "failed": next_damage_date.isNotNull().cast("double"),
        "days_survived": F.datediff(
            F.coalesce(next_damage_date, last_date), reading_date
        ),
    }
    daily = build_daily_features(readings).withColumns(outcomes).filter(F.col("n") > 0)
    return with_service_age(daily, services, as_recorded=True).withColumns(
        {
            "log_service_age": F.zeroifnull(F.log("service_age")),
            "was_serviced": F.isnotnull("service_age").cast("double"),
        }
    )


def predict_remaining_life(
    history: DataFrame, scoring_df: DataFrame, risk: float = 0.1
) -> DataFrame:
    """Fit a Weibull survival model on ``history`` and predict remaining life for ``scoring_df``.

    Both inputs are survival histories. ``days_left`` is the median time to damage and ``safe_days``
    is its ``risk`` quantile. Both are 0 for a damaged turbine, and otherwise null if no failure
    was observed. Turbines that never failed are treated as right-censored.
    """
    training_df = history.filter(~F.col("is_damaged") & (F.col("days_survived") > 0))
    if training_df.filter(F.col("failed") == 1).isEmpty():
        forecast = scoring_df.withColumn("times", F.lit(None).cast("array<double>"))
    else:
        learner = AFTSurvivalRegression(
            labelCol="days_survived",
            censorCol="label",
            quantileProbabilities=[risk, 0.5],
            quantilesCol="times",
            tol=1e-4,
        )
        model = train_model(
            training_df.withColumnRenamed("failed", "label"),
            _TURBINE_DAY_KEY,
            learner,
            SURVIVAL_FEATURES,
            scale=False,
            also_needs=["days_survived"],
        )
        forecast = model.transform(scoring_df).withColumn(
            "times", vector_to_array("times")
        )
    quantile_cols = [
        F.when(F.col("is_damaged"), 0.0).otherwise(F.get("times", index)).alias(name)
        for index, name in enumerate(["safe_days", "days_left"])
    ]
    return forecast.select(*scoring_df.columns, *quantile_cols)


def plan_maintenance_windows(
    readings: DataFrame, services: DataFrame, window_days: int = 7, risk: float = 0.1
) -> DataFrame:
    """Return each turbine's remaining life as of its latest day, and its maintenance window.

    The window starts after the fleet's last reading date and ends on the due date, when the damage
    probability reaches ``risk``. A turbine already due is flagged ``is_overdue`` and scheduled for
    the next day. ``is_extrapolated`` flags a ``days_left`` above the longest observed survival
    time. The window is null if the due date is beyond ``date.max``.
    """
    history = materialize(build_survival_histories(readings, services))
    fleet_last_date, max_days_survived = history.agg(
        F.max("last_date"), F.max("days_survived")
    ).first()
    latest = get_latest_per_key(history, ["asset_id"], ["reading_date"])
    fleet_last_date = F.lit(fleet_last_date).cast("date")
    days_until_due = F.col("safe_days") - F.datediff(fleet_last_date, "reading_date")
    in_date_range = days_until_due <= F.datediff(F.lit(date.max), fleet_last_date)
    end_offset = F.when(in_date_range, F.greatest(days_until_due, F.lit(1)).cast("int"))
    lead_days = F.least(end_offset, F.lit(window_days)) - 1
    return predict_remaining_life(history, latest, risk).select(
        "asset_id",
        F.col("reading_date").alias("as_of_date"),
        "is_damaged",
        F.col("service_age").alias("days_since_service"),
        "days_left",
        "safe_days",
        F.date_add(fleet_last_date, end_offset - lead_days).alias("window_start"),
        F.date_add(fleet_last_date, end_offset).alias("window_end"),
        (days_until_due < 1).alias("is_overdue"),
        (F.col("days_left") > F.lit(max_days_survived)).alias("is_extrapolated"),
    )
