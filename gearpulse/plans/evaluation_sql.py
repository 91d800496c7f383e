"""DuckDB SQL reference queries for the exact results of the evaluation jobs."""

from gearpulse.functions.readings import CHANNELS
from gearpulse.plans.common_sql import (
    ALL_FINITE,
    CHANNEL_NAMES,
    CONFUSION_COUNTS,
    CURRENT_RECORDS,
    LABELLED_READINGS,
    READINGS_WITH_ASSET_AND_TS,
    unpivot_channels,
    rank_auroc,
    record_text,
)

_FLAG_EXAMPLES = f"(FROM {LABELLED_READINGS} WHERE isfinite(an9))"
_AMPLITUDES = f"(SELECT *, abs(x) AS score FROM {unpivot_channels(LABELLED_READINGS)})"

CHANNEL_AUROCS = f"""
    SELECT channel, coalesce(n_damaged, 0) AS n_damaged, coalesce(n_healthy, 0) AS n_healthy, auroc
    FROM {CHANNEL_NAMES} LEFT JOIN {rank_auroc(_AMPLITUDES, "channel")} USING (channel)"""

_ENERGIES = f"""(
    SELECT date_trunc('week', ts)::DATE AS week_start, reading_type,
           {" + ".join(f"{name} * {name}" for name in CHANNELS)} AS score
    FROM {LABELLED_READINGS} WHERE ts IS NOT NULL AND {ALL_FINITE})"""

# Exact reference values for checking the approximate weekly AUROCs.
WEEKLY_ENERGY_AUROCS = (
    f"SELECT * FROM {rank_auroc(_ENERGIES, 'week_start')} ORDER BY week_start"
)

FLAG_ACCURACY = f"""
    SELECT count(*) AS n, count(*) - count(*) FILTER (isfinite(an9)) AS n_unscored,
           avg(CASE WHEN isfinite(an9) AND flagged = (reading_type = 'DAMAGED') THEN 1 ELSE 0 END)
               AS accuracy,
           avg((reading_type = 'HEALTHY')::INT) AS healthy_share
    FROM {LABELLED_READINGS}"""

FLAG_METRICS = f"""
    SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT {CONFUSION_COUNTS} FROM {_FLAG_EXAMPLES})"""

ROC_POINTS = f"""
    WITH points AS (
        SELECT DISTINCT abs(an9) AS threshold,
               count(*) FILTER (reading_type = 'DAMAGED') OVER falling AS tp,
               count(*) FILTER (reading_type = 'HEALTHY') OVER falling AS fp
        FROM {_FLAG_EXAMPLES} WINDOW falling AS (ORDER BY abs(an9) DESC))
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
           tp / (tp + fp) AS precision
    FROM points"""

FLAG_METRICS_BY_MANUFACTURER = f"""
    WITH makers AS (
        SELECT asset_id, upper({record_text("data.GearboxManufacturer")}) AS gearbox_manufacturer
        FROM {CURRENT_RECORDS})
    SELECT *, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_alarm_rate
    FROM (SELECT gearbox_manufacturer, count(DISTINCT asset_id) AS n_assets, {CONFUSION_COUNTS}
          FROM {_FLAG_EXAMPLES} LEFT JOIN makers USING (asset_id) GROUP BY gearbox_manufacturer)"""

DETECTION_DELAYS = f"""
    WITH onsets AS (
        SELECT *, min(ts) FILTER (reading_type = 'DAMAGED') OVER (PARTITION BY asset_id) AS onset
        FROM {READINGS_WITH_ASSET_AND_TS}),
    found AS (
        SELECT *, min(ts) FILTER (flagged AND ts >= onset) OVER (PARTITION BY asset_id) AS flag
        FROM onsets WHERE onset IS NOT NULL)
    SELECT asset_id, onset AS first_damaged_ts, flag AS first_flag_ts,
           (epoch_us(flag) - epoch_us(onset)) / 3.6e9 AS delay_hours,
           count(*) FILTER (reading_type = 'DAMAGED' AND coalesce(ts < flag, true)) AS n_missed,
           count(*) FILTER (flagged AND ts < onset AND ts + INTERVAL 72 HOUR >= onset)
               AS n_early_flags
    FROM found GROUP BY asset_id, onset, flag"""
