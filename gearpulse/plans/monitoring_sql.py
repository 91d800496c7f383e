"""DuckDB reference queries for the monitoring jobs."""

from gearpulse.plans.common_sql import (
    ALL_FINITE,
    CURRENT_RECORDS,
    READINGS_WITH_ASSET_AND_TS,
    READINGS,
    TIMELINE,
    unpivot_channels,
    record_text,
)

DAILY_ALERTS = f"""
    SELECT asset_id, ts::DATE::TIMESTAMP AS window_start, count(*) AS n,
           count(*) FILTER (flagged) AS n_flagged
    FROM {TIMELINE} GROUP BY ALL HAVING n_flagged >= 2"""

EPISODES = f"""
    WITH flags AS (
        SELECT *, coalesce(ts > lag(ts) OVER in_order + INTERVAL 24 HOUR, true)::INT AS opens
        FROM {TIMELINE} WHERE flagged WINDOW in_order AS (PARTITION BY asset_id ORDER BY ts)),
    numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY asset_id ORDER BY ts) AS episode FROM flags)
    SELECT asset_id, min(ts) AS start_ts, max(ts) AS end_ts, list(ts ORDER BY ts)[2] AS notify_ts,
           count(*) AS n_flagged, max(abs(an9)) AS peak
    FROM numbered GROUP BY asset_id, episode HAVING n_flagged >= 2"""

DAILY_INDICATORS = f"""
    SELECT *, peak / nullif(rms, 0) AS crest_factor
    FROM (SELECT asset_id, ts::DATE AS reading_date, channel, count(*) AS n,
                 sqrt(avg(x * x)) AS rms, max(abs(x)) AS peak
          FROM {unpivot_channels(READINGS_WITH_ASSET_AND_TS)} GROUP BY ALL)"""

ROLLING_RMS = f"""
    SELECT reading_id, asset_id, ts, count(*) OVER last_day AS n,
           count(*) FILTER (flagged) OVER last_day AS n_flagged,
           sqrt(avg(an9 * an9) OVER last_day) AS rms
    FROM {TIMELINE}
    WINDOW last_day AS (PARTITION BY asset_id ORDER BY epoch_us(ts)
                        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

RMS_TRENDS = f"""
    WITH levels AS (
        SELECT asset_id, ts::DATE AS date, sqrt(avg(an9 * an9)) AS level
        FROM {TIMELINE} GROUP BY ALL),
    lines AS (
        SELECT today.asset_id, today.date AS reading_date, count(*)::INT AS n_days,
               regr_slope(past.level, past.date - today.date) AS rise,
               regr_intercept(past.level, past.date - today.date) AS fitted_level
        FROM levels today JOIN levels past
            ON past.asset_id = today.asset_id AND past.date BETWEEN today.date - 6 AND today.date
        GROUP BY ALL HAVING n_days >= 3)
    SELECT asset_id, reading_date, n_days,
           CASE WHEN abs(rise) < 1e-9 THEN 0 ELSE rise END AS slope, fitted_level,
           CASE WHEN fitted_level >= 5 THEN 0 WHEN slope > 0 THEN (5 - fitted_level) / slope END
               AS days_to_limit
    FROM lines"""

CLIPPED_BASELINES = f"""
    WITH RECURSIVE passes AS (
        SELECT asset_id, channel, count(*) AS n, list(abs(x)) AS kept,
               sqrt(avg(x * x)) AS level, 0 AS pass
        FROM {unpivot_channels(READINGS)} WHERE asset_id IS NOT NULL GROUP BY asset_id, channel
        UNION ALL
        SELECT asset_id, channel, n, rest, sqrt(list_avg([x * x FOR x IN rest])), pass + 1
        FROM (SELECT *, [x FOR x IN kept IF x <= 3 * level] AS rest FROM passes)
        WHERE len(rest) < len(kept))
    SELECT asset_id, channel, n, len(kept) AS n_kept, level AS baseline_rms, pass AS n_rounds
    FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY asset_id, channel)"""

SILENT_TURBINES = f"""
    WITH usable AS (FROM {READINGS_WITH_ASSET_AND_TS} WHERE {ALL_FINITE})
    SELECT asset_id, {record_text("data.ContractedMaintenanceProvider")} AS provider, last_ts,
           (epoch_us((SELECT max(ts) FROM usable)) - epoch_us(last_ts)) / 3.6e9 AS silent_hours
    FROM {CURRENT_RECORDS}
    LEFT JOIN (SELECT asset_id, max(ts) AS last_ts FROM usable GROUP BY ALL) USING (asset_id)
    WHERE last_ts IS NULL OR last_ts + INTERVAL 48 HOUR < (SELECT max(ts) FROM usable)"""
