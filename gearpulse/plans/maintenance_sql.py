"""DuckDB reference queries for the model-independent results of the maintenance jobs."""

from gearpulse.plans.common_sql import (
    ALL_FINITE,
    CURRENT_RECORDS,
    OUTAGES,
    READINGS_WITH_ASSET_AND_TS,
    SERVICES,
    TIMELINE,
    record_text,
)

SERVICE_RANKING = f"""
    WITH shares AS (
        SELECT asset_id, count(*) AS n, count(*) FILTER (flagged) AS n_flagged,
               n_flagged / n AS flagged_share, min(ts) FILTER (flagged) AS first_flag_ts
        FROM {TIMELINE} WHERE ts > (SELECT max(ts) FROM {TIMELINE}) - INTERVAL 7 DAY
        GROUP BY asset_id)
    SELECT asset_id,
           row_number() OVER (ORDER BY flagged_share DESC, asset_id)::INT AS priority_rank,
           n, n_flagged, flagged_share, first_flag_ts
    FROM shares QUALIFY priority_rank <= 20"""

SERVICE_EFFECTS = f"""
    SELECT *, rms_after / nullif(rms_before, 0) AS rms_ratio
    FROM (SELECT asset_id, service_date,
                 count(*) FILTER (ts::DATE < service_date) AS n_before,
                 count(*) FILTER (ts::DATE > service_date) AS n_after,
                 sqrt(avg(an9 * an9) FILTER (ts::DATE < service_date)) AS rms_before,
                 sqrt(avg(an9 * an9) FILTER (ts::DATE > service_date)) AS rms_after
          FROM {SERVICES} JOIN {TIMELINE} USING (asset_id)
          WHERE abs(ts::DATE - service_date) BETWEEN 1 AND 7 GROUP BY ALL)"""

DAMAGE_BY_SERVICE_AGE = f"""
    SELECT ((r.date - s.service_date) // 90 * 90)::INT AS age_from_days, count(*) AS n_readings,
           count(DISTINCT r.asset_id) AS n_assets,
           count(*) FILTER (reading_type = 'DAMAGED') AS n_damaged,
           n_damaged / n_readings AS damaged_share
    FROM (SELECT *, ts::DATE AS date FROM {READINGS_WITH_ASSET_AND_TS} WHERE reading_type IS NOT NULL) r
    ASOF LEFT JOIN {SERVICES} s ON r.asset_id = s.asset_id AND r.date > s.service_date
    GROUP BY age_from_days"""

DAYS_BEFORE_DAMAGE = f"""
    SELECT DISTINCT asset_id, ts::DATE AS reading_date,
           coalesce(onset - ts::DATE <= 3, false)::DOUBLE AS label
    FROM (SELECT *, min(ts::DATE) FILTER (reading_type = 'DAMAGED') OVER turbine AS onset,
                 max(ts::DATE) OVER () AS last_date
          FROM {READINGS_WITH_ASSET_AND_TS} WINDOW turbine AS (PARTITION BY asset_id))
    WHERE {ALL_FINITE} AND coalesce(ts::DATE < onset, true) AND ts::DATE <= last_date - 3"""

LATEST_TURBINE_DAYS = f"""
    SELECT asset_id, max(ts)::DATE AS as_of_date FROM {READINGS_WITH_ASSET_AND_TS} WHERE {ALL_FINITE} GROUP BY ALL"""

MONTHLY_DOWNTIME = f"""
    WITH touched AS (
        SELECT *, coalesce(closed_at, now) AS ended_at,
               unnest(generate_series(date_trunc('month', opened_at)::TIMESTAMP,
                                      coalesce(closed_at, now), INTERVAL 1 MONTH)) AS month
        FROM {OUTAGES} LEFT JOIN {CURRENT_RECORDS} USING (asset_id),
             (SELECT max(event_at) AS now FROM service_log))
    SELECT upper({record_text("data.GearboxManufacturer")}) AS gearbox_manufacturer,
           month::DATE AS month_start, count(DISTINCT asset_id) AS n_assets,
           count(*) FILTER (opened_at >= month) AS n_failures,
           count(*) FILTER (closed_at < month + INTERVAL 1 MONTH) AS n_repairs,
           sum(epoch_us(least(ended_at, month + INTERVAL 1 MONTH))
               - epoch_us(greatest(opened_at, month))) / 8.64e10 AS downtime_days,
           avg((epoch_us(closed_at) - epoch_us(opened_at)) / 8.64e10)
               FILTER (closed_at < month + INTERVAL 1 MONTH) AS mean_repair_days
    FROM touched GROUP BY ALL"""
