"""DuckDB SQL reference queries for the deterministic results of the dataset jobs."""

from gearpulse.functions.readings import CHANNELS
from gearpulse.plans.common_sql import (
    ALL_FINITE,
    COMPLETE_READINGS,
    OUTAGES,
    READINGS_WITH_ASSET_AND_TS,
    SAMPLES,
)

ALL_SAMPLES = f"SELECT * FROM {SAMPLES}"

VIEW_SIZES = """
    SELECT 'turbine_healthy' AS view_name, count(*) AS n_rows FROM healthy_readings
    UNION ALL SELECT 'turbine_damaged', count(*) FROM damaged_readings"""

FIRST_SAMPLES = """
    (SELECT * FROM healthy_readings ORDER BY id LIMIT 100)
    UNION ALL (SELECT * FROM damaged_readings ORDER BY id LIMIT 100)"""

_SCALED = ", ".join(
    f"coalesce({name} / (SELECT nullif(stddev_samp({name}), 0) FROM {SAMPLES}), 0) AS scaled_{name}"
    for name in CHANNELS
)

SAMPLE_FEATURES = f"""
    WITH classes AS (
        SELECT reading_type, row_number() OVER (ORDER BY count(*) DESC, reading_type) - 1 AS place
        FROM {SAMPLES} GROUP BY reading_type)
    SELECT reading_type, id, {_SCALED}, place::DOUBLE AS label
    FROM {SAMPLES} JOIN classes USING (reading_type)"""

FLEET_FEATURES = f"SELECT reading_id, asset_id, {_SCALED} FROM {COMPLETE_READINGS}"

LABEL_NUMBERS = """
    WITH readings AS (
        SELECT DISTINCT reading_id, reading_type
        FROM fleet_readings WHERE reading_type IS NOT NULL),
    counted AS (SELECT *, count(*) OVER (PARTITION BY reading_type) AS n FROM readings)
    SELECT reading_id, reading_type,
           (dense_rank() OVER (ORDER BY n DESC, reading_type) - 1)::DOUBLE AS label
    FROM counted"""

READINGS_TO_SPLIT = f"""
    SELECT reading_id, reading_type FROM {COMPLETE_READINGS} WHERE reading_type IS NOT NULL"""

LOGGED_LABELS = f"""
    SELECT reading_id, r.asset_id, ts,
           CASE WHEN opened_at <= ts THEN 'DAMAGED' WHEN logged IS NOT NULL THEN 'HEALTHY'
           END AS log_label,
           event_id AS failure_id, (epoch_us(opened_at) - epoch_us(ts)) / 3.6e9 AS hours_to_failure,
           reading_type <> log_label AS disagrees
    FROM {READINGS_WITH_ASSET_AND_TS} r
    LEFT JOIN (SELECT DISTINCT asset_id AS logged FROM service_log) ON r.asset_id = logged
    LEFT JOIN {OUTAGES} o ON r.asset_id = o.asset_id AND ts < coalesce(closed_at, 'infinity')
    WHERE {ALL_FINITE}
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY opened_at, event_id) = 1"""
