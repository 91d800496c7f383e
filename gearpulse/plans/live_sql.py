"""DuckDB SQL reference queries for the streaming jobs' output once all input is processed."""

from gearpulse.functions.readings import CHANNELS
from gearpulse.plans.common_sql import (
    ALL_FINITE,
    CLEAN_LABEL,
    CONFUSION_COUNTS,
    CURRENT_RECORDS,
    READINGS,
    TIMELINE,
    WITH_MODEL_SCORES,
    is_json_object,
    record_text,
)
from gearpulse.plans.ingestion_sql import READING_OUTCOMES

_ELEMENT_CHANNELS = ", ".join(
    f"""CASE WHEN json_type(element, '$.{name.upper()}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN try_cast(element ->> '$.{name.upper()}' AS DOUBLE) END AS {name}"""
    for name in CHANNELS
)

GATEWAY_READINGS = rf"""
    WITH messages AS (
        SELECT DISTINCT message_id, CASE WHEN {is_json_object("payload")} THEN payload END AS body
        FROM gateway_messages),
    elements AS (
        SELECT message_id, try_cast(body ->> '$.asset_id' AS BIGINT) AS asset_id,
               unnest(range(json_array_length(body, '$.readings')::BIGINT))::INT AS reading_no,
               unnest(json_extract(body, '$.readings[*]')) AS element
        FROM messages WHERE json_type(body, '$.asset_id') IN ('BIGINT', 'UBIGINT')),
    typed AS (
        SELECT message_id, reading_no, asset_id,
               CASE WHEN regexp_full_match(element ->> '$.ts',
                        '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                    THEN make_timestamp(epoch_us(try_cast(element ->> '$.ts' AS TIMESTAMPTZ)))
               END AS ts,
               {_ELEMENT_CHANNELS}
        FROM elements)
    SELECT * FROM typed WHERE asset_id IS NOT NULL AND ts IS NOT NULL AND {ALL_FINITE}"""

SCORED_READINGS = f"SELECT reading_id, asset_id, ts FROM {READINGS} WHERE {ALL_FINITE}"

UNSCORED_READINGS = f"SELECT reading_id FROM {READINGS} WHERE NOT {ALL_FINITE}"

UNMONITORED_READINGS = f"""
    SELECT reading_id, outcome FROM ({READING_OUTCOMES}) WHERE outcome <> 'accepted'
"""

SLIDING_ALERTS = f"""
    SELECT asset_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n,
           count(*) FILTER (flagged) AS n_flagged
    FROM (SELECT *,
                 time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
          FROM {TIMELINE})
    GROUP BY asset_id, window_start HAVING n_flagged >= 2"""

PROVIDER_ALERTS = f"""{WITH_MODEL_SCORES},
    alerts AS (
        SELECT asset_id, ts::DATE AS alert_date, count(*) AS n,
               count(*) FILTER (score > 0.5) AS n_flagged, max(score) AS max_p
        FROM scores WHERE model_name = 'forest_v2' AND asset_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY ALL HAVING n_flagged >= 2)
    SELECT alerts.*, {record_text("data.ContractedMaintenanceProvider")} AS provider
    FROM alerts LEFT JOIN {CURRENT_RECORDS} USING (asset_id)"""

TURBINE_STATUS = f"""
    SELECT asset_id, count(*) AS n, count(*) FILTER (flagged) AS n_flagged,
           arg_min(reading_id, age) AS last_reading_id, max(ts) AS last_ts,
           arg_min(an9, age) AS last_an9,
           coalesce(min(age) FILTER (NOT flagged), count(*)) AS flag_streak
    FROM (SELECT *, row_number() OVER newest_first - 1 AS age FROM {TIMELINE}
          WINDOW newest_first AS (PARTITION BY asset_id ORDER BY ts DESC, reading_id DESC))
    GROUP BY asset_id"""

METRICS_BY_REVIEW_DATE = f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (SELECT reviewed_at::DATE AS review_date, {CONFUSION_COUNTS}
          FROM (SELECT * REPLACE ({CLEAN_LABEL} AS reading_type) FROM label_reviews)
          JOIN (SELECT reading_id, flagged FROM {READINGS} WHERE isfinite(an9)) USING (reading_id)
          WHERE reading_type IS NOT NULL GROUP BY review_date)"""
