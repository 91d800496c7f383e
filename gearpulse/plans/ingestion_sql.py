"""DuckDB SQL reference queries for the results of the ingestion jobs."""

from gearpulse.functions.readings import CHANNELS
from gearpulse.plans.common_sql import (
    ALL_FINITE,
    CHANNEL_LIST,
    CLEAN_LABEL,
    READINGS_WITH_ASSET_AND_TS,
    READINGS,
    SAMPLES,
    as_number,
    unpivot_channels,
)

STORED_SAMPLES = f"SELECT * FROM {SAMPLES}"

_UPLOAD_CHANNELS = ", ".join(
    f"{as_number(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(CHANNELS, start=2)
)

VALIDATED_LINES = rf"""(
    WITH split AS (
        SELECT *,
               max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS header,
               list_transform(
                   regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
                   lambda field: trim(regexp_replace(field, '^ *"(.*)" *$', '\1'), ' ')) AS fields
        FROM upload_lines),
    typed AS (
        SELECT *, {_UPLOAD_CHANNELS}, upper(fields[10]) AS reading_type,
               CASE WHEN regexp_full_match(fields[1], '[+-]?\d+')
                    THEN try_cast(fields[1] AS BIGINT) END AS id
        FROM split)
    SELECT *, CASE WHEN trim(line_text, ' ') = '' OR line_text = header THEN 'skipped'
                   WHEN len(fields) <> 10 THEN 'shape'
                   WHEN id IS NULL THEN 'id'
                   WHEN NOT {ALL_FINITE} THEN 'channel'
                   WHEN reading_type NOT IN ('HEALTHY', 'DAMAGED') THEN 'label'
                   ELSE 'accepted' END AS outcome
    FROM typed)"""

ACCEPTED_UPLOAD_ROWS = f"""
    SELECT file_name, id, {CHANNEL_LIST}, reading_type
    FROM {VALIDATED_LINES} WHERE outcome = 'accepted'"""

UPLOAD_OUTCOMES = f"""
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (outcome = 'skipped') AS n_skipped,
           count(*) FILTER (outcome = 'shape') AS n_bad_shape,
           count(*) FILTER (outcome = 'id') AS n_bad_id,
           count(*) FILTER (outcome = 'channel') AS n_bad_channel,
           count(*) FILTER (outcome = 'label') AS n_bad_label,
           count(*) FILTER (outcome = 'accepted') AS n_accepted
    FROM {VALIDATED_LINES} GROUP BY file_name"""

_BAD_CHANNEL_NAMES = ", ".join(
    f"CASE WHEN isfinite({c}) THEN NULL ELSE '{c}' END" for c in CHANNELS
)

READING_OUTCOMES = f"""
    SELECT reading_id, asset_id, ts, reading_type,
           CASE WHEN asset_id IS NULL THEN 'no_asset' WHEN ts IS NULL THEN 'no_time'
                WHEN NOT {ALL_FINITE} THEN 'bad_channel' ELSE 'accepted' END AS outcome,
           nullif(concat_ws(',', {_BAD_CHANNEL_NAMES}), '') AS bad_channels
    FROM {READINGS}"""

ARCHIVED_READINGS = "SELECT DISTINCT * FROM fleet_readings"

ARCHIVE_CONTENTS = f"""
    SELECT date_trunc('week', sent_at)::DATE AS load_week, ts::DATE AS reading_date,
           count(*) AS n_readings, count(DISTINCT asset_id) AS n_assets,
           min(reading_id) AS min_reading_id, max(reading_id) AS max_reading_id
    FROM {READINGS} GROUP BY ALL"""

REVIEWED_LABELS = f"""
    WITH winners AS (
        SELECT reading_id, review_id, {CLEAN_LABEL} AS verdict
        FROM label_reviews WHERE reading_type IS NULL OR verdict IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY reading_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
    SELECT reading_id,
           CASE WHEN review_id IS NULL THEN reading_type ELSE verdict END AS reading_type, review_id
    FROM {READINGS} LEFT JOIN winners USING (reading_id)"""

READINGS_WITHOUT_LABEL = "SELECT DISTINCT * EXCLUDE (reading_type) FROM fleet_readings"

INVALID_REVIEWS = f"""
    SELECT *, CASE WHEN reading_id NOT IN (SELECT reading_id FROM fleet_readings)
                   THEN 'unknown_reading'
                   WHEN reading_type IS NOT NULL AND {CLEAN_LABEL} IS NULL
                   THEN 'invalid_label' END AS reason
    FROM label_reviews WHERE reason IS NOT NULL"""

FEED_QUALITY = f"""
    WITH readings AS (SELECT *, count(*) AS copies FROM fleet_readings GROUP BY ALL),
    gaps AS (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY asset_id ORDER BY ts) AS gap
        FROM readings)
    SELECT asset_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_readings,
           count(*) FILTER (ts IS NULL) AS n_no_time,
           count(*) FILTER (NOT {ALL_FINITE}) AS n_bad_channel,
           count(*) FILTER (sent_at > ts + INTERVAL 1 HOUR) AS n_late,
           max(gap) / 1e6 AS max_gap_seconds
    FROM gaps GROUP BY asset_id"""

FLATLINE_RUNS = f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY asset_id, channel ORDER BY ts, reading_id)
                - row_number() OVER (PARTITION BY asset_id, channel, x ORDER BY ts, reading_id)
                  AS run
        FROM {unpivot_channels(READINGS_WITH_ASSET_AND_TS)})
    SELECT asset_id, channel, first(reading_id ORDER BY ts, reading_id) AS first_reading_id,
           min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n, x AS frozen_value
    FROM runs GROUP BY asset_id, channel, x, run HAVING n >= 5"""
