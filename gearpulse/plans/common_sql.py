"""DuckDB expressions and subqueries shared by the jobs' reference queries.

The queries favour readability over scalability and share no logic with the Spark code.
"""

from gearpulse.functions.readings import CHANNELS

CHANNEL_LIST = ", ".join(CHANNELS)
CHANNEL_NAMES = f"(SELECT unnest({list(CHANNELS)}) AS channel)"
ALL_FINITE = (
    "coalesce(" + " AND ".join(f"isfinite({name})" for name in CHANNELS) + ", false)"
)

CLEAN_LABEL = """
    CASE WHEN upper(trim(reading_type, ' ')) IN ('HEALTHY', 'DAMAGED')
         THEN upper(trim(reading_type, ' ')) END"""

SAMPLES = "(FROM healthy_readings UNION ALL FROM damaged_readings)"

READINGS = f"""(
    SELECT * REPLACE ({CLEAN_LABEL} AS reading_type),
           coalesce(isfinite(an9) AND abs(an9) > 5, false) AS flagged
    FROM (SELECT DISTINCT * FROM fleet_readings))"""

LABELLED_READINGS = f"(FROM {READINGS} WHERE reading_type IS NOT NULL)"
COMPLETE_READINGS = f"(FROM {READINGS} WHERE {ALL_FINITE})"
READINGS_WITH_ASSET_AND_TS = (
    f"(FROM {READINGS} WHERE asset_id IS NOT NULL AND ts IS NOT NULL)"
)
TIMELINE = f"(FROM {READINGS_WITH_ASSET_AND_TS} WHERE isfinite(an9))"

CONFUSION_COUNTS = """
    count(*) FILTER (flagged AND reading_type = 'DAMAGED') AS tp,
    count(*) FILTER (flagged AND reading_type = 'HEALTHY') AS fp,
    count(*) FILTER (NOT flagged AND reading_type = 'DAMAGED') AS fn,
    count(*) FILTER (NOT flagged AND reading_type = 'HEALTHY') AS tn"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity; check for these outside strings.
_WITHOUT_STRINGS = r"""regexp_replace({0}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""


def is_json_object(text: str) -> str:
    """Return a SQL predicate that checks whether ``text`` is a strictly valid JSON object."""
    has_lenient_syntax = (
        rf"regexp_matches({_WITHOUT_STRINGS.format(text)}, '(?i),\s*[\]}}]|nan|inf')"
    )
    return f"""CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' AND NOT {has_lenient_syntax}
                    ELSE false END"""


def as_number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite decimal number, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
                     AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def record_text(json_path: str) -> str:
    """Return SQL that extracts a master record field as a trimmed string, or null if empty."""
    return f"nullif(trim(json_extract_string(body, '$.{json_path}'), ' '), '')"


def record_number(json_path: str) -> str:
    """Return SQL that extracts a master record field as a number."""
    return as_number(record_text(json_path))


def record_date(json_path: str) -> str:
    """Return SQL that extracts a master record field as a date."""
    text = record_text(json_path)
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DATE) END"


def unpivot_channels(readings_sql: str) -> str:
    """Return a subquery with one row per reading and finite channel, with the value in ``x``."""
    return f"(FROM {readings_sql} UNPIVOT (x FOR channel IN ({CHANNEL_LIST})) WHERE isfinite(x))"


def rank_auroc(scores_sql: str, group_by: str) -> str:
    """Return a subquery for class counts and the rank-sum AUROC of ``score`` per group."""
    return f"""(
        SELECT {group_by},
               count(*) FILTER (reading_type = 'DAMAGED') AS n_damaged,
               count(*) FILTER (reading_type = 'HEALTHY') AS n_healthy,
               (sum(midrank) FILTER (reading_type = 'DAMAGED') - n_damaged * (n_damaged + 1) / 2)
                   / nullif(n_damaged * n_healthy, 0) AS auroc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS midrank
              FROM {scores_sql})
        GROUP BY {group_by})"""


RECORDS = f"""(
    SELECT *, CASE WHEN {is_json_object("record_json")} THEN record_json END AS body
    FROM asset_records)"""

VALID_RECORDS = f"(FROM {RECORDS} WHERE body IS NOT NULL)"

CURRENT_RECORDS = f"""(
    FROM {VALID_RECORDS}
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY modified_at DESC, record_id DESC) = 1)"""

SERVICES = f"""(
    SELECT DISTINCT asset_id, {record_date("data.LastMaintenanceDate")} AS service_date
    FROM {VALID_RECORDS} WHERE service_date IS NOT NULL)"""

OUTAGES = """(
    WITH events AS (
        SELECT *, upper(trim(event_type, ' ')) AS kind FROM service_log
        WHERE kind IN ('FAILURE', 'REPAIR')),
    changes AS (
        FROM events WINDOW turbine AS (PARTITION BY asset_id ORDER BY event_at, event_id)
        QUALIFY kind <> lag(kind, 1, 'REPAIR') OVER turbine)
    SELECT asset_id, event_id, event_at AS opened_at, lead(event_at) OVER turbine AS closed_at
    FROM changes WINDOW turbine AS (PARTITION BY asset_id ORDER BY event_at, event_id)
    QUALIFY kind = 'FAILURE')"""

_NODE_VALUE = (
    "CASE n.channel " + " ".join(f"WHEN '{c}' THEN r.{c}" for c in CHANNELS) + " END"
)


def with_model_scores(readings_sql: str) -> str:
    """Return CTEs for nodes, leaves (per reading and tree) and scores (per reading and model)."""
    return f"""
        WITH RECURSIVE
        readings AS MATERIALIZED {readings_sql},
        nodes AS MATERIALIZED (
            SELECT * EXCLUDE (nodes), unnest(nodes, recursive := true) FROM model_trees),
        visits AS (
            SELECT reading_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id,
                   0 AS node_no
            FROM readings
            UNION ALL
            SELECT reading_id, tree_id,
                   CASE WHEN {_NODE_VALUE} <= n.threshold THEN n.left_no ELSE n.right_no END
            FROM visits JOIN nodes n USING (tree_id, node_no) JOIN readings r USING (reading_id)
            WHERE n.channel IS NOT NULL),
        leaves AS (
            FROM visits JOIN nodes USING (tree_id, node_no) JOIN readings USING (reading_id)
            WHERE channel IS NULL),
        scores AS (
            SELECT reading_id, asset_id, ts, reading_type, model_name,
                   CASE model_kind WHEN 'forest' THEN avg(leaf_value)
                        ELSE 1 / (1 + exp(-2 * sum(tree_weight * leaf_value))) END AS score
            FROM leaves GROUP BY reading_id, asset_id, ts, reading_type, model_name, model_kind)"""


WITH_MODEL_SCORES = with_model_scores(COMPLETE_READINGS)
