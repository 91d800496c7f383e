"""DuckDB reference queries for the scoring job results that require no training."""

from gearpulse.functions.readings import CHANNELS
from gearpulse.plans.common_sql import (
    ALL_FINITE,
    CHANNEL_LIST,
    CLEAN_LABEL,
    COMPLETE_READINGS,
    READINGS,
    WITH_MODEL_SCORES,
    rank_auroc,
    with_model_scores,
)

_LABELLED_SCORES = "(FROM scores WHERE reading_type IS NOT NULL)"
_MODELS = "(SELECT DISTINCT model_name FROM model_trees)"

SCORABLE_READINGS = (
    f"SELECT reading_id, {CHANNEL_LIST}, reading_type FROM {COMPLETE_READINGS}"
)

# Both score columns hold a boolean indicating whether the score is non-null, not the score itself.
SCORE_COVERAGE = f"""
    SELECT reading_id, asset_id, ts, {ALL_FINITE} AS is_scored,
           is_scored AS p_damaged, is_scored AS prediction
    FROM {READINGS}"""

MODEL_SCORES = f"""{WITH_MODEL_SCORES}
    SELECT reading_id, model_name, score AS p_damaged, (score > 0.5)::DOUBLE AS prediction
    FROM scores"""

LEAF_COUNTS = f"""{WITH_MODEL_SCORES}
    SELECT tree_id, node_no, nodes.model_name, nodes.leaf_value, count(reading_id) AS n,
           count(*) FILTER (reading_type = 'DAMAGED') AS n_damaged,
           count(*) FILTER (reading_type = 'HEALTHY') AS n_healthy,
           avg((reading_type = 'DAMAGED')::INT) AS damaged_share
    FROM nodes LEFT JOIN leaves USING (tree_id, node_no) WHERE nodes.channel IS NULL GROUP BY ALL"""

CALIBRATION = f"""{WITH_MODEL_SCORES}
    SELECT model_name, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS n,
           avg(score) AS mean_p, avg(y) AS damaged_share, avg((score - y) ^ 2) AS brier
    FROM (SELECT *, (reading_type = 'DAMAGED')::INT AS y FROM {_LABELLED_SCORES}) GROUP BY ALL"""

ALERT_CUTOFFS = f"""{WITH_MODEL_SCORES},
    points AS (
        SELECT DISTINCT model_name AS model, score,
               count(*) FILTER (reading_type = 'DAMAGED') OVER falling AS hits,
               count(*) FILTER (reading_type = 'HEALTHY') OVER falling AS false_alarms
        FROM {_LABELLED_SCORES} WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)),
    budgets AS (
        SELECT model_name, unnest([1, 10, 50]) AS budget_per_mille,
               (SELECT count(*) FROM readings WHERE reading_type = 'HEALTHY') AS n_healthy,
               (SELECT count(*) FROM readings WHERE reading_type = 'DAMAGED') AS n_damaged
        FROM {_MODELS})
    SELECT model_name, budget_per_mille, min(score) AS cutoff,
           coalesce(arg_min(hits, score), 0) AS tp, coalesce(arg_min(false_alarms, score), 0) AS fp,
           tp / nullif(n_damaged, 0) AS recall
    FROM budgets LEFT JOIN points
        ON model = model_name AND 1000 * false_alarms <= budget_per_mille * n_healthy
    GROUP BY model_name, budget_per_mille, n_damaged"""

# Model comparison results, excluding the run ID because it changes on every run.
MODEL_METRICS = f"""{WITH_MODEL_SCORES},
    accuracies AS (
        SELECT model_name, count(reading_id) AS n,
               avg(((score > 0.5) = (reading_type = 'DAMAGED'))::INT) AS accuracy
        FROM {_MODELS} LEFT JOIN {_LABELLED_SCORES} USING (model_name) GROUP BY model_name)
    SELECT model_name, n, auroc, accuracy,
           row_number() OVER (ORDER BY auroc DESC NULLS LAST, model_name) = 1 AS is_best
    FROM accuracies LEFT JOIN {rank_auroc(_LABELLED_SCORES, "model_name")} USING (model_name)"""

SUSPECT_LABELS = f"""{WITH_MODEL_SCORES}
    SELECT reading_id, asset_id, ts, reading_type,
           CASE reading_type WHEN 'DAMAGED' THEN max(score) ELSE 1 - min(score) END AS p_label
    FROM {_LABELLED_SCORES}
    WHERE reading_id NOT IN (SELECT reading_id FROM label_reviews
                             WHERE reading_type IS NULL OR {CLEAN_LABEL} IS NOT NULL)
    GROUP BY reading_id, asset_id, ts, reading_type
    HAVING CASE reading_type WHEN 'DAMAGED' THEN max(score) <= 0.5 ELSE min(score) > 0.5 END"""

_ZEROED = ", ".join(
    f"CASE dead WHEN '{c}' THEN 0 ELSE {c} END AS {c}" for c in CHANNELS
)

_DAMAGED_VARIANTS = f"""(
    SELECT * REPLACE ({{id: reading_id, dead: dead}} AS reading_id, {_ZEROED})
    FROM (SELECT *, unnest({["none", *CHANNELS]}) AS dead
          FROM {COMPLETE_READINGS} WHERE reading_type = 'DAMAGED'))"""

DEAD_SENSOR_RECALL = f"""{with_model_scores(_DAMAGED_VARIANTS)},
    recalls AS (
        SELECT model_name, reading_id.dead AS channel, count(*) AS n_damaged,
               avg((score > 0.5)::INT) AS recall
        FROM scores GROUP BY ALL)
    SELECT impaired.*, intact.recall - impaired.recall AS recall_lost
    FROM recalls AS impaired JOIN recalls AS intact USING (model_name)
    WHERE impaired.channel <> 'none' AND intact.channel = 'none'
"""
