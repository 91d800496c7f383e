"""DuckDB SQL reference queries for the exact results of the exploration jobs."""

from itertools import combinations
from statistics import NormalDist

from gearpulse.functions.readings import CHANNELS
from gearpulse.plans.common_sql import (
    CHANNEL_NAMES,
    LABELLED_READINGS,
    READINGS,
    SAMPLES,
    unpivot_channels,
)

_SAMPLE_VALUES = unpivot_channels(SAMPLES)
_FLEET_VALUES = unpivot_channels(LABELLED_READINGS)

_SUMMARY = """
    count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS min_value, max(x) AS max_value"""


def _with_fences(values_sql: str) -> str:
    return f"""(
        SELECT *, CASE WHEN x < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                       WHEN x > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
        FROM {values_sql} JOIN (
            SELECT reading_type, channel, quantile_cont(x, 0.25) AS q1,
                   quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
            FROM {values_sql} GROUP BY ALL) USING (reading_type, channel))"""


SAMPLE_OVERVIEW = f"""
    SELECT reading_type, channel, {_SUMMARY}, q1, median, q3, count(side) AS n_outliers
    FROM {_with_fences(_SAMPLE_VALUES)} GROUP BY ALL"""

LABEL_COUNTS = """
    SELECT reading_type, count(reading_type) AS n, count(*) AS n_rows
    FROM fleet_readings GROUP BY ALL"""

CHANNEL_SUMMARIES = (
    f"SELECT reading_type, channel, {_SUMMARY} FROM {_FLEET_VALUES} GROUP BY ALL"
)

SPREAD_RANKING = f"""
    WITH spreads AS (
        SELECT channel, stddev_samp(x) FILTER (reading_type = 'HEALTHY') AS stddev_healthy,
               stddev_samp(x) FILTER (reading_type = 'DAMAGED') AS stddev_damaged,
               stddev_damaged / nullif(stddev_healthy, 0) AS spread_ratio
        FROM {CHANNEL_NAMES} LEFT JOIN {_SAMPLE_VALUES} USING (channel) GROUP BY channel)
    SELECT *, row_number() OVER (ORDER BY spread_ratio DESC NULLS LAST, channel)::INT AS spread_rank
    FROM spreads"""

HISTOGRAMS = f"""
    WITH ranged AS (
        SELECT *, min(x) OVER whole AS lo, (max(x) OVER whole - min(x) OVER whole) / 40 AS width
        FROM {_SAMPLE_VALUES} WINDOW whole AS (PARTITION BY channel)),
    counted AS (
        SELECT reading_type, channel, lo, width, count(*) AS n,
               CASE WHEN width = 0 THEN 0 ELSE least(floor((x - lo) / width), 39) END::INT AS bin_no
        FROM ranged GROUP BY ALL)
    SELECT reading_type, channel, bin_no, lo + bin_no * width AS bin_lo,
           lo + (bin_no + 1) * width AS bin_hi, n,
           n / sum(n) OVER (PARTITION BY reading_type, channel) AS share
    FROM counted"""

_PROBABILITIES = [(point - 0.5) / 100 for point in range(1, 101)]

QQ_POINTS = f"""
    SELECT reading_type, channel, unnest(range(1, 101))::INT AS point_no,
           unnest({_PROBABILITIES}::DOUBLE[]) AS p,
           unnest({[NormalDist().inv_cdf(p) for p in _PROBABILITIES]}::DOUBLE[]) AS theoretical,
           unnest(quantile_cont(x, {_PROBABILITIES}::DOUBLE[])) AS observed
    FROM {_SAMPLE_VALUES} GROUP BY reading_type, channel"""

BOXPLOT_STATS = f"""
    SELECT reading_type, channel, count(*) AS n, q1, median, q3,
           min(x) FILTER (side IS NULL) AS whisker_lo, max(x) FILTER (side IS NULL) AS whisker_hi,
           count(side) AS n_outliers
    FROM {_with_fences(_FLEET_VALUES)} GROUP BY ALL"""

OUTLIERS = f"""
    SELECT reading_id, channel, asset_id, reading_type, x AS channel_value, side
    FROM {_with_fences(_FLEET_VALUES)} WHERE side IS NOT NULL"""

SAMPLE_OUTLIERS = f"""
    SELECT reading_type, id, channel, x AS channel_value, side
    FROM {_with_fences(_SAMPLE_VALUES)} WHERE side IS NOT NULL"""

KS_STATISTICS = f"""
    WITH gaps AS (
        SELECT channel, x,
               abs(count(*) FILTER (reading_type = 'HEALTHY') OVER so_far
                   / nullif((SELECT count(*) FROM healthy_readings), 0)
                   - count(*) FILTER (reading_type = 'DAMAGED') OVER so_far
                   / nullif((SELECT count(*) FROM damaged_readings), 0)) AS gap
        FROM {_SAMPLE_VALUES} WINDOW so_far AS (PARTITION BY channel ORDER BY x)),
    widest AS (FROM gaps QUALIFY gap >= max(gap) OVER (PARTITION BY channel) - 1e-12)
    SELECT channel, max(gap) AS distance, min(x) AS at_value
    FROM {CHANNEL_NAMES} LEFT JOIN widest USING (channel) GROUP BY channel"""

_PAIRS = ", ".join(
    f"{{channel_a: '{a}', channel_b: '{b}', x: {a}, y: {b}}}"
    for a, b in combinations(CHANNELS, 2)
)

CORRELATIONS = f"""
    WITH pairs AS (SELECT reading_type, unnest([{_PAIRS}], recursive := true) FROM {LABELLED_READINGS}),
    measured AS (
        SELECT reading_type, channel_a, channel_b,
               count(*) FILTER (isfinite(x) AND isfinite(y)) AS n,
               corr(x, y) FILTER (isfinite(x) AND isfinite(y)) AS r
        FROM pairs GROUP BY ALL)
    SELECT * EXCLUDE (r), CASE WHEN isfinite(r) THEN r END AS correlation FROM measured"""

DAILY_DRIFT = f"""
    WITH cuts AS (
        SELECT channel, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS points
        FROM (SELECT channel, list(x ORDER BY x) AS sorted FROM {_SAMPLE_VALUES} GROUP BY channel)),
    binned AS (
        SELECT reading_date, channel, count(*) AS in_bin,
               coalesce(len([point FOR point IN points IF point < x]), 0) AS bin
        FROM (SELECT NULL::DATE AS reading_date, channel, x FROM {_SAMPLE_VALUES}
              UNION ALL
              SELECT ts::DATE, channel, x FROM {unpivot_channels(READINGS)} WHERE ts IS NOT NULL)
        LEFT JOIN cuts USING (channel) GROUP BY ALL),
    baseline AS (SELECT channel, bin, in_bin AS expected FROM binned WHERE reading_date IS NULL),
    grid AS (
        SELECT reading_date, channel, sum(in_bin)::BIGINT AS n, unnest(range(10)) AS bin
        FROM binned WHERE reading_date IS NOT NULL GROUP BY reading_date, channel),
    shares AS (
        SELECT reading_date, channel, n, (coalesce(in_bin, 0) + 0.5) / (n + 5) AS a,
               (coalesce(expected, 0) + 0.5) / ((SELECT count(*) FROM {SAMPLES}) + 5) AS b
        FROM grid LEFT JOIN binned USING (reading_date, channel, bin)
                  LEFT JOIN baseline USING (channel, bin))
    SELECT reading_date, channel, n, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL"""

# Sorted reference values for looking up the true rank of each approximate quantile.
SORTED_VALUES_BY_CLASS = f"""
    SELECT reading_type AS key, channel, list(x ORDER BY x) AS sorted
    FROM {_FLEET_VALUES} GROUP BY ALL"""

SORTED_VALUES_BY_TURBINE = f"""
    SELECT asset_id AS key, channel, list(x ORDER BY x) AS sorted
    FROM {unpivot_channels(READINGS)} WHERE asset_id IS NOT NULL GROUP BY ALL"""
