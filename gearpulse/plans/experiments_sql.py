"""DuckDB SQL reference queries for the deterministic columns of the experiment results."""

from gearpulse.plans.common_sql import COMPLETE_READINGS
from gearpulse.plans.master_data_sql import READINGS_WITH_RECORD_AS_OF

_EXAMPLES = f"""(
    SELECT *, (reading_type = 'DAMAGED')::DOUBLE AS label,
           date_trunc('week', ts)::DATE AS week_start
    FROM {COMPLETE_READINGS} WHERE reading_type IS NOT NULL)"""

EXAMPLES_WITH_RECORD = f"""
    SELECT reading_id, record_id, label
    FROM {_EXAMPLES} JOIN ({READINGS_WITH_RECORD_AS_OF}) USING (reading_id)"""

EXAMPLES_WITH_TURBINE = f"""
    SELECT reading_id, asset_id, label FROM {_EXAMPLES} WHERE asset_id IS NOT NULL"""

EXAMPLES_WITH_HISTORY = f"""
    WITH weeks AS (
        SELECT w.week_start, count(*) AS n_train
        FROM (SELECT DISTINCT week_start FROM {_EXAMPLES}) w
        JOIN {_EXAMPLES} ON ts < w.week_start AND sent_at < w.week_start
        GROUP BY ALL HAVING count(DISTINCT label) = 2)
    SELECT reading_id, week_start, n_train, label
    FROM {_EXAMPLES} JOIN weeks USING (week_start)"""
