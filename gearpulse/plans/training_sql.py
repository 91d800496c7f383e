"""DuckDB reference queries for the training job output columns that do not depend on randomness."""

from gearpulse.plans.common_sql import SAMPLES
from gearpulse.plans.ingestion_sql import VALIDATED_LINES

SAMPLE_LABELS = f"""
    SELECT reading_type, id, (reading_type = 'DAMAGED')::DOUBLE AS label FROM {SAMPLES}"""

LINE_LABELS = f"""
    SELECT file_name, line_no, unnest(['gbt', 'forest']) AS model_name,
           (reading_type = 'DAMAGED')::DOUBLE AS label
    FROM {VALIDATED_LINES} WHERE outcome = 'accepted'"""
