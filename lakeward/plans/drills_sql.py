"""DuckDB reference queries for the storage drills."""

from lakeward.plans.shared_sql import mask
from lakeward.schemas import RECORD_TOPIC

# Excludes the error message.
ROWS_AFTER_EACH_ATTEMPT = f"""
SELECT 1 AS attempt, 0 AS success, count(*) AS batch_rows, CAST(0 AS BIGINT) AS stream_rows FROM batch_records
UNION ALL
SELECT 2, 1, count(*), (SELECT count(*) FROM broker_messages WHERE topic = '{RECORD_TOPIC}') FROM batch_records
"""

ROWS_AFTER_EACH_SAVE_MODE = """
WITH copies (step_no, save_mode, active, inactive, unknown) AS (
    VALUES (1, 'ignore', 1, 0, 0), (2, 'append', 2, 1, 1), (3, 'ignore', 2, 1, 1),
           (4, 'error', 2, 1, 1), (5, 'overwrite', 0, 1, 0), (6, 'append', 0, 1, 1)
)
SELECT step_no, save_mode, step_no = 4 AS refused,
       active * (SELECT count(*) FROM batch_records WHERE is_active) AS active_rows,
       inactive * (SELECT count(*) FROM batch_records WHERE NOT is_active) AS inactive_rows,
       unknown * (SELECT count(*) FROM batch_records WHERE is_active IS NULL) AS unknown_rows
FROM copies
"""

PEOPLE_FROM_PARTITIONS = "SELECT person_id, full_name, salary, nullif(branch, '') AS branch, is_active FROM people"

RECORDS_SEEN_AT_EACH_STAGE = f"""
SELECT stage, category, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS least_id
FROM (
    SELECT 'loaded' AS stage, category, id FROM batch_records WHERE is_active
    UNION ALL SELECT unnest(['reloaded', 'expired', 'files']), {mask("category")}, sha256(id) FROM batch_records
)
GROUP BY ALL
"""
