"""DuckDB reference queries for the expected results of the load jobs."""

from lakeward.plans.shared_sql import breach_direction, mask
from lakeward.schemas import RECORD_TOPIC

STORED_COUNTS = f"""
SELECT 'batch_data' AS dataset, count(*) AS row_count, count(DISTINCT id) AS distinct_keys, 1 AS success
FROM batch_records
UNION ALL
SELECT 'stream_data', count(*), count(DISTINCT msg_key), 1 FROM broker_messages WHERE topic = '{RECORD_TOPIC}'
"""

PROTECTED_RECORDS = f"""
SELECT sha256(id) AS id, ts, value, {mask("category")} AS category, is_active FROM batch_records
"""

# Excludes durations, which vary between runs.
STAGE_COUNTS = f"""
SELECT 'batch_write' AS stage, count(*) AS row_count, count(*) - count(id) AS null_keys,
       count(*) - count(value) AS null_values
FROM batch_records
UNION ALL
SELECT 'stream_write', count(*), count(*) - count(msg_key), count(*) - count(msg_value)
FROM broker_messages WHERE topic = '{RECORD_TOPIC}'
"""

# Excludes the duration metrics.
VALIDATED_LOAD_METRICS = f"""
WITH passes AS (
    SELECT count(*) AS row_count,
           [count(*) FILTER (id IS NULL) * 50 <= count(*),
            count(*) FILTER (NOT regexp_full_match(id, '[A-Z0-9]{{10}}')) * 50 <= count(id),
            count(*) FILTER (value IS NULL) * 50 <= count(*),
            count(*) FILTER (value NOT BETWEEN 0 AND 100) * 50 <= count(value),
            count(*) FILTER (category NOT IN ('A', 'B', 'C', 'D')) * 50 <= count(category)] AS passed
    FROM batch_records
),
metrics AS (
    SELECT unnest(['row_count', 'success_percent', 'success']) AS metric,
           unnest(CAST([row_count, 20 * len(list_filter(passed, lambda ok: ok)), 1] AS DOUBLE[])) AS value
    FROM passes
)
SELECT metric, value, {breach_direction("value")} AS alert,
       CASE alert WHEN 'above' THEN max_value WHEN 'below' THEN min_value END AS bound
FROM metrics LEFT JOIN metric_thresholds USING (metric)
"""
