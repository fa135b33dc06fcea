"""DuckDB reference queries for the lambda architecture jobs."""

from lakeward.plans.shared_sql import RECORDS_CTE, strict_timestamp

BOTH_LAYERS = f"""
WITH {RECORDS_CTE}
SELECT 'batch' AS layer, * FROM batch_records
UNION ALL SELECT 'speed', id, ts, value, category, is_active FROM records
"""

SERVED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT 'batch' AS layer, * FROM batch_records WHERE id IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT 'speed', id, ts, value, category, is_active FROM records ANTI JOIN batch_records USING (id, ts)
WHERE id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) = 1
"""

LAYER_DIFFERENCES = f"""
WITH {RECORDS_CTE},
batch AS (SELECT id, ts, list_sort(list(DISTINCT value)) AS batch_values FROM batch_records GROUP BY id, ts),
stream AS (SELECT id, ts, list_sort(list(DISTINCT value)) AS stream_values FROM records GROUP BY id, ts),
identities AS (
    SELECT CAST({strict_timestamp("ts")} AS DATE) AS day, batch_values, stream_values,
           batch_values IS NOT NULL AND stream_values IS NOT NULL AS in_both
    FROM batch FULL JOIN stream USING (id, ts) WHERE id IS NOT NULL
)
SELECT day, count(*) FILTER (stream_values IS NULL) AS only_batch,
       count(*) FILTER (batch_values IS NULL) AS only_stream,
       count(*) FILTER (in_both AND batch_values IS NOT DISTINCT FROM stream_values) AS agreeing,
       count(*) FILTER (in_both AND batch_values IS DISTINCT FROM stream_values) AS differing
FROM identities WHERE day IS NOT NULL GROUP BY day
"""
