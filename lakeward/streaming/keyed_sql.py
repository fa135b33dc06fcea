"""DuckDB SQL equivalents of the jobs with keyed state."""

from lakeward.plans.shared_sql import RECORDS_CTE
from lakeward.streaming.landing_sql import build_lossy_decode_sql

ACCOUNT_STATES = f"""
WITH {RECORDS_CTE}
SELECT id, value, category, is_active, msg_ts, count(*) OVER (PARTITION BY id) AS messages
FROM (SELECT DISTINCT * FROM records WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) = 1
"""


def build_change_feed_sql(batch_id_expr: str) -> str:
    """Build the change feed query, given a SQL expression for each message's batch ID."""
    return f"""
WITH in_batches AS (
    SELECT {batch_id_expr} AS batch_id, topic, {build_lossy_decode_sql("msg_key")} AS key_text,
           max({{ts: msg_ts, part: partition_no, place: msg_offset, value: {build_lossy_decode_sql("msg_value")}}}) AS newest
    FROM broker_messages WHERE msg_key IS NOT NULL GROUP BY ALL
),
so_far AS (
    SELECT *, max(newest) OVER (PARTITION BY topic, key_text ORDER BY batch_id) AS latest FROM in_batches
),
judged AS (
    SELECT *, latest.value IS NOT NULL AS is_live,
           lag(latest.value IS NOT NULL, 1, false) OVER (PARTITION BY topic, key_text ORDER BY batch_id) AS was_live
    FROM so_far
)
SELECT batch_id, topic, key_text AS msg_key,
       CASE WHEN NOT was_live THEN 'insert' WHEN is_live THEN 'update' ELSE 'delete' END AS change_kind,
       latest.value AS msg_value, latest.part AS partition_no, latest.place AS msg_offset
FROM judged WHERE was_live OR is_live
"""


SINGLE_BATCH_CHANGE_FEED = build_change_feed_sql("CAST(0 AS BIGINT)")
