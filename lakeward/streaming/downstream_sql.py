"""DuckDB SQL equivalents of the downstream tables derived from streaming output."""

from lakeward.plans.shared_sql import utc_day
from lakeward.streaming.landing_sql import build_lossy_decode_sql


def live_keys(messages_sql: str) -> str:
    """Build a query for the latest message per key in ``messages_sql``, excluding tombstoned keys."""
    return f"""
SELECT topic, key_text AS msg_key, {build_lossy_decode_sql("msg_value")} AS msg_value, partition_no, msg_offset
FROM (
    SELECT *, {build_lossy_decode_sql("msg_key")} AS key_text FROM {messages_sql} WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, key_text ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC
    ) = 1
) AS latest
WHERE latest.msg_value IS NOT NULL
"""


def daily_volumes(messages_sql: str) -> str:
    """Build a query for the daily volume per topic in ``messages_sql``."""
    return f"""
SELECT topic, {utc_day("msg_ts")} AS day, count(*) AS messages, count(msg_value) AS payloads,
       CAST(sum(strlen({build_lossy_decode_sql("msg_value")})) AS BIGINT) AS payload_bytes,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM {messages_sql} GROUP BY ALL
"""


LIVE_KEYS = live_keys("broker_messages")
DAILY_VOLUMES = daily_volumes("broker_messages")
