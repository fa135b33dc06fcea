"""DuckDB reference queries for the message archive jobs, with exact values for the approximate jobs."""

from lakeward.plans.shared_sql import (
    RECORDS_CTE,
    json_value,
    strict_timestamp,
    token,
    utc_day,
)
from lakeward.schemas import PROFILE_TOPIC, RECORD_TOPIC

PROFILE_WEEK = f"""
SELECT {utc_day("msg_ts")} AS day, partition_no, msg_offset, msg_ts,
       CAST(octet_length(msg_value) AS INTEGER) AS value_bytes
FROM broker_messages WHERE topic = '{PROFILE_TOPIC}' AND day BETWEEN '2025-03-15' AND '2025-03-21'
"""

# Excludes the file count.
COMPACTED_COUNTS = f"""
WITH positions AS (
    SELECT topic, min({utc_day("msg_ts")}) AS day, count(*) AS copies, min(octet_length(msg_value)) AS bytes
    FROM broker_messages GROUP BY topic, partition_no, msg_offset
)
SELECT topic, day, count(*) AS messages, CAST(sum(copies - 1) AS BIGINT) AS removed,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS payload_bytes
FROM positions GROUP BY topic, day
"""

OFFSET_GAPS = """
WITH steps AS (
    SELECT topic, partition_no, msg_offset, count(*) AS copies,
           lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS previous_offset,
           coalesce(msg_offset - previous_offset - 1, 0) AS gap
    FROM broker_messages GROUP BY topic, partition_no, msg_offset
)
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       CAST(sum(copies - 1) AS BIGINT) AS redelivered, CAST(sum(gap) AS BIGINT) AS missing,
       count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM steps GROUP BY topic, partition_no
"""

EXACT_ACTIVE_KEYS = f"""
WITH dated AS (SELECT topic, {utc_day("msg_ts")} AS day, msg_key FROM broker_messages)
SELECT topic, day, count(*) AS messages, count(DISTINCT msg_key) AS day_keys,
       (SELECT count(DISTINCT msg_key) FROM dated AS week
        WHERE week.topic = dated.topic AND week.day BETWEEN dated.day - 6 AND dated.day) AS week_keys
FROM dated GROUP BY topic, day
"""

SORTED_DELAYS = f"""
WITH {RECORDS_CTE},
delays AS (
    SELECT {utc_day("msg_ts")} AS day, (epoch_us(msg_ts) - epoch_us({strict_timestamp("ts")})) / 1e6 AS delay FROM records
)
SELECT day, list(delay ORDER BY delay) AS delays FROM delays WHERE delay IS NOT NULL GROUP BY day
"""

EXACT_KEY_COUNTS = f"""
SELECT topic, {token("msg_key")} AS key_token, count(*) AS messages,
       CAST(sum(count(*)) OVER (PARTITION BY topic) AS BIGINT) AS keyed_messages
FROM broker_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key
"""

PAYLOAD_FIELDS = f"""
WITH {RECORDS_CTE},
members AS (
    SELECT topic, msg_ts, unnest(json_keys(payload)) AS field, unnest(json_extract(payload, '$.*')) AS member,
           unnest(json_type(payload, '$.*')) AS kind
    FROM payloads
),
seen AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM members
),
declared(topic, field, expected) AS (VALUES
    ('{RECORD_TOPIC}', 'id', 'string'), ('{RECORD_TOPIC}', 'timestamp', 'string'),
    ('{RECORD_TOPIC}', 'value', 'number'), ('{RECORD_TOPIC}', 'category', 'string'),
    ('{RECORD_TOPIC}', 'is_active', 'boolean'), ('{PROFILE_TOPIC}', 'person_id', 'integer'),
    ('{PROFILE_TOPIC}', 'full_name', 'string'), ('{PROFILE_TOPIC}', 'email', 'string')
)
SELECT topic, field, json_type, count(*) AS occurrences, min({utc_day("msg_ts")}) AS first_day,
       max({utc_day("msg_ts")}) AS last_day,
       CASE WHEN expected IS NULL THEN 'undeclared' WHEN json_type IN (expected, 'null') THEN 'declared'
            WHEN expected = 'integer' AND {json_value("member", "BIGINT")} IS NOT NULL THEN 'declared'
            ELSE 'mistyped' END AS finding
FROM seen LEFT JOIN declared USING (topic, field) GROUP BY ALL
"""
