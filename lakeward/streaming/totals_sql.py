"""DuckDB SQL equivalents of the streaming aggregations, run as batch queries over the full input."""

from lakeward.plans.shared_sql import (
    RECORDS_CTE,
    breach_direction,
    json_value,
    to_utc,
    utc_day,
)
from lakeward.schemas import RECORD_TOPIC

HOURLY_TOTALS = f"""
WITH {RECORDS_CTE}
SELECT date_trunc('hour', {to_utc("msg_ts")}) AS hour_start, category, count(*) AS records,
       count(*) FILTER (is_active) AS active_records, avg(value) AS mean_value, max(value) AS max_value
FROM records GROUP BY hour_start, category
"""

BAD_MESSAGES_BY_PERIOD = f"""
WITH {RECORDS_CTE},
spread AS (
    SELECT payload, {json_value("payload -> '$.value'", "DOUBLE")} AS value,
           date_trunc('hour', {to_utc("msg_ts")}) - to_hours(unnest(range(6))) AS period_start
    FROM payloads WHERE topic = '{RECORD_TOPIC}'
)
SELECT period_start, count(*) AS messages, count(*) - count(payload) AS unparsed,
       count(payload) - count(value) AS no_value, count(*) FILTER (value < 0 OR value > 100) AS out_of_range,
       10 * (unparsed + no_value + out_of_range) > messages AS alert
FROM spread GROUP BY period_start
"""

DAILY_ALERTS = f"""
WITH judged AS (SELECT *, {breach_direction("value")} AS direction FROM run_metrics JOIN metric_thresholds USING (metric))
SELECT job_name, metric, direction, {utc_day("logged_at")} AS day, count(*) AS breaches, min(logged_at) AS first_at,
       CASE direction WHEN 'above' THEN max(value) ELSE min(value) END AS worst_value
FROM judged WHERE direction IS NOT NULL GROUP BY job_name, metric, direction, day
"""

MESSAGE_GAPS = """
WITH steps AS (
    SELECT topic, partition_no, lag(msg_ts) OVER (PARTITION BY topic, partition_no ORDER BY msg_ts) AS silent_from,
           msg_ts AS silent_until
    FROM broker_messages
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM steps WHERE epoch_us(silent_until) - epoch_us(silent_from) > 1800000000
"""
