"""DuckDB reference queries for the expected results of the monitoring jobs."""

from lakeward.plans.shared_sql import breach_direction, to_utc

# Excludes the alert message.
THRESHOLD_BREACHES = f"""
SELECT run_id, metric, value, logged_at, {breach_direction("value")} AS direction,
       CASE direction WHEN 'above' THEN max_value ELSE min_value END AS bound
FROM run_metrics JOIN metric_thresholds USING (metric) WHERE direction IS NOT NULL
"""

BREACH_EPISODES = f"""
WITH samples AS (
    SELECT job_name, metric, logged_at, count({breach_direction("value")}) > 0 AS breached
    FROM run_metrics JOIN metric_thresholds USING (metric) WHERE NOT isnan(value) GROUP BY ALL
),
islands AS (
    SELECT *, lead(logged_at) OVER series AS next_at,
           row_number() OVER series
               - row_number() OVER (PARTITION BY job_name, metric, breached ORDER BY logged_at) AS island
    FROM samples WINDOW series AS (PARTITION BY job_name, metric ORDER BY logged_at)
)
SELECT job_name, metric, min(logged_at) AS started_at, max(logged_at) AS last_breach_at, count(*) AS samples,
       last(next_at ORDER BY logged_at) AS resolved_at
FROM islands WHERE breached GROUP BY job_name, metric, island
"""

WEEKLY_HEALTH = f"""
WITH runs AS (
    SELECT job_name, CAST(date_trunc('week', {to_utc("min(logged_at)")}) AS DATE) AS week_start,
           min(value) FILTER (metric = 'success' AND value IN (0, 1)) AS outcome,
           max(value) FILTER (metric = 'store_delta_duration' AND isfinite(value) AND value >= 0) AS seconds
    FROM run_metrics GROUP BY job_name, run_id
)
SELECT job_name, week_start, count(*) AS runs, count(*) FILTER (outcome = 1) AS succeeded,
       count(*) FILTER (outcome = 0) AS failed, count(*) - count(outcome) AS unfinished,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM runs GROUP BY job_name, week_start
"""

LEARNED_THRESHOLDS = """
WITH readings AS (
    SELECT DISTINCT *, logged_at < TIMESTAMPTZ '2025-03-25 00:00:00+00' AS is_history
    FROM run_metrics WHERE isfinite(value)
),
quartiles AS (
    SELECT job_name, metric, count(*) AS history_rows,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM readings WHERE is_history GROUP BY job_name, metric HAVING count(*) >= 10
)
SELECT job_name, metric, history_rows, q1 - 3 * (q3 - q1) AS min_value, q3 + 3 * (q3 - q1) AS max_value,
       count(value) AS later_rows,
       count(*) FILTER (value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)) AS later_alerts
FROM quartiles LEFT JOIN (SELECT * FROM readings WHERE NOT is_history) USING (job_name, metric)
GROUP BY job_name, metric, history_rows, q1, q3
"""
