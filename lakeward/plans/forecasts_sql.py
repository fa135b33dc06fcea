"""DuckDB reference query for the forecast models' training and evaluation data."""

_START_METRIC_AGGREGATES = ", ".join(
    f"max(value) FILTER (metric = '{metric}' AND isfinite(value) AND value >= 0) AS {metric}"
    for metric in (
        "row_count",
        "store_delta_duration",
        "consumer_lag",
        "free_disk_gb",
        "retry_count",
    )
)

RUN_FACTS = f"""
SELECT run_id, min(logged_at) < TIMESTAMPTZ '2025-03-25 00:00:00+00' AS is_history,
       min(value) FILTER (metric = 'success' AND value IN (0, 1)) = 0 AS failed, {_START_METRIC_AGGREGATES}
FROM run_metrics GROUP BY run_id
"""
