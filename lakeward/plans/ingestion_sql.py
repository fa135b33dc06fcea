"""DuckDB reference queries for the API ingestion jobs."""

from lakeward.plans.shared_sql import PAGE_RECORDS_CTE

API_RECORDS = f"WITH {PAGE_RECORDS_CTE} SELECT * FROM page_records"

FAILED_REQUESTS = """
SELECT url, params, count(*) AS attempts, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
       last(status ORDER BY fetched_at, response_id) AS last_status, min(fetched_at) AS first_tried_at,
       min(fetched_at) FILTER (status = 200) AS first_ok_at,
       CASE WHEN first_ok_at IS NULL THEN 'missing' ELSE 'recovered' END AS outcome
FROM api_responses GROUP BY url, params HAVING failures > 0
"""
