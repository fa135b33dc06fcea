"""DuckDB reference query for the backfilled table."""

from lakeward.plans.shared_sql import RECORDS_CTE, strict_timestamp

REPAIRED_RECORDS = f"""
WITH {RECORDS_CTE},
both_sides AS (
    SELECT CAST({strict_timestamp("ts")} AS DATE) AS day, *,
           (value BETWEEN 0 AND 100 AND category IN ('A', 'B', 'C', 'D')) IS TRUE AS good
    FROM (
        SELECT 'batch' AS source, * FROM batch_records
        UNION ALL SELECT 'archive', id, ts, value, category, is_active FROM (SELECT DISTINCT * FROM records)
    )
),
replaced AS (
    SELECT day FROM both_sides WHERE day IS NOT NULL GROUP BY day
    HAVING 10 * count(*) FILTER (source = 'batch' AND NOT good) > count(*) FILTER (source = 'batch')
       AND count(*) FILTER (source = 'archive' AND good) > count(*) FILTER (source = 'batch' AND good)
)
SELECT * EXCLUDE (good) FROM both_sides WHERE (source = 'archive') = ((day IN (FROM replaced)) IS TRUE)
"""
