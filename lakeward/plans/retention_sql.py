"""DuckDB reference query for the retention erasure job."""

_ERASURE_CTES = """
judged_people AS (
    SELECT *, (NOT is_active AND updated_at < TIMESTAMPTZ '2024-09-01 00:00:00+00'
               AND NOT EXISTS (SELECT 1 FROM people_updates u WHERE u.person_id = people.person_id)) IS TRUE AS erased
    FROM people
),
judged_records AS (
    SELECT *, (SELECT bool_and(erased) FROM judged_people WHERE account_code = id) IS TRUE AS erased FROM batch_records
)"""

ERASED_COUNTS = f"""
WITH {_ERASURE_CTES}
SELECT 'people' AS dataset, count(*) FILTER (NOT erased) AS kept_rows, count(*) FILTER (erased) AS erased_rows
FROM judged_people
UNION ALL SELECT 'batch_records', count(*) FILTER (NOT erased), count(*) FILTER (erased) FROM judged_records
"""
