"""DuckDB SQL equivalents of the deduplication and upsert jobs, evaluated over the full input."""

from lakeward.plans.shared_sql import RECORDS_CTE

DISTINCT_RECORDS = f"WITH {RECORDS_CTE} SELECT DISTINCT id, ts, value, category, is_active FROM records"

LATEST_PEOPLE = """
SELECT person_id, email, branch, salary, is_active, updated_at, update_id
FROM (SELECT * FROM people_updates UNION ALL BY NAME SELECT * FROM people) WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
"""
