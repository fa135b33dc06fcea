"""DuckDB reference queries for the constraint enforcement and schema evolution jobs."""

_IS_LATEST_UPDATE = "row_number() OVER (PARTITION BY person_id ORDER BY batch_no DESC, update_id DESC) = 1"

VALID_AND_REJECTED_PEOPLE = f"""
WITH offered AS (SELECT * FROM people UNION ALL BY NAME SELECT DISTINCT * FROM people_updates),
judged AS (
    SELECT *, list_filter([
        CASE WHEN person_id IS NULL THEN 'has_id' END,
        CASE WHEN coalesce(full_name, '') = '' THEN 'has_name' END,
        CASE WHEN length(email) - length(replace(email, '@', '')) <> 1 THEN 'email_has_one_at' END,
        CASE WHEN salary < 0 THEN 'salary_not_negative' END,
        CASE WHEN birth_date <= DATE '1900-01-01' THEN 'real_birth_date' END
    ], lambda name: name IS NOT NULL) AS broken
    FROM offered
)
SELECT * EXCLUDE (batch_no) FROM judged WHERE len(broken) > 0
UNION ALL
SELECT * EXCLUDE (batch_no) REPLACE (NULL AS update_id)
FROM (SELECT * FROM judged WHERE len(broken) = 0 QUALIFY {_IS_LATEST_UPDATE})
"""

PEOPLE_WITH_LATEST_UPDATE = f"""
SELECT * FROM (SELECT * FROM people UNION ALL BY NAME SELECT * FROM people_updates WHERE person_id IS NOT NULL)
QUALIFY {_IS_LATEST_UPDATE}
"""
