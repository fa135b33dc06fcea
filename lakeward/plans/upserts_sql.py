"""DuckDB reference queries for the expected results of the upsert jobs."""

from lakeward.plans.shared_sql import mask

_UPDATES_CTE = """
updates AS (SELECT DISTINCT * FROM people_updates),
latest AS (
    SELECT * FROM updates WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY batch_no DESC, update_id DESC) = 1
),
merged AS (
    SELECT * FROM people ANTI JOIN latest USING (person_id)
    UNION ALL SELECT * EXCLUDE (update_id, batch_no) FROM latest
)"""

MERGED_PEOPLE = f"""
WITH {_UPDATES_CTE}
SELECT * FROM merged UNION ALL SELECT * EXCLUDE (update_id, batch_no) FROM updates WHERE person_id IS NULL
"""

MERGED_PROTECTED_PEOPLE = f"""
WITH updates AS (SELECT DISTINCT * FROM people_updates),
source AS (
    SELECT account_code, full_name, branch, is_active FROM updates
    QUALIFY account_code IS NULL
         OR row_number() OVER (PARTITION BY account_code ORDER BY batch_no DESC, update_id DESC) = 1
),
merged AS (
    SELECT account_code, full_name, branch, is_active FROM people ANTI JOIN source USING (account_code)
    UNION ALL SELECT source.* FROM source LEFT JOIN people USING (account_code)
)
SELECT sha256(account_code) AS account_digest, {mask("full_name")} AS full_name, branch, is_active FROM merged
"""

PATH_AND_CATALOG_TOTALS = f"""
WITH {_UPDATES_CTE},
states AS (
    SELECT false AS is_merged, count(*) AS row_count, sum(salary) AS salary_total FROM people
    UNION ALL SELECT true, count(*), sum(salary) FROM merged
),
steps (step_no, place, is_merged) AS (
    VALUES (1, 'path', false), (1, 'catalog', false), (2, 'path', true),
           (2, 'catalog', false), (3, 'path', true), (3, 'catalog', true)
)
SELECT step_no, place, row_count, CAST(salary_total AS DECIMAL(22, 2)) AS salary_total
FROM steps JOIN states USING (is_merged)
"""

TOTALS_AFTER_EACH_BATCH = """
WITH updates AS (SELECT DISTINCT * FROM people_updates),
versions AS (
    SELECT person_id, salary, batch_no, update_id FROM updates
    UNION ALL SELECT person_id, salary, NULL, NULL FROM people
),
batches AS (SELECT DISTINCT batch_no AS upto FROM updates),
states AS (
    SELECT upto, batch_no, salary,
           person_id IS NULL
           OR bool_and(batch_no IS NOT DISTINCT FROM upto) OVER (PARTITION BY upto, person_id) AS is_new
    FROM batches JOIN versions ON coalesce(batch_no <= upto, true)
    QUALIFY person_id IS NULL OR row_number() OVER (
        PARTITION BY upto, person_id ORDER BY batch_no DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT upto AS batch_no, count(*) FILTER (states.batch_no = upto AND NOT is_new) AS updated,
       count(*) FILTER (states.batch_no = upto AND is_new) AS inserted, count(*) AS table_rows,
       CAST(sum(salary) AS DECIMAL(22, 2)) AS salary_total
FROM states GROUP BY upto
"""

CONFLICTING_KEYS = """
SELECT batch_no, person_id, count(*) AS source_rows, count(DISTINCT update_id) AS distinct_updates,
       person_id IN (SELECT person_id FROM people) AS in_target
FROM people_updates WHERE person_id IS NOT NULL GROUP BY batch_no, person_id HAVING count(*) > 1
"""

_COMPARED_COLUMNS = "account_code full_name email ssn phone address postal_code branch birth_date salary is_active notes"

CHANGED_FIELDS = f"WITH {_UPDATES_CTE}" + " UNION ALL ".join(f"""
    SELECT person_id, '{name}' AS column_name, update_id,
           CASE WHEN people.{name} IS NULL THEN 'set' WHEN latest.{name} IS NULL THEN 'cleared'
                ELSE 'replaced' END AS change_kind,
           coalesce(latest.updated_at < people.updated_at, false) AS stale
    FROM people JOIN latest USING (person_id) WHERE people.{name} IS DISTINCT FROM latest.{name}
    """ for name in _COMPARED_COLUMNS.split())

VERSIONS_WITH_VALIDITY_PERIODS = """
WITH all_rows AS (
    SELECT person_id, updated_at, update_id, branch, postal_code, salary, is_active FROM people_updates
    WHERE person_id IS NOT NULL
    UNION ALL
    SELECT person_id, updated_at, NULL, branch, postal_code, salary, is_active FROM people
),
versions AS (
    SELECT *, (branch, postal_code, salary, is_active) AS tracked FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY person_id, updated_at ORDER BY update_id DESC NULLS LAST) = 1
),
changed AS (
    SELECT * FROM versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY person_id ORDER BY updated_at NULLS FIRST)
)
SELECT person_id, CAST(row_number() OVER by_time AS INTEGER) AS version_no, branch, postal_code, salary, is_active,
       updated_at AS valid_from, lead(updated_at) OVER by_time AS valid_to,
       lead(person_id) OVER by_time IS NULL AS is_current
FROM changed WINDOW by_time AS (PARTITION BY person_id ORDER BY updated_at NULLS FIRST)
"""
