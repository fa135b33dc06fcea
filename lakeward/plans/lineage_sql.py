"""DuckDB reference queries for the lineage jobs."""

from lakeward.plans.shared_sql import LINEAGE_EDGES_CTE

_ENTRIES_CTE = "entries AS (SELECT DISTINCT ON (entry_id) *, metadata['target'] AS dataset FROM lineage_log)"

# Excludes the logged_at timestamps.
TRACKED_OPERATIONS = """
WITH source AS (
    SELECT list(column_name) AS names, (SELECT count(*) FROM people) AS row_count FROM (DESCRIBE people)
)
SELECT 'batch_ingestion' AS operation, names AS column_names, row_count, ['source=people'] AS metadata FROM source
UNION ALL SELECT 'pseudonymize', names || ['pseudonymized_email'], row_count, [] FROM source
UNION ALL
SELECT 'access_control',
       list_filter(names, lambda name: name NOT IN ('email', 'ssn', 'salary')) || ['pseudonymized_email'],
       row_count, ['role=analyst']
FROM source
"""

ROW_COUNT_CHANGES = f"""
WITH {_ENTRIES_CTE},
steps AS (
    SELECT entry_id, run_id, operation, lag(operation) OVER run AS previous_operation,
           lag(row_count) OVER run AS rows_before, row_count AS rows_after
    FROM entries WHERE run_id IS NOT NULL WINDOW run AS (PARTITION BY run_id ORDER BY logged_at, entry_id)
)
SELECT *, 100 * (CAST(rows_after AS HUGEINT) - rows_before) / nullif(rows_before, 0) AS change_percent,
       100 * (CAST(rows_before AS HUGEINT) - rows_after) > rows_before AS alert
FROM steps WHERE rows_before <> rows_after
"""

COLUMN_CHANGES = f"""
WITH {_ENTRIES_CTE},
steps AS (
    SELECT entry_id, dataset, operation, logged_at, list_filter(column_names, lambda name: name IS NOT NULL) AS new,
           lag(new) OVER (PARTITION BY dataset, operation ORDER BY logged_at, entry_id) AS old
    FROM entries WHERE dataset IS NOT NULL
)
SELECT entry_id, dataset, operation, logged_at,
       list_sort(list_distinct(list_filter(new, lambda name: NOT list_contains(old, name)))) AS added_columns,
       list_sort(list_distinct(list_filter(old, lambda name: NOT list_contains(new, name)))) AS removed_columns
FROM steps WHERE old <> new
"""

LAST_WRITES = f"""
WITH {_ENTRIES_CTE},
written AS (
    SELECT dataset, count(*) AS writes, max(logged_at) AS last_written_at,
           last(row_count ORDER BY logged_at, entry_id) AS last_row_count,
           (epoch_us((SELECT max(logged_at) FROM entries)) - epoch_us(max(logged_at))) // 1000000 AS age_seconds
    FROM entries WHERE dataset IS NOT NULL AND operation IN ('store', 'upsert', 'publish') GROUP BY dataset
)
SELECT *, CASE WHEN age_seconds > 172800 THEN 'stale' WHEN last_row_count = 0 THEN 'empty' END AS alert
FROM written
"""

DOWNSTREAM_DATASETS = f"""
WITH RECURSIVE {LINEAGE_EDGES_CTE},
walks (origin, dataset, hops) AS (
    SELECT source, target, 1 FROM edges WHERE source NOT IN (SELECT target FROM edges)
    UNION
    SELECT origin, target, hops + 1 FROM walks JOIN edges ON source = dataset WHERE hops < (SELECT count(*) FROM edges)
)
SELECT origin, dataset, min(hops) AS hops FROM walks GROUP BY origin, dataset
"""

SENSITIVE_COLUMN_REACH = f"""
WITH RECURSIVE {LINEAGE_EDGES_CTE},
carried AS (SELECT DISTINCT source, target, unnest(column_names) AS column_name FROM flows),
walks (column_name, dataset, hops) AS (
    SELECT column_name, 'raw/people', 0 FROM role_grants
    UNION
    SELECT column_name, target, hops + 1 FROM walks JOIN carried USING (column_name)
    WHERE source = dataset AND hops < (SELECT count(*) FROM edges)
)
SELECT column_name, dataset, min(hops) AS hops FROM walks WHERE dataset <> 'raw/people' GROUP BY column_name, dataset
"""

REBUILD_WAVES = f"""
WITH RECURSIVE {LINEAGE_EDGES_CTE},
reach (source, target) AS (
    SELECT node, node FROM (SELECT unnest([source, target]) AS node FROM edges)
    UNION SELECT reach.source, edges.target FROM reach JOIN edges ON edges.source = reach.target
),
members AS (
    SELECT forth.source AS dataset, min(forth.target) AS group_name, count(*) AS group_size
    FROM reach forth JOIN reach back ON (back.source, back.target) = (forth.target, forth.source)
    GROUP BY forth.source
),
links AS (
    SELECT DISTINCT feeding.group_name AS source, fed.group_name AS target
    FROM edges JOIN members feeding ON feeding.dataset = source JOIN members fed ON fed.dataset = target
    WHERE feeding.group_name <> fed.group_name
),
depths (group_name, wave) AS (
    SELECT group_name, 0 FROM members
    UNION SELECT target, wave + 1 FROM depths JOIN links ON source = group_name
)
SELECT dataset, group_name, group_size, max(wave) AS wave FROM members JOIN depths USING (group_name) GROUP BY ALL
"""
