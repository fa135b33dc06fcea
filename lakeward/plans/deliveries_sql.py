"""DuckDB reference queries for the CSV jobs."""

from lakeward.plans.deliveries import USUAL_HEADER
from lakeward.plans.shared_sql import CSV_LINES_CTE, NUMBER_PATTERN, strict_timestamp

_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(list_transform(names, lambda name: lower(name)), '{name}')], '') AS {name}_text"
    for name in USUAL_HEADER.split(",")
)

VALID_RECORDS = f"""
WITH {CSV_LINES_CTE},
named AS (SELECT file_id, {_NAMED_FIELDS} FROM data_lines WHERE len(fields) = len(names))
SELECT file_id, id_text AS id, {strict_timestamp("timestamp_text")} AS ts, try_cast(value_text AS DOUBLE) AS value,
       category_text AS category, lower(is_active_text) = 'true' AS is_active
FROM named
WHERE (timestamp_text IS NULL OR ts IS NOT NULL)
  AND coalesce(regexp_full_match(value_text, '{NUMBER_PATTERN}'), true)
  AND coalesce(lower(is_active_text) IN ('true', 'false'), true)
"""

INFERRED_TYPES = f"""
WITH {CSV_LINES_CTE},
columns AS (
    SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM headers WHERE bare_header <> ''
),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS text
    FROM data_lines WHERE len(fields) = len(names)
)
SELECT file_id, CAST(column_no AS INTEGER) AS column_no, column_name, count(text) AS filled,
       CASE WHEN filled = 0 THEN 'string'
            WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) = filled THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '{NUMBER_PATTERN}')) THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN count({strict_timestamp("text")}) = filled THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM columns LEFT JOIN cells USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
"""

DELIVERY_FINDINGS = f"""
WITH files AS (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM csv_lines GROUP BY file_id)
SELECT file_id, len(list_filter(content[2:], lambda line: line <> '')) AS data_lines,
       content[1] = '{USUAL_HEADER}' AS usual_header,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM files
"""
