"""DuckDB reference queries for the curated tables."""

from lakeward.plans.shared_sql import (
    CSV_LINES_CTE,
    NUMBER_PATTERN,
    PAGE_RECORDS_CTE,
    RECORDS_CTE,
    mask,
    strict_timestamp,
)


def _csv_field(name: str) -> str:
    return f"fields[list_position(list_transform(names, lambda name: lower(name)), '{name}')]"


CURATED_RECORDS = f"""
WITH {CSV_LINES_CTE}, {PAGE_RECORDS_CTE}, {RECORDS_CTE},
csv_texts AS (
    SELECT {_csv_field("id")} AS id, {_csv_field("timestamp")} AS ts, {_csv_field("value")} AS value,
           {_csv_field("category")} AS category, lower({_csv_field("is_active")}) AS is_active
    FROM data_lines WHERE len(fields) = len(names)
),
delivered AS (
    SELECT 'batch' AS source, id, ts, value, category, is_active FROM batch_records
    UNION ALL SELECT 'api', id, ts, value, category, is_active FROM page_records
    UNION ALL SELECT 'stream', id, ts, value, category, is_active FROM records
    UNION ALL SELECT 'csv', id, ts, CASE WHEN regexp_full_match(value, '{NUMBER_PATTERN}') THEN try_cast(value AS DOUBLE) END,
                     category, CASE is_active WHEN 'true' THEN true WHEN 'false' THEN false END
    FROM csv_texts
),
typed AS (SELECT * REPLACE ({strict_timestamp("ts")} AS ts) FROM delivered)
SELECT sha256(id) AS id, ts, value, category, is_active, list_sort(list(DISTINCT source)) AS sources
FROM typed
WHERE regexp_full_match(id, '[A-Z0-9]{{10}}') AND ts IS NOT NULL AND value BETWEEN 0 AND 100
  AND category IN ('A', 'B', 'C', 'D') AND is_active IS NOT NULL
GROUP BY ALL
"""

CORRECTED_RECORDS = f"""
WITH {RECORDS_CTE},
corrections AS (
    SELECT id, ts, value, category, is_active FROM records WHERE id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) = 1
),
merged AS (
    SELECT * FROM batch_records ANTI JOIN corrections USING (id, ts)
    UNION ALL
    SELECT corrections.* FROM corrections LEFT JOIN batch_records USING (id, ts)
)
SELECT sha256(id) AS id, ts, value, {mask("category")} AS category, is_active FROM merged
"""
