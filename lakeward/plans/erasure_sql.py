"""DuckDB reference query for the rows that remain after erasure requests are applied."""

from lakeward.plans.shared_sql import RECORDS_CTE, json_value

REMAINING_ROWS = f"""
WITH {RECORDS_CTE},
persons AS (SELECT person_id FROM erasure_requests WHERE person_id IS NOT NULL),
accounts AS (
    SELECT account_code FROM (SELECT * FROM people UNION ALL BY NAME SELECT * FROM people_updates)
    WHERE person_id IS NOT NULL AND account_code IS NOT NULL
    GROUP BY account_code HAVING bool_and(person_id IN (FROM persons))
)
SELECT 'people' AS dataset, person_id, account_code AS account FROM people WHERE person_id NOT IN (FROM persons)
UNION ALL BY NAME
SELECT 'people_updates' AS dataset, person_id, account_code AS account FROM people_updates
WHERE if(person_id IS NULL, account_code IN (FROM accounts), person_id IN (FROM persons)) IS NOT TRUE
UNION ALL BY NAME
SELECT 'batch_records' AS dataset, id AS account FROM batch_records WHERE (id IN (FROM accounts)) IS NOT TRUE
UNION ALL BY NAME
SELECT 'broker_messages' AS dataset, topic, partition_no, msg_offset FROM payloads
WHERE (msg_key IN (SELECT encode(account_code) FROM accounts)
       OR {json_value("payload -> '$.id'", "VARCHAR")} IN (FROM accounts)
       OR {json_value("payload -> '$.person_id'", "BIGINT")} IN (FROM persons)) IS NOT TRUE
"""
