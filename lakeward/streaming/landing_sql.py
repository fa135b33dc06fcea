"""DuckDB SQL equivalents of the landing jobs, evaluated over the full message archive."""

from lakeward.plans.shared_sql import (
    RECORDS_CTE,
    json_value,
    mask,
    pseudonym,
    strict_timestamp,
    record_fields,
    token,
)
from lakeward.schemas import PROFILE_TOPIC, RECORD_TOPIC

# Match a hex-encoded UTF-8 sequence or its longest valid prefix, falling back to a single byte.
_UTF8_CONTINUATION_PATTERN = "[89AB]."
_UTF8_SEQUENCE_PATTERN = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_PATTERN}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN})(?:{_UTF8_CONTINUATION_PATTERN})?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_PATTERN})(?:{_UTF8_CONTINUATION_PATTERN}){{0,2}}|.."
)


def build_lossy_decode_sql(binary_expr: str) -> str:
    byte_sequences = (
        f"regexp_extract_all(hex({binary_expr}), '{_UTF8_SEQUENCE_PATTERN}')"
    )
    characters = f"list_transform({byte_sequences}, lambda piece: coalesce(try(decode(unhex(piece))), chr(65533)))"
    return f"coalesce(try(decode({binary_expr})), array_to_string({characters}, ''))"


DECODED_MESSAGES = f"""
SELECT * REPLACE ({build_lossy_decode_sql("msg_key")} AS msg_key, {build_lossy_decode_sql("msg_value")} AS msg_value)
FROM broker_messages WHERE topic = '{RECORD_TOPIC}'
"""

PROTECTED_PROFILE_CHANGES = f"""
WITH {RECORDS_CTE},
profiles AS (
    SELECT *, {json_value("payload -> '$.person_id'", "BIGINT")} AS person_id,
           {json_value("payload -> '$.full_name'", "VARCHAR")} AS name,
           {json_value("payload -> '$.email'", "VARCHAR")} AS email
    FROM payloads WHERE topic = '{PROFILE_TOPIC}'
)
SELECT partition_no, msg_offset, msg_ts, sha256(msg_key) AS key_digest,
       {token("CAST(person_id AS VARCHAR)")} AS person_token, {mask("name")} AS full_name,
       {pseudonym("email")} AS pseudonymized_email
FROM profiles
"""

RECORDS_AND_DEAD_LETTERS = f"""
WITH {RECORDS_CTE},
parsed AS (
    SELECT partition_no, msg_offset,
           CASE WHEN payload IS NOT NULL THEN 'record' WHEN msg_value IS NULL THEN 'tombstone'
                ELSE 'malformed' END AS outcome,
           {record_fields("payload -> '$.{}'")}
    FROM payloads WHERE topic = '{RECORD_TOPIC}'
)
SELECT * REPLACE ({strict_timestamp("ts")} AS ts) FROM parsed
"""

ENRICHED_MESSAGES = f"""
WITH accounts AS (
    SELECT encode(account_code) AS account, person_id, branch, is_active FROM people
    QUALIFY row_number() OVER (PARTITION BY account_code ORDER BY person_id) = 1
)
SELECT partition_no, msg_offset, msg_ts, {token("msg_key")} AS account_token,
       person_id IS NOT NULL AS known_person, branch, is_active
FROM broker_messages LEFT JOIN accounts ON account = msg_key WHERE topic = '{RECORD_TOPIC}'
"""


def build_counts_and_alerts_sql(batch_id_expr: str) -> str:
    """Build the landing metrics query, excluding durations, given a SQL expression for each message's batch ID."""
    return f"""
SELECT *, list_filter([CASE WHEN null_values > 5 THEN 'null_values above' END,
                       CASE WHEN row_count < 3000 THEN 'row_count below' END], lambda a: a IS NOT NULL) AS alerts
FROM (
    SELECT {batch_id_expr} AS batch_id, count(*) AS row_count, count(*) - count(msg_key) AS null_keys,
           count(*) - count(msg_value) AS null_values
    FROM broker_messages WHERE topic = '{RECORD_TOPIC}' GROUP BY ALL
)
"""


SINGLE_BATCH_COUNTS_AND_ALERTS = build_counts_and_alerts_sql("CAST(0 AS BIGINT)")
