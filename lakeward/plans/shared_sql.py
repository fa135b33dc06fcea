"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from lakeward.schemas import RECORD_TOPIC

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?"
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def strict_timestamp(expr: str) -> str:
    has_valid_format = (
        f"regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast({expr} AS TIMESTAMP) END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_day(timestamp: str) -> str:
    return f"CAST({to_utc(timestamp)} AS DATE)"


def token(expr: str) -> str:
    return f"substr(sha256({expr}), 1, 16)"


def mask(expr: str, symbol: str = "X") -> str:
    return f"repeat('{symbol}', nullif(length({expr}), 0))"


def is_email(expr: str) -> str:
    return f"(len(string_split({expr}, '@')) = 2)"


def pseudonym(email: str) -> str:
    hashed_local_part = f"substr(sha256(split_part({email}, '@', 1)), 1, 8)"
    return f"CASE WHEN {is_email(email)} THEN {hashed_local_part} || '@' || split_part({email}, '@', 2) END"


def breach_direction(
    value: str, low: str = "min_value", high: str = "max_value"
) -> str:
    return (
        f"CASE WHEN isnan({value}) THEN NULL WHEN NOT isnan({high}) AND {value} > {high} THEN 'above' "
        f"WHEN NOT isnan({low}) AND {value} < {low} THEN 'below' END"
    )


def strict_json(expr: str) -> str:
    """Return SQL that parses a string as JSON, or yields null if it is invalid.

    The extra check is needed because DuckDB's parser also accepts NaN and trailing commas.
    """
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    )
    return f"CASE WHEN json_valid({expr}) AND NOT {has_nonstandard_syntax} THEN try_cast({expr} AS JSON) END"


def json_value(value: str, sql_type: str) -> str:
    """Return SQL that casts a JSON value to ``sql_type``, or yields null on a JSON type mismatch."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return f"CASE WHEN json_type({value}) IN ({json_types[sql_type]}) THEN try_cast(({value}) ->> '$' AS {sql_type}) END"


def record_fields(field_template: str) -> str:
    """Return the select list for a record's five columns.

    ``field_template`` is SQL that extracts a JSON field, with ``{}`` as the field name placeholder.
    """
    fields = (
        ("id", "id", "VARCHAR"),
        ("timestamp", "ts", "VARCHAR"),
        ("value", "value", "DOUBLE"),
        ("category", "category", "VARCHAR"),
        ("is_active", "is_active", "BOOLEAN"),
    )
    return ", ".join(
        f"{json_value(field_template.format(name), sql_type)} AS {alias}"
        for name, alias, sql_type in fields
    )


def csv_split(line: str) -> str:
    """Return SQL that splits a CSV line into fields, or yields null if its quoting is malformed."""
    unquoted = """CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END"""
    fields = f"list_transform(regexp_extract_all(',' || {line}, ',{_CSV_FIELD_PATTERN}', 1), lambda field: {unquoted})"
    return f"CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN {fields} END"


# Defines "payloads" (every message, with its value parsed as a JSON object or null) and "records".
RECORDS_CTE = f"""
texts AS (SELECT *, try(decode(msg_value)) AS text FROM broker_messages),
documents AS (SELECT * EXCLUDE (text), {strict_json("text")} AS document FROM texts),
payloads AS (
    SELECT * EXCLUDE (document), CASE WHEN json_type(document) = 'OBJECT' THEN document END AS payload
    FROM documents
),
records AS (
    SELECT partition_no, msg_offset, msg_ts, {record_fields("payload -> '$.{}'")}
    FROM payloads WHERE topic = '{RECORD_TOPIC}' AND payload IS NOT NULL
)"""

# Defines "headers" and "data_lines".
CSV_LINES_CTE = rf"""
first_lines AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(line_text, line_no) AS header_text,
           regexp_replace(header_text, '^\x{{FEFF}}', '') AS bare_header
    FROM csv_lines GROUP BY file_id
),
headers AS (SELECT *, {csv_split("bare_header")} AS names FROM first_lines),
data_lines AS (
    SELECT *, {csv_split("line_text")} AS fields
    FROM csv_lines JOIN headers USING (file_id) WHERE line_no > header_no AND line_text <> ''
)"""

# Defines "page_records".
PAGE_RECORDS_CTE = f"""
bodies AS (SELECT response_id, {strict_json("body")} AS page FROM api_responses WHERE status = 200),
row_pages AS (
    SELECT response_id, page, unnest(range(CAST(json_array_length(page) AS BIGINT))) AS no FROM bodies
    WHERE json_type(page) = 'ARRAY'
      AND len(list_filter(json_type(page, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
),
column_pages AS (
    SELECT response_id, page, unnest(range(CAST(json_array_length(page, '$.*')[1] AS BIGINT))) AS no FROM bodies
    WHERE json_type(page) = 'OBJECT' AND list_distinct(json_type(page, '$.*')) = ['ARRAY']
      AND len(list_distinct(json_array_length(page, '$.*'))) = 1
),
page_records AS (
    SELECT response_id, CAST(no AS INTEGER) AS record_no, {record_fields("page -> ('$[' || no || '].{}')")}
    FROM row_pages
    UNION ALL
    SELECT response_id, CAST(no AS INTEGER), {record_fields("page -> ('$.{}[' || no || ']')")}
    FROM column_pages
)"""

# Defines "flows" (lineage entries between different datasets) and "edges" (their distinct source-target pairs).
LINEAGE_EDGES_CTE = """
flows AS (
    SELECT metadata['source'] AS source, metadata['target'] AS target, column_names
    FROM lineage_log WHERE metadata['source'] <> metadata['target']
),
edges AS (SELECT DISTINCT source, target FROM flows)"""
