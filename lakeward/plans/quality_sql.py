"""DuckDB reference queries for the data quality jobs. Queries for approximate jobs return exact values."""

from lakeward.plans.quality import FOREIGN_KEYS, LINEITEM_NUMERIC_COLUMNS
from lakeward.plans.shared_sql import breach_direction, strict_timestamp

_TEXT_COLUMNS = (
    "account_code full_name email ssn phone address postal_code branch notes".split()
)
_NUMERIC_COLUMNS = ["person_id", "salary"]
_OTHER_COLUMNS = ["birth_date", "is_active", "updated_at"]

_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, CAST({name} AS VARCHAR) AS text FROM people"
    for name in _TEXT_COLUMNS + _NUMERIC_COLUMNS + _OTHER_COLUMNS
)
_COLUMN_KINDS = f"""
SELECT unnest({_TEXT_COLUMNS}) AS column_name, 'text' AS holds
UNION ALL SELECT unnest({_NUMERIC_COLUMNS}), 'numbers' UNION ALL SELECT unnest({_OTHER_COLUMNS}), 'other'"""

RULE_OUTCOMES = f"""
WITH cells AS ({_UNPIVOTED_CELLS}), kinds AS ({_COLUMN_KINDS}),
usable AS (
    SELECT * FROM quality_rules JOIN kinds USING (column_name)
    WHERE kind IN ('not_null', 'unique') OR (kind = 'between' AND holds = 'numbers')
       OR (holds = 'text' AND (kind = 'length' OR (kind = 'in_set' AND allowed_values IS NOT NULL)
                               OR (kind = 'matches' AND try(regexp_matches('', regex)) IS NOT NULL)))
),
judged AS (
    SELECT rule_id, kind, text, cells.column_name IS NOT NULL AS is_row,
           CASE kind WHEN 'length' THEN length(text) WHEN 'between' THEN try_cast(text AS DOUBLE) END AS number,
           CASE kind WHEN 'in_set' THEN NOT list_contains(allowed_values, text)
                     WHEN 'matches' THEN NOT regexp_matches(text, regex)
                     ELSE {breach_direction("number")} IS NOT NULL END AS breaks
    FROM usable LEFT JOIN cells USING (column_name)
),
counts AS (
    SELECT rule_id, CASE kind WHEN 'not_null' THEN count(*) FILTER (is_row) ELSE count(text) END AS evaluated,
           CASE kind WHEN 'not_null' THEN count(*) FILTER (is_row) - count(text)
                     WHEN 'unique' THEN count(text) - count(DISTINCT text)
                     ELSE count(text) FILTER (breaks) END AS unexpected
    FROM judged GROUP BY rule_id, kind
)
SELECT rule_id, suite, evaluated, unexpected,
       coalesce(100 * unexpected <= coalesce(tolerated_percent, 0) * evaluated, false) AS success
FROM quality_rules LEFT JOIN counts USING (rule_id)
"""

SUITE_SCORES = """
WITH suites AS (
    SELECT 'events' AS suite,
           [count(event_id) - count(DISTINCT event_id), count(*) - count(user_id),
            count(*) FILTER (value NOT BETWEEN 0 AND 200),
            count(*) FILTER (event_type NOT IN ('click', 'purchase', 'signup', 'view')),
            count(*) - count(ts)] AS broken
    FROM events
    UNION ALL
    SELECT 'customer',
           [count(c_custkey) - count(DISTINCT c_custkey), count(*) - count(c_name),
            count(*) FILTER (c_acctbal NOT BETWEEN 0 AND 10000),
            count(*) FILTER (length(c_mktsegment) NOT BETWEEN 1 AND 10)]
    FROM customer
    UNION ALL SELECT 'empty', []
)
SELECT suite, len(broken) AS checks, len(list_filter(broken, lambda n: n = 0)) AS passed,
       100 * passed / nullif(checks, 0) AS success_percent
FROM suites
"""

LINEITEM_CHECKS = """
WITH described AS (SELECT column_name, column_type FROM (DESCRIBE lineitem)),
measures (check_name, observed, low, high) AS (
    SELECT 'row_count', CAST(count(*) AS DOUBLE), 1000, NULL FROM lineitem
    UNION ALL SELECT 'min_quantity', min(l_quantity), 1, NULL FROM lineitem WHERE isfinite(l_quantity)
    UNION ALL SELECT 'max_discount', max(l_discount), NULL, 0.08 FROM lineitem WHERE isfinite(l_discount)
    UNION ALL SELECT 'mean_price', avg(l_extendedprice), 10000, 100000 FROM lineitem WHERE isfinite(l_extendedprice)
    UNION ALL SELECT 'stddev_quantity', stddev_samp(l_quantity), NULL, 20 FROM lineitem WHERE isfinite(l_quantity)
    UNION ALL SELECT 'unique_line', count(*) - count(DISTINCT (l_orderkey, l_linenumber)), 0, 0
              FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
    UNION ALL SELECT 'has_comment', count(*), 1, 1 FROM described WHERE column_name = 'l_comment'
    UNION ALL SELECT 'quantity_is_double', count(*), 1, 1
              FROM described WHERE column_name = 'l_quantity' AND column_type = 'DOUBLE'
)
SELECT check_name, observed,
       observed IS NOT NULL AND coalesce(observed >= low, true) AND coalesce(observed <= high, true) AS success
FROM measures
"""

ORPHAN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count({foreign_key}) AS evaluated, count(*) - count({foreign_key}) AS null_references,
           count({foreign_key}) FILTER (parent IS NULL) AS unexpected,
           count(DISTINCT {foreign_key}) FILTER (parent IS NULL) AS missing_keys, unexpected = 0 AS success
    FROM {child_table} LEFT JOIN (SELECT DISTINCT {parent_key} AS parent FROM {parent_table}) ON parent = {foreign_key}
    """ for name, child_table, foreign_key, parent_table, parent_key in FOREIGN_KEYS)

VALIDATED_RECORDS = f"""
WITH judged AS (
    SELECT *, list_filter([
        CASE WHEN regexp_full_match(id, '[A-Z0-9]{{10}}') THEN NULL ELSE 'id' END,
        CASE WHEN {strict_timestamp("ts")} IS NULL THEN 'ts' END,
        CASE WHEN value BETWEEN 0 AND 100 THEN NULL ELSE 'value' END,
        CASE WHEN category IN ('A', 'B', 'C', 'D') THEN NULL ELSE 'category' END,
        CASE WHEN is_active IS NULL THEN 'is_active' END
    ], lambda name: name IS NOT NULL) AS failed_checks
    FROM batch_records
)
SELECT id, ts, value, category, is_active,
       CASE WHEN failed_checks = [] THEN 'accepted' ELSE 'quarantine' END AS dataset, failed_checks
FROM judged
"""

DAILY_SCORES = f"""
WITH days AS (
    SELECT CAST({strict_timestamp("ts")} AS DATE) AS day, count(*) AS row_count,
           [count(*) - count(id), count(*) - count(value), count(*) FILTER (value NOT BETWEEN 0 AND 100),
            count(*) FILTER (category NOT IN ('A', 'B', 'C', 'D')), count(*) - count(is_active)] AS broken
    FROM batch_records GROUP BY day
)
SELECT day, row_count, CAST(len(list_filter(broken, lambda n: 100 * n <= 5 * row_count)) AS INTEGER) AS passed,
       CAST(20 * passed AS DOUBLE) AS success_percent, {breach_direction("success_percent")} AS alert
FROM days LEFT JOIN metric_thresholds ON metric = 'success_percent'
"""

VALUE_DRIFT = f"""
WITH valid AS (
    SELECT category, CAST({strict_timestamp("ts")} AS DATE) AS day, least(CAST(floor(value) AS INTEGER) // 10, 9) AS bin
    FROM batch_records WHERE value BETWEEN 0 AND 100 AND category IN ('A', 'B', 'C', 'D')
),
cells AS (
    SELECT category, day, row_count, bin,
           (SELECT count(*) FROM valid v WHERE (v.category, v.day, v.bin) = (d.category, d.day, d.bin)) AS own,
           (SELECT count(*) FROM valid v
            WHERE v.category = d.category AND v.bin = d.bin AND v.day < '2025-03-08') AS base,
           (SELECT nullif(count(*), 0) FROM valid v
            WHERE v.category = d.category AND v.day < '2025-03-08') AS base_count
    FROM (SELECT category, day, count(*) AS row_count, unnest(range(10)) AS bin
          FROM valid WHERE day >= '2025-03-08' GROUP BY category, day) d
)
SELECT category, day, row_count, sum(abs(own / row_count - base / base_count)) / 2 AS distance,
       coalesce(row_count >= 100 AND 5 * sum(abs(own * base_count - base * row_count)) > 2 * row_count * base_count,
                false) AS alert
FROM cells GROUP BY category, day, row_count, base_count
"""

PEOPLE_PROFILE = f"""
WITH cells AS (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS copies FROM ({_UNPIVOTED_CELLS})),
kinds AS ({_COLUMN_KINDS})
SELECT column_name, count(copies) AS row_count, count(copies) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, coalesce(max(copies), 0) AS top_count,
       CASE WHEN holds = 'text' THEN count(*) FILTER (text = '') END AS empty_count,
       CASE WHEN holds = 'text' THEN count(*) FILTER (text LIKE ' %' OR text LIKE '% ') END AS padded_count,
       CASE WHEN holds = 'text' THEN CAST(min(length(text)) AS INTEGER) END AS min_length,
       CASE WHEN holds = 'text' THEN CAST(max(length(text)) AS INTEGER) END AS max_length
FROM kinds LEFT JOIN cells USING (column_name) GROUP BY column_name, holds
"""

SUGGESTED_RULES_ON_UPDATES = f"""
WITH profile AS (SELECT * FROM ({PEOPLE_PROFILE}) WHERE row_count > null_count),
rules(column_name, kind, min_value, max_value, tolerated_percent) AS (
    SELECT column_name, 'not_null', NULL, NULL, CAST(ceil(200 * null_count / row_count) AS INTEGER)
    FROM profile WHERE 10 * null_count <= row_count
    UNION ALL SELECT column_name, 'unique', NULL, NULL, 0 FROM profile WHERE distinct_count = row_count - null_count
    UNION ALL SELECT column_name, 'length', CAST(min_length AS DOUBLE), CAST(max_length AS DOUBLE), 0
    FROM profile WHERE min_length IS NOT NULL
),
later AS ({_UNPIVOTED_CELLS.replace("FROM people", "FROM people_updates")})
SELECT column_name, kind, min_value, max_value, tolerated_percent,
       CASE kind WHEN 'not_null' THEN count(later.column_name) ELSE count(text) END AS evaluated,
       CASE kind WHEN 'not_null' THEN evaluated - count(text) WHEN 'unique' THEN evaluated - count(DISTINCT text)
            ELSE count(*) FILTER (length(text) NOT BETWEEN min_value AND max_value) END AS unexpected,
       100 * unexpected <= tolerated_percent * evaluated AS success
FROM rules LEFT JOIN later USING (column_name) GROUP BY 1, 2, 3, 4, 5
"""

SORTED_LINEITEM_NUMERIC_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, coalesce(list({name} ORDER BY {name}), []) AS numbers "
    f"FROM lineitem WHERE isfinite(CAST({name} AS DOUBLE))"
    for name in LINEITEM_NUMERIC_COLUMNS
)
