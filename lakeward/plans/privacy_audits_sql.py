"""DuckDB reference queries for the privacy audits."""

from string import ascii_lowercase, ascii_uppercase

from lakeward.plans.privacy_audits import PII_PATTERNS
from lakeward.plans.shared_sql import is_email, pseudonym


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


PII_LEAKS = f"""
WITH cells AS (
    SELECT person_id, notes, leaked_column, trim(text, ' ') AS text
    FROM (UNPIVOT people ON full_name, email, phone, ssn INTO NAME leaked_column VALUE text)
)
SELECT person_id, 'notes' AS found_in, leaked_column FROM cells
WHERE length(text) >= 5 AND contains({_ascii_lower("notes")}, {_ascii_lower("text")})
UNION ALL
SELECT person_id, 'pseudonymized_email', 'email' FROM people WHERE email <> '' AND NOT {is_email("email")}
"""

PSEUDONYM_COLLISIONS = f"""
WITH addresses AS (
    SELECT split_part(email, '@', 2) AS domain, {pseudonym("email")} AS pseudonym,
           count(*) OVER (PARTITION BY pseudonym) AS sharing
    FROM (SELECT email FROM people UNION SELECT email FROM people_updates) WHERE {is_email("email")}
)
SELECT domain, count(*) AS addresses, count(DISTINCT pseudonym) AS pseudonyms,
       count(*) FILTER (sharing > 1) AS colliding_addresses, max(sharing) AS largest_group
FROM addresses GROUP BY domain
"""

_GENERALIZATION_LEVELS = (
    "postal_code, birth_date, branch",
    "left(postal_code, 3), year(birth_date), branch",
    "left(postal_code, 3), year(birth_date) // 10",
    "left(postal_code, 1), year(birth_date) // 10",
)

GROUP_SIZES_BY_LEVEL = " UNION ALL ".join(f"""
    SELECT {level_no} AS level_no, count(*) AS group_count, min(size) AS smallest_group, max(size) AS largest_group,
           count(*) FILTER (size = 1) AS unique_people,
           CAST(coalesce(sum(size) FILTER (size < 5), 0) AS BIGINT) AS people_at_risk
    FROM (SELECT count(*) AS size FROM people GROUP BY {columns})
    """ for level_no, columns in enumerate(_GENERALIZATION_LEVELS, start=1))

LINKED_GROUPS = """
WITH RECURSIVE stars AS (
    SELECT person_id, min(person_id) OVER (PARTITION BY email) AS centre FROM people WHERE email <> ''
    UNION SELECT person_id, min(person_id) OVER (PARTITION BY phone) FROM people WHERE phone <> ''
),
links AS (SELECT person_id AS one, centre AS other FROM stars UNION SELECT centre, person_id FROM stars),
reached (person_id, origin) AS (
    SELECT person_id, person_id FROM people
    WHERE NOT EXISTS (SELECT 1 FROM links WHERE one = person_id AND other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = person_id WHERE other > origin
)
SELECT person_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY person_id
"""

_PII_PATTERN_VALUES = ", ".join(
    f"('{pii_type}', '{pattern}')" for pii_type, pattern in PII_PATTERNS.items()
)

COLUMNS_WITH_PII = f"""
WITH cells AS (
    UNPIVOT people ON account_code, full_name, email, ssn, phone, address, postal_code, branch, notes
    INTO NAME column_name VALUE text
),
patterns(looks_like, pattern) AS (VALUES {_PII_PATTERN_VALUES})
SELECT column_name, looks_like, count(*) FILTER (regexp_matches(text, pattern)) AS matching, count(*) AS filled,
       column_name IN (SELECT column_name FROM role_grants) AS restricted
FROM cells, patterns GROUP BY column_name, looks_like HAVING matching > 0
"""
